"""Response screening and decoding on hand-made bodies.

All bodies here are made up for the tests; they imitate the service's
hourly JSON with three hours unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldcast.functions import responses as rx
from fieldcast.operators import responses as ops
from fieldcast.plans import loads

TIMES = ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"]


def body(drop=(), **arrays):
    hourly = {"time": TIMES, "temperature_2m": [1.0, 2.0, 3.0], "relative_humidity_2m": [50, 51, 52],
              "pressure_msl": [1000.0, 1001.0, 1002.0], "windspeed_10m": [3.0, 4.0, 5.0],
              "cloudcover": [10, 20, 30], "precipitation": [0.0, 0.1, 0.2]}
    hourly.update(arrays)
    for k in drop:
        hourly.pop(k)
    return json.dumps({"latitude": 99.0, "longitude": 99.0, "hourly": hourly})


CASES = [
    ("complete", 200, body(), None, "ok", 3),
    ("transport", None, None, "timed out", "transport_error", None),
    ("status 429", 429, body(), None, "http_error", None),
    ("empty", 200, "", None, "empty_body", None),
    ("blanks", 200, "   ", None, "invalid_json", None),
    ("broken", 200, "{x", None, "invalid_json", None),
    ("no hourly", 200, "{}", None, "no_hourly", None),
    ("array", 200, "[1, 2]", None, "no_hourly", None),
    ("all empty", 200, body(time=[], temperature_2m=[], relative_humidity_2m=[], pressure_msl=[],
                            windspeed_10m=[], cloudcover=[], precipitation=[]), None, "ok", 0),
    ("optional absent", 200, body(drop=("cloudcover", "precipitation")), None, "ok", 3),
    ("ragged optional", 200, body(cloudcover=[10], precipitation=[0.4, None]), None, "ok", 3),
    ("surplus", 200, body(temperature_2m=[1.0, 2.0, 3.0, 4.0]), None, "ok", 3),
    ("short required", 200, body(temperature_2m=[1.0, 2.0]), None, "malformed", None),
    ("absent required", 200, body(drop=("pressure_msl",)), None, "malformed", None),
    ("null hourly", 200, json.dumps({"hourly": None}), None, "malformed", None),
    ("null optional", 200, body(precipitation=None), None, "malformed", None),
    ("hourly not object", 200, json.dumps({"hourly": [1]}), None, "malformed", None),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i + 1, 1 if i < 12 else 2, "daily", "forecast", f"case {name}", 30.0, 31.0, dt.date(2024, 1, 1),
             dt.date(2024, 1, 1), None, status, b, err, dt.datetime(2024, 1, 2, 1))
            for i, (name, status, b, err, _, _) in enumerate(CASES)]
    from fieldcast.sources.schemas import API_RESPONSES
    return spark.createDataFrame(rows, API_RESPONSES)


def test_outcomes(landed):
    got = {r.city: (r.outcome, r.n_hours) for r in ops.screen_responses(landed).collect()}
    assert got == {f"case {n}": (o, h) for n, _, _, _, o, h in CASES}


def test_padding_and_request_coordinates(landed):
    readings, _ = ops.loadable_readings(landed.filter("run_id = 1"), "2024-01-02 01:00:00")
    by_case = {}
    for r in readings.collect():
        by_case.setdefault(r.city, []).append(r)
    ragged = sorted(by_case["case ragged optional"], key=lambda r: r.weather_time)
    assert [r.cloudcover for r in ragged] == [10.0, None, None]
    assert [r.precipitation for r in ragged] == [0.4, None, 0.0]
    absent = by_case["case optional absent"]
    assert [r.cloudcover for r in absent] == [None] * 3 and [r.precipitation for r in absent] == [0.0] * 3
    assert all(r.latitude == 30.0 and r.longitude == 31.0 for r in readings.collect())
    assert len(by_case["case surplus"]) == 3 and "case all empty" not in by_case
    assert {r.inserted_at for r in readings.collect()} == {dt.datetime(2024, 1, 2, 1)}


def test_malformed_run_writes_nothing(spark, landed, tmp_path):
    report = loads.load_responses(landed, "daily", "2024-01-02 01:00:00", str(tmp_path / "raw"))
    cities = {r.city for r in report.readings.collect()}
    assert cities and all(c in {"case complete", "case all empty", "case optional absent", "case ragged optional",
                                "case surplus"} for c in cities)
    assert [r.run_id for r in report.blocked_runs.collect()] == [2]
    first = report.readings.count()
    stored = spark.read.parquet(str(tmp_path / "raw._blocked_runs"))
    assert [r.run_id for r in stored.collect()] == [2]
    counts = {(r.city, r.outcome): r.requests for r in spark.read.parquet(str(tmp_path / "raw._outcomes")).collect()}
    assert counts[("case short required", "malformed")] == 1 and sum(counts.values()) == 17
    again = loads.load_responses(landed, "daily", "2024-01-02 01:00:00", str(tmp_path / "raw"))
    assert again.readings.count() == first


def test_files_of_many_small_runs_are_shared_out(spark, landed, tmp_path):
    many = landed.crossJoin(spark.range(10)).withColumn("run_id", F.col("run_id") + 100 * F.col("id")).drop("id")
    loads.load_responses(many, "daily", "2024-01-02 01:00:00", str(tmp_path / "raw"))
    runs = list((tmp_path / "raw._outcomes").glob("run_id=*"))
    files = [file.name for run in runs for file in run.glob("part-*")]
    assert len(files) == len(runs) == many.filter("run_kind = 'daily'").select("run_id").distinct().count()
    assert len({name.split("-")[1] for name in files}) > 1  # numbers of the tasks that wrote them


def test_run_status(landed):
    status = {r.run_id: r for r in ops.run_status(ops.screen_responses(landed)).collect()}
    assert status[1].loaded and not status[2].loaded
    assert status[1].readings == 3 + 0 + 3 + 3 + 3 and status[2].malformed == 5


def test_one_complete_value_is_valid_json(spark):
    bodies = {body() + " x": "invalid_json", body() + body(): "invalid_json", "null": "no_hourly", " " + body() + "\n": "ok",
              '{"hourly": 1, ' + body()[1:]: "ok"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", rx.outcome(F.lit(200), F.col("body"), rx.parsed(F.col("body")))).collect()
    assert {r[0]: r[1] for r in got} == bodies
