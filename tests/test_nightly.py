"""The nightly load: who is asked, which replies count, what a rerun does.

Sites and replies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fieldcast.plans import nightly
from fieldcast.sources import fetch
from fieldcast.sources.schemas import SERVICE_REPLIES, WEATHER_SITES

FIRST, SECOND = dt.date(2027, 1, 2), dt.date(2027, 1, 3)


def _body(day: dt.date, temperature: float, **changes) -> str:
    hourly = {"time": [f"{day}T05:00"], "temperature_2m": [temperature], "relative_humidity_2m": [60],
              "pressure_msl": [1012.0], "windspeed_10m": [4.0], **changes}
    return json.dumps({"hourly": hourly})


@pytest.fixture(scope="module")
def load(spark):
    sites = spark.createDataFrame([
        ("North", 1.0, 1.0, "daily"), ("North Farm", 1.0, 1.0, "daily"), ("South", 2.0, 2.0, "daily"),
        ("North", 1.0, 1.0, "forecast"), ("South", 2.0, 2.0, "forecast"), ("Nowhere", None, 2.0, "forecast"),
    ], WEATHER_SITES)

    def daily(reply_id, night, place, wait, status, body):
        day = night - dt.timedelta(1)
        return (reply_id, night, "forecast", place, place, day, day, None, wait, status, body)

    def ahead(reply_id, night, place, wait, status, body):
        return (reply_id, night, "forecast", place, place, None, None, 5, wait, status, body)

    replies = spark.createDataFrame([
        daily(2, FIRST, 1.0, 1, 200, _body(FIRST, 99.0)),  # a retry's answer, never asked for
        daily(1, FIRST, 1.0, 30, 200, _body(FIRST, 5.0)),
        daily(3, FIRST, 2.0, 31, 200, _body(FIRST, 6.0)),  # too late
        daily(4, SECOND, 1.0, 1, 200, _body(SECOND, 7.0)),
        daily(5, SECOND, 2.0, 1, 200, _body(SECOND, 8.0, pressure_msl=None)),  # malformed: voids this run
        ahead(6, FIRST, 1.0, 1, 200, _body(FIRST, 9.0) + "x"),  # stray text
        ahead(7, SECOND, 1.0, 1, 200, _body(SECOND, 10.0)),  # and no reply for South
    ], SERVICE_REPLIES)

    def run(nights, base):
        return nightly.load_nights(sites, nights, lambda planned: fetch.recorded_answers(planned, replies), str(base))
    return run


def _rows(report):
    return sorted((r.city, r.temperature, r.inserted_at) for r in report.readings.collect())


def test_replies_that_count(load, tmp_path):
    got = load([FIRST, SECOND], tmp_path)
    one = dt.time(1)
    assert _rows(got.history) == [("North", 5.0, dt.datetime.combine(FIRST, one)),
                                  ("North Farm", 5.0, dt.datetime.combine(FIRST, one))]
    assert _rows(got.forecast) == [("North", 10.0, dt.datetime.combine(SECOND, one))]
    assert [r.run_id for r in got.history.blocked_runs.collect()] == [202701031]
    skipped = {(r.city, r.outcome): r.requests for r in got.forecast.outcomes.collect()}
    assert skipped == {("North", "invalid_json"): 1, ("North", "ok"): 1, ("South", "transport_error"): 2}


def test_a_night_loaded_again_is_not_doubled(spark, load, tmp_path):
    load([FIRST], tmp_path)
    load([FIRST, SECOND], tmp_path)
    load([SECOND], tmp_path)
    assert spark.read.parquet(str(tmp_path / "history")).count() == 2
    assert spark.read.parquet(str(tmp_path / "forecast")).count() == 1
