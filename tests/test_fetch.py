"""Request planning, replayed fetching and the iterative backfill.

Sites, responses and bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from fieldcast.plans import backfill
from fieldcast.sources import fetch, requests
from fieldcast.sources.schemas import API_RESPONSES, WEATHER_SITES


def _body(day: dt.date) -> str:
    times = [f"{day.isoformat()}T{h:02d}:00" for h in range(3)]
    hourly = {"time": times, "temperature_2m": [5.0] * 3, "relative_humidity_2m": [60] * 3,
              "pressure_msl": [1012.0] * 3, "windspeed_10m": [4.0] * 3, "cloudcover": [0] * 3,
              "precipitation": [0.0] * 3}
    return json.dumps({"hourly": hourly})


def _sites(spark):
    return spark.createDataFrame([
        ("Farm A", 30.1, 31.2, "backfill"), ("Farm A", 30.1, 31.2, "backfill"), ("Farm A ", 30.1, 31.2, "backfill"),
        ("Farm B", None, 31.0, "backfill"), ("Farm C", 29.0, 30.0, "daily"),
    ], WEATHER_SITES)


def test_backfill_plan(spark):
    plan = requests.backfill_requests(_sites(spark), [2024]).collect()
    assert len(plan) == 24
    feb = [r for r in plan if r.city == "Farm A" and r.start_date == dt.date(2024, 2, 1)][0]
    assert feb.end_date == dt.date(2024, 2, 29) and feb.endpoint == "archive" and feb.forecast_days is None


def test_daily_plan_is_yesterday(spark):
    plan = requests.daily_requests(_sites(spark), "2024-03-01").collect()
    assert [(r.city, r.start_date, r.end_date) for r in plan] == [("Farm C", dt.date(2024, 2, 29), dt.date(2024, 2, 29))]


def test_retry_rounds(spark, tmp_path):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    def landed_row(rid, start, end, status, body, fetched):
        return (rid, 900, "backfill", "archive", "Farm A", 30.1, 31.2, start, end, None, status, body, None, fetched)

    landed = spark.createDataFrame([
        landed_row(1, jan, dt.date(2024, 1, 31), 502, '{"error": true}', dt.datetime(2024, 3, 1, 1)),
        landed_row(2, jan, dt.date(2024, 1, 31), 200, _body(jan), dt.datetime(2024, 3, 2, 1)),
        landed_row(3, feb, dt.date(2024, 2, 29), 200, _body(feb), dt.datetime(2024, 3, 1, 1)),
    ], API_RESPONSES)
    sites = _sites(spark).filter(F.col("city") == "Farm A")
    plan = requests.backfill_requests(sites, [2024])
    result = backfill.backfill_in_rounds(plan, backfill.replay_transport(landed), str(tmp_path / "landed"),
                                         str(tmp_path / "history"), "2024-03-05 01:00:00", max_rounds=3)
    got = {r.start_date: (r.rounds, r.last_outcome, r.loaded) for r in result.collect()}
    assert got[jan] == (2, "ok", True)
    assert got[feb] == (1, "ok", True)
    assert all(v == (3, "transport_error", False) for k, v in got.items() if k not in (jan, feb))
    history = spark.read.parquet(str(tmp_path / "history"))
    assert history.count() == 6


def test_http_failures_stay_with_their_request(spark):
    """Calls to a closed local port fail alone; every request still gets a landed row."""
    plan = fetch.with_response_ids(requests.backfill_requests(_sites(spark), [2024]), "backfill", 1)
    got = fetch.fetch_http(plan, {"archive": "http://127.0.0.1:9/archive"}, partitions=4, pause_s=0.0,
                           timeout_s=2.0)
    rows = got.collect()
    assert len(rows) == 24 and len({r.response_id for r in rows}) == 24
    assert all(r.status is None and r.body is None and r.error for r in rows)
    assert got.columns == [f.split(" ")[0] for f in API_RESPONSES.split(", ")]


def test_calls_are_paced_and_fail_alone(spark):
    def answer(request: dict, timeout_s: float) -> tuple[int, str]:
        """Stands in for the service: March is late, April is refused, every other month is answered."""
        month = request["start_date"].month
        if month == 3:
            raise TimeoutError(f"no whole answer within {timeout_s:g} s")
        return (503, "busy") if month == 4 else (200, "{}")

    one_farm = _sites(spark).filter(F.col("city") == "Farm A")
    plan = fetch.with_response_ids(requests.backfill_requests(one_farm, [2024]), "backfill", 1)
    rows = sorted(fetch.fetch_each(plan, answer, partitions=1, pause_s=0.1, timeout_s=5).collect(),
                  key=lambda r: r.fetched_at)
    got = {r.start_date.month: (r.status, r.body, r.error) for r in rows}
    assert got.pop(3) == (None, None, "no whole answer within 5 s") and got.pop(4) == (503, "busy", None)
    assert len(got) == 10 and set(got.values()) == {(200, "{}", None)}
    waits = [(b.fetched_at - a.fetched_at).total_seconds() for a, b in zip(rows, rows[1:]) if a.status == 200]
    assert min(waits) >= 0.1


def test_slow_answer_is_given_up(monkeypatch):
    """An answer that trickles in is cut off, though every packet is in time."""
    class Trickle:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read1(self, size):
            time.sleep(0.05)
            return b"x"

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: Trickle())
    request = {"endpoint": "forecast", "latitude": 30.1, "longitude": 31.2, "variables": "", "timezone": "",
               "forecast_days": 5, "start_date": None}
    with pytest.raises(TimeoutError):
        fetch.http_call({"forecast": "http://weather.invalid"})(request, 0.2)
