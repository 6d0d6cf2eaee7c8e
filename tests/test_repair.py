"""Repair of history over failing calls and reruns, and alerts from streams that stop and go on."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fieldcast.operators import alerts
from fieldcast.plans import repair
from fieldcast.sources import fetch, tables
from fieldcast.sources.schemas import ARCHIVE_REPLIES, READING, WEATHER_SITES
from fieldcast.streaming import monitors
from fieldcast.streaming.common import file_stream

FIRST, LAST = dt.date(2026, 12, 1), dt.date(2026, 12, 2)


def _body(*hours, temperature=5.0):
    """A made-up archive reply that names the given hours of 1 December."""
    n = len(hours)
    return json.dumps({"hourly": {
        "time": [f"2026-12-01T{h:02}:00" for h in hours], "temperature_2m": [temperature + i for i in range(n)], "windspeed_10m": [1.0] * n,
        "relative_humidity_2m": [50.0] * n, "pressure_msl": [None] * n}})


def test_only_missing_hours_come_back_and_a_rerun_adds_none(spark, tmp_path):
    tables.allow_repeated_keys(spark)
    sites = spark.createDataFrame([("A", 1.0, 1.0, "backfill"), ("B", 1.0, 1.0, "backfill"), ("C", 2.0, 2.0, "backfill")], WEATHER_SITES)
    held = [("A", 1.0, 1.0, dt.datetime(2026, 12, 1, h), 9.0, 1.0, 50.0, 1.0, 0.0, 0.0, dt.datetime(2026, 12, 2)) for h in range(24) if h != 3]
    raw = spark.createDataFrame(held, READING)
    month = dt.date(2026, 12, 1), dt.date(2026, 12, 31)
    replies = spark.createDataFrame(
        [(1, "archive", 1.0, 1.0, *month, 31, 200, _body(3)), (2, "archive", 1.0, 1.0, *month, 1, 200, _body(2, 3, 3)),
         (3, "archive", 1.0, 1.0, *month, 1, 200, _body(5)), (4, "archive", 2.0, 2.0, *month, 1, 500, None)], ARCHIVE_REPLIES)
    transport = lambda asked, call: fetch.recorded_calls(asked, replies, call)
    for history in (raw, raw):
        got = repair.repair_history(sites, history, transport, str(tmp_path / "repair"), FIRST, LAST, "2027-01-16 01:00:00")
        assert sorted((r.city, r.weather_time.hour, r.temperature, r.call) for r in got.readings.collect()) == [
            ("A", 3, 6.0, 2), ("B", 2, 5.0, 2), ("B", 3, 6.0, 2)]
        assert [r.city for r in got.failed_months.collect()] == ["C"]


def test_complete_history_asks_for_nothing(spark, tmp_path):
    sites = spark.createDataFrame([], WEATHER_SITES)
    got = repair.repair_history(sites, spark.createDataFrame([], READING), lambda asked, call: fetch.recorded_calls(
        asked, spark.createDataFrame([], ARCHIVE_REPLIES), call), str(tmp_path / "repair"), FIRST, LAST, "2027-01-16 01:00:00")
    assert got.readings.count() == 0 and got.failed_months.count() == 0


def test_a_late_report_splits_a_silence_after_a_restart(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 12, n, 1)
    row = lambda city, n: (city, 1.0, 1.0, None, None, None, None, None, None, None, day(n))
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "reports", "progress"))

    def land(*rows):
        spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(landing)
        monitors.stream_reports(file_stream(spark, landing, READING), table, progress)
        return sorted((r.city, r.last_report.day, r.alert_at, r.next_report and r.next_report.day)
                      for r in alerts.silences(monitors.read_reports(spark, table)).collect())

    late = dt.timedelta(hours=60)
    assert land(row("A", 1), row("A", 1), row("A", 9), row("B", 9)) == [("A", 1, day(1) + late, 9)]
    assert land(row("A", 4), row("C", 10), row("C", 12)) == [("A", 1, day(1) + late, 4), ("A", 4, day(4) + late, 9), ("A", 9, day(9) + late, None),
                                                             ("B", 9, day(9) + late, None)]


def test_misses_use_the_last_forecast_issued_in_time(spark):
    at = dt.datetime(2026, 12, 3, 12)
    row = lambda temperature, issued: ("A", 1.0, 1.0, at, temperature, 1.0, 50.0, 1.0, 0.0, 0.0, issued)
    forecasts = spark.createDataFrame([row(10.0, at), row(12.0, at + dt.timedelta(1)), row(None, at), row(20.0, at - dt.timedelta(1))], READING)
    issued = monitors.issued_in_time(forecasts).filter(F.col("inserted_at") == F.lit(at))
    for seen, n in ((12.0, 1), (11.95, 0), (float("nan"), 0)):
        assert alerts.forecast_misses(issued, spark.createDataFrame([row(seen, at)], READING)).count() == n
