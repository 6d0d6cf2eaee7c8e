"""Streams equal their batch counterparts, across micro-batch splits and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from fieldcast.operators import responses as ops
from fieldcast.operators import staging
from fieldcast.operators.warehouse import daily_chill
from fieldcast.plans import incremental
from fieldcast.sources import schemas, tables
from fieldcast.streaming import chill, ingest, monitors
from fieldcast.streaming.common import file_stream


def _land_in_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` separate files, in shuffled arrival order."""
    for i in range(parts):
        df.filter(F.abs(F.hash(order_col)) % parts == i).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_forecast_stream_restarts(spark, tmp_path):
    raw = tables.forecast_5days(spark, data_dir("sf0.001"))
    landing = str(tmp_path / "landing")
    _land_in_parts(raw, landing, 3, "weather_time")
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    stream = file_stream(spark, landing, schemas.READING, max_files_per_trigger=1)
    monitors.stream_latest_forecast(stream, table, ckpt)
    monitors.stream_latest_forecast(file_stream(spark, landing, schemas.READING), table, ckpt)
    expected = staging.latest_forecast_all_hours(raw).drop("revisions")
    assert_same_rows(_rows(incremental.read_keyed(spark, table)), _rows(expected))


def test_daily_chill_stream_counts_copies_once(spark, tmp_path):
    raw = tables.hourly_weather(spark, data_dir("odd"))
    landing = str(tmp_path / "landing")
    _land_in_parts(raw, landing, 2, "weather_time")
    raw.limit(500).coalesce(1).write.mode("append").parquet(landing)
    staged, table, ckpt = str(tmp_path / "staged"), str(tmp_path / "chill"), str(tmp_path / "ckpt")
    chill.stream_daily_chill(file_stream(spark, landing, schemas.READING, max_files_per_trigger=1), staged, table, ckpt)
    chill.stream_daily_chill(file_stream(spark, landing, schemas.READING), staged, table, ckpt)
    expected = daily_chill(staging.stg_hourly_weather(raw))
    assert_same_rows(_rows(chill.read_daily_chill(spark, table)), _rows(expected))


def test_load_audit_stream_equals_batch(spark, tmp_path):
    raw = tables.api_responses(spark, data_dir("odd"))
    landing = str(tmp_path / "landing")
    _land_in_parts(raw, landing, 3, "response_id")
    sink, ckpt = str(tmp_path / "audit"), str(tmp_path / "ckpt")
    monitors.stream_load_audit(file_stream(spark, landing, schemas.API_RESPONSES, max_files_per_trigger=1), sink, ckpt)
    monitors.stream_load_audit(file_stream(spark, landing, schemas.API_RESPONSES), sink, ckpt)
    expected = ops.load_audit(ops.screen_responses(raw))
    assert_same_rows(_rows(monitors.read_load_audit(spark, sink)), _rows(expected))


def test_ingest_processes_each_response_once(spark, tmp_path):
    raw = tables.api_responses(spark, data_dir("odd"))
    landing = str(tmp_path / "landing")
    _land_in_parts(raw, landing, 2, "response_id")
    base = tmp_path / "ingest"
    paths = {n: str(base / n) for n in ("history", "forecast", "quarantine")}
    ingest.incremental_ingest(file_stream(spark, landing, schemas.API_RESPONSES, max_files_per_trigger=1),
                              paths, str(base / "ckpt"))
    ingest.incremental_ingest(file_stream(spark, landing, schemas.API_RESPONSES), paths, str(base / "ckpt"))
    got = ingest.read_ingested(spark, paths).drop("inserted_at")
    screened = ops.screen(raw)
    expected = ops.explode_readings(screened).select(
        "city", "latitude", "longitude", "weather_time", "temperature", "windspeed", "humidity", "pressure",
        "cloudcover", "precipitation",
        F.when(F.col("run_kind") == "forecast", "forecast").otherwise("history").alias("target"))
    assert_same_rows(_rows(got), _rows(expected))
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert quarantined == screened.filter("outcome = 'malformed'").count()
