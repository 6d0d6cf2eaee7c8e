"""Streaming monitors and upserts: load-outcome counts and the latest forecast table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.operators import responses as ops
from fieldcast.operators import staging
from fieldcast.plans import incremental
from fieldcast.sources.schemas import LOCATION_KEY
from fieldcast.streaming.common import run_available


def outcome_counts(responses: DataFrame) -> DataFrame:
    """Requests per city and outcome of a (streaming) response table."""
    return ops.load_audit(ops.screen_responses(responses))


def stream_load_audit(responses: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Keep the outcome counts at ``sink_path`` current as responses land.

    The counts are a streaming aggregation whose state (one row per city and
    outcome) lives in the checkpoint, so a restart neither loses nor
    recounts a response.  Each trigger replaces the sink with the full
    counts, which makes replaying a trigger harmless.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    query = (
        outcome_counts(responses).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_load_audit(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema("city string, outcome string, requests bigint").parquet(sink_path)


def upsert_hours(readings: DataFrame, table_path: str, checkpoint: str, usable: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert each micro-batch of readings into a table with the latest ``usable`` one of every location and hour.

    The pick is a maximum under the revision order, so the table is the same whatever the arrival order or
    batch split, and a replayed batch changes nothing.  Only the months a batch touches are rewritten.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_loads(batch, table_path, usable=usable)

    query = (
        readings.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def stream_latest_forecast(forecasts: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the latest forecast of every location and hour current as revisions arrive."""
    upsert_hours(forecasts, table_path, checkpoint, staging.usable_forecasts)


def stream_observed_hours(readings: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the latest complete reading of every location and hour current as history loads arrive."""
    upsert_hours(readings, table_path, checkpoint, staging.complete_readings)


def issued_in_time(forecasts: DataFrame) -> DataFrame:
    """Forecasts with a temperature that were issued no later than the hour they are for."""
    return forecasts.filter(F.col("temperature").isNotNull() & (F.col("inserted_at") <= F.col("weather_time")))


def stream_issued_forecasts(forecasts: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the last forecast issued before every location and hour current as revisions arrive."""
    upsert_hours(forecasts, table_path, checkpoint, issued_in_time)


def stream_reports(readings: DataFrame, table_path: str, checkpoint: str) -> None:
    """Note when each location reported: one row per location and load in each micro-batch.

    A batch writes its own partition, so a replayed one replaces its rows.
    """
    def note(batch: DataFrame, batch_id: int) -> None:
        reports = batch.select(*LOCATION_KEY, "inserted_at").distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
        (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path))

    query = (
        readings.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(note)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """Every location's distinct loads noted so far."""
    schema = "city string, latitude double, longitude double, inserted_at timestamp_ntz, batch_id bigint"
    return spark.read.schema(schema).parquet(table_path).drop("batch_id").distinct()
