"""Streaming daily chill totals, kept current as raw history loads arrive.

Each micro-batch adds the distinct complete rows it brings that no earlier
batch staged, then re-totals the location-days those new rows fall on.
Staged rows are stored by month and batch id; a replayed batch is compared
only with earlier batches and rewrites its own partition, so nothing is
lost or counted twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.operators import staging
from fieldcast.operators.warehouse import daily_chill
from fieldcast.plans.incremental import CHILL_DAY, MONTH_COLUMN, _exists, _month, _replace_months
from fieldcast.sources.schemas import LOCATION_KEY, READING, READING_COLUMNS
from fieldcast.streaming.common import run_available

BATCH = "batch_id"


def _staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{READING}, {MONTH_COLUMN} string, {BATCH} bigint").parquet(path)


def _chill(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CHILL_DAY}, {MONTH_COLUMN} string").parquet(path)


def _apply_batch(batch: DataFrame, batch_id: int, staged_path: str, chill_path: str) -> None:
    spark = batch.sparkSession
    rows = staging.stg_hourly_weather(batch).withColumn(MONTH_COLUMN, _month(F.col("weather_time")))
    first = not _exists(spark, staged_path)
    if first:
        new = rows
    else:
        rows = rows.persist()
        months = rows.select(MONTH_COLUMN).distinct()
        earlier = (_staged(spark, staged_path).filter(F.col(BATCH) < batch_id)
                   .join(F.broadcast(months), MONTH_COLUMN, "left_semi"))
        cond = [rows[c].eqNullSafe(earlier[c]) for c in READING_COLUMNS]
        new = rows.join(earlier, cond, "left_anti")
    # Clustered by month so that tasks write few files (a large month is split).  Only partitions of this
    # batch are replaced, and only those of earlier ones are read.
    (new.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", MONTH_COLUMN)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH_COLUMN, BATCH).parquet(staged_path))
    rows.unpersist()
    new = _staged(spark, staged_path).filter(F.col(BATCH) == batch_id)
    if new.isEmpty():
        return
    touched = new.select(*LOCATION_KEY, F.to_date("weather_time").alias("date")).distinct()
    touched_months = new.select(MONTH_COLUMN).distinct()
    day_rows = new
    if not first:
        day_rows = (_staged(spark, staged_path).filter(F.col(BATCH) <= batch_id)
                    .join(F.broadcast(touched_months), MONTH_COLUMN, "left_semi")
                    .withColumn("date", F.to_date("weather_time"))
                    .join(touched, [*LOCATION_KEY, "date"], "left_semi"))
    fresh = daily_chill(day_rows).withColumn(MONTH_COLUMN, _month(F.col("date")))
    if _exists(spark, chill_path):
        others = (_chill(spark, chill_path).join(F.broadcast(touched_months), MONTH_COLUMN, "left_semi")
                  .join(touched, [*LOCATION_KEY, "date"], "left_anti"))
        fresh = fresh.unionByName(others)
    _replace_months(fresh, chill_path)


def stream_daily_chill(readings: DataFrame, staged_path: str, chill_path: str, checkpoint: str) -> None:
    """Run the chill stream over everything landed, then stop."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(batch, batch_id, staged_path, chill_path)

    query = (
        readings.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_daily_chill(spark: SparkSession, chill_path: str) -> DataFrame:
    return _chill(spark, chill_path).drop(MONTH_COLUMN)
