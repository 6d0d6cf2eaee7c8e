"""Streaming ingest of landed responses into the raw history and forecast tables.

Each micro-batch screens its responses, decodes the good ones into
readings stamped with the batch's load time, and appends them to the raw
table of their run kind; malformed responses are set aside, with their
response id, in a quarantine table.  Every output is written as the batch's
own partition (``batch_id``) with dynamic overwrite, so a batch replayed
after a restart replaces its own rows and the checkpoint guarantees every
landed file is processed exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.operators import responses as ops
from fieldcast.sources.schemas import READING, READING_COLUMNS
from fieldcast.streaming.common import run_available

# Raw table each run kind feeds.
TARGETS = {"daily": "history", "backfill": "history", "forecast": "forecast"}
BATCH = "batch_id"


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def ingest_batch(batch: DataFrame, batch_id: int, paths: dict[str, str], load_at: str | None = None) -> None:
    """Screen, decode and append one micro-batch of landed responses."""
    stamp = load_at or dt.datetime.now().isoformat(sep=" ", timespec="microseconds")
    screened = ops.screen(batch).persist(StorageLevel.MEMORY_AND_DISK)
    readings = ops.explode_readings(screened).withColumn("inserted_at", F.lit(stamp).cast("timestamp_ntz"))
    tagged = readings.withColumn(BATCH, F.lit(batch_id).cast("long"))
    for name in sorted(set(TARGETS.values())):
        rows = tagged.filter(F.col("run_kind").isin([k for k, v in TARGETS.items() if v == name]))
        _write(rows.select(*READING_COLUMNS, BATCH), paths[name])
    quarantine = screened.filter(F.col("outcome") == "malformed").select(
        "response_id", "run_id", "run_kind", "city", "latitude", "longitude", "outcome"
    ).withColumn(BATCH, F.lit(batch_id).cast("long"))
    _write(quarantine, paths["quarantine"])
    screened.unpersist()


def incremental_ingest(responses: DataFrame, paths: dict[str, str], checkpoint: str) -> None:
    """Run the ingest stream over everything landed, then stop.

    ``paths`` names the folders of the ``history``, ``forecast`` and
    ``quarantine`` tables.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, paths)

    query = (
        responses.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_ingested(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All readings ingested so far, each with its target table."""
    out = None
    for name in ("history", "forecast"):
        part = (spark.read.schema(f"{READING}, {BATCH} bigint").parquet(paths[name])
                .select(*READING_COLUMNS, F.lit(name).alias("target")))
        out = part if out is None else out.unionByName(part)
    return out
