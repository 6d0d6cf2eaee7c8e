"""Intermediate results kept in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared folder and return the written table."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, stored with a unique number ``__row`` for each row, for tables whose ids are missing or repeated."""
    return stored(df.withColumn("__row", F.monotonically_increasing_id()), purpose)


def broadcast_if_light(rows: DataFrame, lists: str, most: int = 1_000_000) -> DataFrame:
    """Mark stored ``rows`` for broadcast if they and the elements of their column ``lists`` number at most ``most``."""
    size = rows.agg(F.sum(F.size(lists) + 1)).first()[0] or 0
    return F.broadcast(rows) if size <= most else rows
