"""Readers and writers of the raw, staging and warehouse tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldcast.session import scratch_path
from fieldcast.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` below ``tables_dir`` (one Parquet file or folder each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Only the columns a query selects are read, and filters reach the Parquet
    scan, because the read is a plain declarative scan.
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "hourly_weather")


def all_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history with the loads that landed later, for the days that the forecasts cover."""
    return hourly_weather(spark, tables_dir).unionByName(read_raw(spark, tables_dir, "catchup_history"))


def forecast_5days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "forecast_5days")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let response bodies name a key twice, as the JSON grammar does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_raw(spark, tables_dir, "api_responses")


def service_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_raw(spark, tables_dir, "service_replies")


def archive_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_raw(spark, tables_dir, "archive_replies")


def weather_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "weather_sites")


def weather_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "weather_snapshots")


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog database if it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Replace catalog table ``name`` with ``df`` and return the version written here."""
    return replace_table(df, name, count=False)[0]


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared folder, for a job that reads it several times."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  count: bool = True) -> tuple[DataFrame, int | None]:
    """Replace catalog table ``name`` (``layer.table``) with ``df``; return the version written and its row count.

    Every version goes to a new folder below the shared folder, and the
    table is pointed at it last.  Earlier versions stay, so runs that overlap
    never take files from each other, and a run that reads what this function
    returns keeps to its own version.  The count is observed on the rows as
    the write job stores them, so no second scan is needed.
    """
    spark = df.sparkSession
    create_namespace(spark, name.split(".", 1)[0])
    path = scratch_path(spark, name)
    observed = Observation(f"rows written to {name}")
    schema = df.schema
    if count:
        df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parted = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parted} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return spark.read.schema(schema).parquet(path), observed.get["rows"] if count else None
