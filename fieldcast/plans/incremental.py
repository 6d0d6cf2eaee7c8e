"""Incremental upkeep: stage, merge and re-total only what new loads touched.

The tables are plain Parquet folders.  Every write replaces whole storage
partitions with dynamic partition overwrite, and each job derives its
progress from what is already stored, so a job that stops part way can
simply be run again: it redoes the unfinished step and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.operators import staging
from fieldcast.operators.warehouse import daily_chill
from fieldcast.sources.schemas import LOCATION_KEY, READING, READING_COLUMNS, struct
from fieldcast.sources.tables import kept

BATCH_COLUMN = "staged_upto"
DATE_COLUMN = "date"
# Keyed tables are stored by calendar month: a daily load rewrites one month,
# and a folder per month keeps the file count low.
MONTH_COLUMN = "month"
CHILL_DAY = "city string, latitude double, longitude double, date date, total_chill_units double, hours bigint"


def _month(c: F.Column) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _ntz(value) -> F.Column:
    """A wall-clock literal from a stored text or a naive datetime, never shifted by a zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _stamp(c: F.Column) -> F.Column:
    """Fixed-width text of a wall-clock time; its text order is its time order."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _replace_months(df: DataFrame, path: str) -> None:
    """Replace the months that ``df`` holds in the table at ``path``.

    Tasks gather whole months first, so they write few files.  If the table
    exists, ``df`` may read it, so the rows are stored elsewhere before they
    replace anything; the first rows of a table are written once.
    """
    months = df.hint("rebalance", MONTH_COLUMN)
    _overwrite_partitions(kept(months, "months") if _exists(df.sparkSession, path) else months, path, MONTH_COLUMN)


# ----------------------------------------------------------- staged history


def staged_upto(spark: SparkSession, staged_path: str):
    """Greatest load time already staged (None before the first run).

    It is read from the partition values, one per run, not from the rows.
    """
    if not _exists(spark, staged_path):
        return None
    stored = spark.read.schema(f"{READING}, {BATCH_COLUMN} string").parquet(staged_path)
    return stored.agg(F.max(BATCH_COLUMN)).first()[0]


def stage_new_loads(raw_history: DataFrame, staged_path: str) -> int:
    """Stage the complete, distinct rows of loads newer than those staged; return rows added.

    A run's rows form one partition named by the greatest load time they
    hold.  Every earlier run's rows have smaller load times, so a new row can
    never equal a staged one; if the run stops before its partition is
    committed, the next run starts from the same point.
    """
    spark = raw_history.sparkSession
    upto = staged_upto(spark, staged_path)
    new = raw_history if upto is None else raw_history.filter(F.col("inserted_at") > _ntz(upto))
    rows = staging.stg_hourly_weather(new).persist()
    newest = rows.agg(F.max(_stamp(F.col("inserted_at")))).first()[0]
    if newest is None:
        rows.unpersist()
        return 0
    added = rows.count()
    _overwrite_partitions(rows.withColumn(BATCH_COLUMN, F.lit(newest)), staged_path, BATCH_COLUMN)
    rows.unpersist()
    return added


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The incrementally staged history, as the eleven reading columns."""
    if not _exists(spark, staged_path):
        return spark.createDataFrame([], struct(READING))
    return spark.read.schema(f"{READING}, {BATCH_COLUMN} string").parquet(staged_path).select(*READING_COLUMNS)


# ---------------------------------------------------------- keyed history


def merge_loads(rows: DataFrame, table_path: str, usable=staging.complete_readings) -> None:
    """Merge raw history rows into the table keyed by location and hour.

    Only rows kept by ``usable`` take part (complete rows by default).  A stored row is replaced by one with a
    greater load time, or an equal one that sorts first on the measures;
    since the pick is a maximum, merging loads in any order or split, or a
    load again, ends in the same table.  Only the dates the rows touch are
    read and rewritten.
    """
    spark = rows.sparkSession
    # Exact copies need no folding first: they cannot change the pick, and every task keeps only its top row of an hour.
    incoming = usable(rows).select(*READING_COLUMNS).withColumn(MONTH_COLUMN, _month(F.col("weather_time")))
    touched = incoming.select(MONTH_COLUMN).distinct()
    if _exists(spark, table_path):
        stored = _read_monthly(spark, table_path, READING).join(F.broadcast(touched), MONTH_COLUMN, "left_semi")
        candidates = stored.unionByName(incoming)
    else:
        candidates = incoming
    merged = staging.one_per_hour(candidates).withColumn(MONTH_COLUMN, _month(F.col("weather_time")))
    _replace_months(merged, table_path)


def _read_monthly(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, {MONTH_COLUMN} string").parquet(path)


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame:
    return _read_monthly(spark, table_path, READING).select(*READING_COLUMNS)


# ------------------------------------------------------------- daily chill


def _state_path(table_path: str) -> str:
    return table_path.rstrip("/") + "._progress"


def chill_of_days(raw_history: DataFrame, days: DataFrame) -> DataFrame:
    """Chill totals of the location-days listed in ``days``.

    Days are totalled before they are joined, so hourly rows are dealt out only once, over
    as many tasks as they need.
    """
    return daily_chill(staging.dated_history(raw_history)).join(days, [*LOCATION_KEY, DATE_COLUMN], "left_semi")


def refresh_daily_chill(raw_history: DataFrame, table_path: str) -> int:
    """Recompute the chill totals of the location-days touched by new loads; return how many.

    Progress is the greatest load time processed, stored beside the table
    after the table is committed.  A rerun after a stop in between
    recomputes the same days to the same totals.
    """
    spark = raw_history.sparkSession
    state = _state_path(table_path)
    done = spark.read.parquet(state).first()[0] if _exists(spark, state) else None
    new = raw_history if done is None else raw_history.filter(F.col("inserted_at") > _ntz(done))
    touched = new.filter(F.col("weather_time").isNotNull()).select(
        *LOCATION_KEY, F.to_date("weather_time").alias(DATE_COLUMN)).distinct().persist()
    bounds = touched.agg(F.min(DATE_COLUMN), F.max(DATE_COLUMN), F.count(F.lit(1))).first()
    newest = new.agg(F.max(_stamp(F.col("inserted_at")))).first()[0]
    if bounds[2] == 0:
        touched.unpersist()
        return 0
    lo, hi = bounds[0], bounds[1]
    # The date range reaches the Parquet scan, so only row groups of touched dates are read.
    window = raw_history.filter(
        (F.col("weather_time") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("weather_time") < F.date_add(F.lit(hi), 1).cast("timestamp_ntz"))
    )
    fresh = chill_of_days(window, touched).select(*LOCATION_KEY, DATE_COLUMN, "total_chill_units", "hours")
    fresh = fresh.withColumn(MONTH_COLUMN, _month(F.col(DATE_COLUMN)))
    if _exists(spark, table_path):
        months = touched.select(_month(F.col(DATE_COLUMN)).alias(MONTH_COLUMN)).distinct()
        others = (_read_monthly(spark, table_path, CHILL_DAY)
                  .join(F.broadcast(months), MONTH_COLUMN, "left_semi")
                  .join(touched, [*LOCATION_KEY, DATE_COLUMN], "left_anti"))
        fresh = fresh.unionByName(others)
    _replace_months(fresh, table_path)
    spark.createDataFrame([(newest,)], "done string").write.mode("overwrite").parquet(state)
    n = bounds[2]
    touched.unpersist()
    return n


def read_daily_chill(spark: SparkSession, table_path: str) -> DataFrame:
    return _read_monthly(spark, table_path, CHILL_DAY).drop(MONTH_COLUMN)

