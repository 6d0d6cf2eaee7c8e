"""Relational database tables over JDBC: batched writes and range-split reads.

The database must be reachable from every executor: writes go out from
each task in batches, and reads are split into ``num_partitions`` ranges of
a numeric, date or time column, each range read by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SIZE = 10_000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = BATCH_SIZE) -> None:
    """Replace ``table`` with ``df``, inserting ``batch_size`` rows per round trip."""
    (df.write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
     .save())


def read_table(spark: SparkSession, url: str, table: str, split_column: str, lower, upper, num_partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``split_column``.

    Timestamps without a zone come back as wall-clock ``timestamp_ntz``
    values whatever the session time zone.
    """
    return (spark.read.format("jdbc")
            .options(url=url, dbtable=table, partitionColumn=split_column, lowerBound=str(lower),
                     upperBound=str(upper), numPartitions=str(num_partitions), preferTimestampNTZ="true",
                     **(properties or {}))
            .load())


def time_range_clauses(column: str, lower, upper, num_partitions: int) -> list[str]:
    """``WHERE`` clauses splitting wall-clock ``column`` into ``num_partitions`` equal ranges.

    The ranges are open at both ends, so together they cover every row;
    rows without a time go to the first range.  Times are written as JDBC
    timestamp escapes, which every driver understands, and the column name is
    quoted as Spark quotes it when it creates the table.
    """
    span = (upper - lower) / num_partitions if upper > lower else None
    edges = [lower + span * i for i in range(1, num_partitions)] if span else []

    def ts(value) -> str:
        return "{ts '" + value.isoformat(sep=" ") + "'}"

    quoted = f'"{column}"'
    clauses = []
    bounds = [None, *edges, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        parts = []
        if lo is not None:
            parts.append(f"{quoted} >= {ts(lo)}")
        if hi is not None:
            parts.append(f"{quoted} < {ts(hi)}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        clauses.append(clause if lo is not None else f"({clause}) OR {quoted} IS NULL")
    return clauses


def read_time_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel ranges of the wall-clock time ``column``, one task per range."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=time_range_clauses(column, lower, upper, num_partitions),
                           properties=props)


def round_trip(df: DataFrame, url: str, table: str, split_column: str, num_partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Write ``df`` to ``table`` and read it back split on ``split_column``.

    Column names and types are restored to those of ``df``; the split bounds
    are the column's least and greatest values.  Wall-clock time columns are
    split with explicit range clauses, numeric and date columns by Spark's
    own range partitioning.
    """
    bounds = df.agg(F.min(split_column), F.max(split_column)).first()
    write_table(df, url, table, properties)
    lower, upper = bounds[0], bounds[1]
    kind = df.schema[split_column].dataType.typeName()
    if kind == "timestamp_ntz" and lower is not None:
        back = read_time_ranges(df.sparkSession, url, table, split_column, lower, upper, num_partitions, properties)
    else:
        if lower is None:
            lower = upper = 0
        back = read_table(df.sparkSession, url, table, split_column, lower, upper, num_partitions, properties)
    by_upper = {c.upper(): c for c in back.columns}
    return back.select(*[F.col(by_upper.get(f.name.upper(), f.name)).cast(f.dataType).alias(f.name)
                         for f in df.schema.fields])
