"""Dense surrogate keys 1..N in a chosen order, without a one-partition window.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-partitioned on the order, sorted within
each partition, and numbered by position inside their partition plus the
number of rows in all earlier partitions.  The per-partition counts have
one entry per partition, so their size is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PID = "__fc_pid"
_MID = "__fc_mid"


def _as_order(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def dense_ids(df: DataFrame, order: list[str | Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 1..N by ``order``.

    ``order`` must be a total order over the rows (unique keys) so that the
    numbering is deterministic.  Plain column names sort ascending with nulls
    last.  ``num_partitions`` is the number of ranges (by default the
    session's shuffle partitions).  The partitioned, sorted rows are persisted once so that the
    counts and the numbering read the same partitions; a lost block is
    rebuilt from the same range bounds.  The counts have one entry per
    partition, so they are brought to the driver and applied as a literal
    offset table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_order = [_as_order(c) for c in order]
    tagged = (
        df.repartitionByRange(n, *sort_order)
        .sortWithinPartitions(*sort_order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = dict(tagged.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets or [0]]), F.col(_PID) + 1)
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return tagged.withColumn(name, (offset + position + 1).cast("long")).drop(_PID, _MID)
