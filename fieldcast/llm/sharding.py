"""Shards of near-equal size by longest-processing-time scheduling.

Rows of one group stay together.  Groups go, largest first, to the shard with the least
load so far, which a heap names.  Groups of equal size are interchangeable, so the schedule needs
only how many there are of each size: a table whose length has a fixed bound, as sizes are told
apart by their leading bits.  Each group then finds its shard by its place among the
groups of its size.  Groups and rows are numbered in range partitions; no task sees all of
them, and rows of a group with many copies are spread over ``SALTS`` keys in every join.

A null group counts as the empty one and a null size as zero.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.storage import stored

SALTS = 64
# Numbers that the schedule may hold, over all shards and sizes.
PLAN_BITS = 17


def deal(loads: list[float], size: float, n: int) -> list[int]:
    """How many of ``n`` groups of equal ``size`` each shard gets; ``loads`` grows by them.

    Same as giving them one by one to the least-loaded shard.  Most are given at once, up
    to the highest level that they can fill in all shards; the heap deals out the rest.
    """
    counts = np.zeros(len(loads), np.int64)
    if n > 4 * len(loads):
        at = np.array(loads)
        below = lambda level: np.maximum(np.ceil((level - at) / size), 0).astype(np.int64)
        low, high = at.min(), at.min() + size * (n + 1)
        while low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if below(middle).sum() <= n else (low, middle)
        counts = below(low)
    heap = [(load + int(k) * size, i) for i, (load, k) in enumerate(zip(loads, counts))]
    heapq.heapify(heap)
    for _ in range(n - int(counts.sum())):
        load, i = heap[0]
        counts[i] += 1
        heapq.heapreplace(heap, (load + size, i))
    for load, i in heap:
        loads[i] = load
    return counts.tolist()


def _placed(rows: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """``rows``, stored in ``order`` and numbered from 0 without gaps in a column ``place``."""
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    laid = stored(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .select("*", part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("at")),
                  purpose)
    before, total = [(-1, 0)], 0  # one entry for each range partition
    for k, count in sorted(laid.groupBy("part").count().collect()):
        before.append((k, total))
        total += count
    offsets = spark.createDataFrame(before, "part int, before bigint")
    return laid.join(F.broadcast(offsets), "part").withColumn("place", F.col("at") + F.col("before")).drop("part", "at", "before")


def _schedule(groups: DataFrame, shards: int) -> DataFrame:
    """Per rounded size, the place of its first group and the running counts of groups per shard."""
    loads, plan, first = [0.0] * shards, [], 0
    sizes = groups.groupBy("rounded").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).toArrow().to_pylist()
    for row in sorted(sizes, key=lambda r: -r["rounded"]):
        plan.append((row["rounded"], first, np.cumsum(deal(loads, row["bytes"] / row["n"], row["n"])).tolist()))
        first += row["n"]
    return groups.sparkSession.createDataFrame(plan, "rounded bigint, first bigint, ends array<bigint>")


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's number in its shard, from 0 without gaps.

    Rows with equal ``group`` share a shard.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    digest = F.unhex(F.sha2(F.coalesce(group.cast("string"), F.lit("")), 256))
    given = stored(rows.select(F.struct("*").alias("row"), digest.alias("digest"), F.monotonically_increasing_id().alias("number"),
                               F.coalesce(size, F.lit(0)).cast("bigint").alias("bytes")), "sized")
    given = given.withColumn("salt", F.col("number") % SALTS)
    parts = given.groupBy("digest", "salt").agg(F.sum("bytes").alias("bytes"))
    # The leading bits of a group's size; at least one, so that empty groups are dealt out, too.
    weight = F.greatest(F.sum("bytes"), F.lit(1))
    cut = F.greatest(F.length(F.bin("bytes")) - (PLAN_BITS - shards.bit_length()), F.lit(0))
    groups = parts.groupBy("digest").agg(weight.alias("bytes")).withColumn(
        "rounded", F.expr("bytes").bitwiseAND(-F.pow(F.lit(2), cut).cast("bigint")))
    groups = _placed(groups, [F.desc("rounded"), F.col("digest")], "groups")
    groups = groups.join(F.broadcast(_schedule(groups, shards)), "rounded").select(
        "digest", F.size(F.filter("ends", lambda end: end <= F.col("place") - F.col("first"))).alias("shard"))
    sharded = given.join(parts.select("digest", "salt").join(groups, "digest"), ["digest", "salt"])
    sharded = _placed(sharded.select("row", "number", "shard"), [F.col("shard"), F.col("number")], "shards")
    firsts = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return sharded.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, text: str = "text") -> None:
    """Write ``docs`` to ``path``, one folder ``shard=k`` for each shard, with copies of a text together."""
    found = assign_shards(docs, F.col(text), F.octet_length(text) + 1, shards)
    found.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
