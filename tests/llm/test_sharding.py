"""Shards against plain longest-processing-time scheduling, with copies, ties and odd rows."""

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fieldcast.llm import sharding


def _one_by_one(loads, sizes):
    heap = [(load, i) for i, load in enumerate(loads)]
    heapq.heapify(heap)
    for size in sizes:
        load, i = heap[0]
        heapq.heapreplace(heap, (load + size, i))
    return sorted(load for load, _ in heap)


def test_equal_groups_are_dealt_as_if_one_by_one():
    rng = random.Random(1)
    for _ in range(300):
        loads = [float(rng.choice([0, 5, rng.randrange(1000)])) for _ in range(rng.randrange(1, 9))]
        size, n = float(rng.randrange(1, 30)), rng.randrange(200)
        want = _one_by_one(loads, [size] * n)
        assert sum(sharding.deal(loads, size, n)) == n and sorted(loads) == want


def _shards(df, shards):
    return sharding.assign_shards(df, F.col("text"), F.octet_length("text") + 1, shards).collect()


def test_loads_slots_and_groups(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randrange(400) + str(i % 150) for i in range(400)] + ["copy" * 50] * 120 + [None, "", "", "é" * 9]
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, Shard int")
    rows = _shards(docs.repartition(7), 5)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and {r.digest for r in rows} == {"kept"}
    size, homes, slots, groups = lambda t: len((t or "").encode()) + (t is not None), defaultdict(set), defaultdict(list), defaultdict(int)
    loads = defaultdict(int)
    for r in rows:
        homes[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += size(r.text)
        groups[r.text or ""] += size(r.text)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(loads.values()) == _one_by_one([0] * 5, sorted(groups.values(), reverse=True))


def test_empty_table_few_rows_and_written_folders(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "doc_id long, text string")
    assert _shards(docs.limit(0), 8) == []
    assert len({r.shard for r in _shards(docs, 8)}) == 2
    sharding.write_shards(docs, str(tmp_path / "out"), 2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.collect()) == [1, 2, 3]
    assert back.where("text = 'a'").select("shard").distinct().count() == 1
