"""SimHash near-duplicates, found exactly with vantage-point trees over Hamming distance.

A 64-bit fingerprint is read as four 16-bit quarters.  Two fingerprints at most
``max_bits`` apart differ by at most ``max_bits // 4`` bits in one quarter, so each
quarter gets its own vantage-point tree with that small search radius.  Every
tree node divides its quarter values by distance to a vantage value; by the
triangle inequality only values within the radius of the boundary must be sent to
both sides.  Each leaf is a shard that one task compares exactly.

The trees are built from the counts of the 65,536 possible quarter values, so
they see all fingerprints and stay of bounded size.  Exact copies share one
fingerprint and are compared once.  A shard returns one link per linked
fingerprint, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm import graph
from fieldcast.llm.batches import add_columns, among_others, text_bytes
from fieldcast.llm.storage import numbered, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints per shard that a tree aims at.
SHARD_POINTS = 50_000
# Candidate pairs compared at once, and fingerprints with equal quarter from which links are grown instead.
PAIRS_AT_ONCE = 2_000_000
DENSE = 1_500

_VALUES = np.arange(1 << 16, dtype=np.uint16)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` lower-cased words joined by one space."""
    words = b" ".join(text.lower().split())
    if not words:
        return []
    space = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    if len(space) + 1 <= size:
        return [xxhash.xxh64_intdigest(words, 42)]
    starts = [0, *(space[: len(space) + 1 - size] + 1).tolist()]
    ends = [*space[size - 1 :].tolist(), len(words)]
    digest = xxhash.xxh64_intdigest
    return [digest(words[a:b], 42) for a, b in zip(starts, ends)]


def simhash(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints: a bit is set if it is set in over half of a text's shingle hashes."""
    hashes = [np.array(_shingle_hashes(t, size), np.uint64) for t in texts]
    n = np.array([len(h) for h in hashes])
    of = np.repeat(np.arange(len(texts)), n) * 256
    parts = np.concatenate([*hashes, np.zeros(0, np.uint64)]).astype("<u8").view(np.uint8).reshape(-1, 8)
    out = np.zeros(len(texts), np.uint64)
    for k in range(8):
        seen = np.bincount(of + parts[:, k], minlength=256 * len(texts)).reshape(-1, 256)
        byte = np.packbits(2 * (seen @ _BITS) > n[:, None], axis=1, bitorder="little")[:, 0]
        out |= byte.astype(np.uint64) << np.uint64(8 * k)
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the fingerprint's 64 bits as a signed long; zero for a text without words."""

    def make():
        return lambda part: {"simhash": simhash(text_bytes(part.column(text)), shingle_words).view(np.int64)}

    return add_columns(docs, text, make, "simhash bigint")


def tree_shards(weight: np.ndarray, radius: int, target: int) -> list[np.ndarray]:
    """Leaves of a vantage-point tree over the 16-bit values that occur.

    Any two values within ``radius`` bits share at least one leaf.  A node is
    split while it holds over ``target`` fingerprints and a split helps.
    """
    leaves, todo = [], [np.flatnonzero(weight).astype(np.uint16)]
    while todo:
        values = todo.pop()
        total, best = weight[values].sum(), None
        if total > target and len(values) > 1:
            for vantage in values[:: max(1, len(values) // 8)]:
                distance = np.bitwise_count(values ^ vantage).astype(np.int64)
                inside = np.cumsum(np.bincount(distance, weights=weight[values], minlength=17))
                for bound in range(16):
                    kept = inside[bound], total - (inside[bound - radius] if bound >= radius else 0)
                    if best is None or max(kept) < best[0]:
                        best = max(kept), distance <= bound, distance > bound - radius
        if best is None or best[0] > 0.95 * total:
            if len(values):
                leaves.append(values)
        else:
            todo += [values[best[1]], values[best[2]]]
    return leaves


def _within(radius: int) -> list[int]:
    return _VALUES[np.bitwise_count(_VALUES) <= radius].tolist()


def _grow(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect each component of ``points``, grown outwards so that found points drop out."""
    left = points
    while len(left):
        seed, left = left[0], left[1:]
        frontier = np.array([seed], np.uint64)
        while len(frontier) and len(left):
            step, new = max(1, PAIRS_AT_ONCE // len(left)), []
            for i in range(0, len(frontier), step):
                near = (np.bitwise_count(frontier[i : i + step, None] ^ left) <= max_bits).any(axis=0)
                new.append(left[near])
                left = left[~near]
            frontier = np.concatenate(new)
            yield np.full(len(frontier), seed), frontier


def shard_links(points: np.ndarray, quarter: int, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint of a shard with one other of its component within the shard."""
    value = ((points >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)).astype(np.int64)
    order = np.lexsort((points, value))
    points, value = points[order], value[order]
    a, b = [], []
    for flip in _within(radius):
        low = np.searchsorted(value, value ^ flip, side="left")
        high = np.searchsorted(value, value ^ flip, side="right")
        here = np.arange(len(points))
        own = np.searchsorted(value, value, side="right") - np.searchsorted(value, value, side="left")
        dense = np.maximum(own, high - low) > DENSE
        for v in np.unique(value[dense & (value <= value ^ flip) & (high > low)]).tolist():
            both = points[(value == v) | (value == v ^ flip)]
            for x, y in _grow(both, max_bits):
                a.append(x)
                b.append(y)
        low = np.maximum(low, here + 1)  # each pair once
        many = np.where(dense, 0, np.maximum(high - low, 0))
        ends = np.cumsum(many)
        start = 0
        while start < len(points) and ends[-1] > (done := ends[start - 1] if start else 0):
            stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            n = many[start:stop]
            x = np.repeat(here[start:stop], n)
            y = np.arange(len(x)) + np.repeat(low[start:stop] - (ends[start:stop] - n - done), n)
            near = np.bitwise_count(points[x] ^ points[y]) <= max_bits
            a.append(points[x[near]])
            b.append(points[y[near]])
            start = stop
    if not a:
        return points[:0], points[:0]
    return _stars(np.concatenate(a), np.concatenate(b))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link per point to the first point of its component."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(points))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = root != np.arange(len(points))
    return points[other], points[root[other]]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values at most ``max_bits`` apart."""
    spark, radius = prints.sparkSession, max_bits // 4
    quarter = [F.shiftrightunsigned("simhash", 16 * q).bitwiseAND(0xFFFF) for q in range(4)]
    counts = (prints.select(F.posexplode(F.array(*quarter)).alias("quarter", "value"))
              .groupBy("quarter", "value").count().toArrow())
    of, value, count = (counts.column(c).to_numpy() for c in ("quarter", "value", "count"))
    routes, shards = [], 0
    for q in range(4):
        weight = np.zeros(1 << 16, np.int64)
        weight[value[of == q]] = count[of == q]
        leaves = tree_shards(weight, radius, shard_points)
        keys = np.concatenate([*leaves, np.zeros(0, np.uint16)])
        shard = np.repeat(np.arange(shards, shards + len(leaves)), [len(x) for x in leaves])
        order = np.argsort(keys, kind="stable")
        routes.append((np.searchsorted(keys[order], np.arange((1 << 16) + 1)), shard[order].astype(np.int32)))
        shards += len(leaves)
    sent = spark.sparkContext.broadcast(routes)

    def route(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            points = part.column("simhash").to_numpy()
            for q, (first, shard) in enumerate(sent.value):
                v = (points.view(np.uint64) >> np.uint64(16 * q)).astype(np.uint16).astype(np.int64)
                n = first[v + 1] - first[v]
                at = np.arange(n.sum()) + np.repeat(first[v] - (np.cumsum(n) - n), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), q, np.int32)), pa.array(shard[at]), pa.array(np.repeat(points, n))],
                    names=["quarter", "shard", "simhash"])

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        points = rows.column("simhash").to_numpy().view(np.uint64)
        a, b = shard_links(points, key[0].as_py(), radius, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.select("simhash").mapInArrow(route, "quarter int, shard int, simhash bigint")
    return routed.groupBy("quarter", "shard").applyInArrow(link, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` apart.  Null and empty texts have the
    fingerprint zero and are linked like any other.
    """
    prints = stored(add_fingerprints(docs.select(doc_id, text), text, shingle_words).select(doc_id, "simhash"),
                    "fingerprints")
    points = stored(prints.groupBy("simhash").agg(F.min(doc_id).alias("least")), "fingerprints")
    root = graph.components(link_fingerprints(points, max_bits)).toDF("simhash", "root")
    rooted = points.join(root, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select(doc_id, "simhash", "component_id")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest id.

    A document without an id stays only if its whole group has none.  Of rows with the same id in one
    group, one stays.  Keeps the columns of ``docs``, whatever their names.
    """
    key = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col("__row").alias("row"))

    def choose(rows: DataFrame) -> DataFrame:
        rows = numbered(rows, "documents")
        groups = group_near_duplicates(rows.withColumn("__key", key), "__key", text, **options)
        return rows.join(groups.where("__key.row = component_id.row").select(F.col("__key.row").alias("__row")), "__row", "left_semi")

    return among_others(docs, [doc_id, text], choose)
