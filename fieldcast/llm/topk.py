"""Exact top-k inner products with a bit-sliced index.

Vector components become integers, ``floor(scale * x)``.  A block of rows stores the
upper bits of each component as bitmaps, one bit per row.  For a query, the slices
of all components are added up with bitmap arithmetic, weighted by the bits of the
query's components; a negative weight adds the complement.  Going from the most
significant sum slice downward gives the k-th best sum.  The bits left out bound
the error, so only rows near that boundary or above it are scored exactly.

Vectors that are null or hold a null or non-finite component take no part.  Of
vectors of different length the missing components count as zero.  Components
must stay below 2**20 in size after scaling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
SLICES = 5
# Query vectors sent to all tasks at once; more are handled in several passes.
QUERIES_AT_ONCE = 4096


class BitSlicedIndex:
    """Bitmaps of a block of integer rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        above = rows - rows.min(axis=0)
        self.shift = max(0, int(above.max(initial=0)).bit_length() - SLICES)
        pad = -len(rows) % 64
        bits = ((above >> self.shift)[:, :, None] >> np.arange(SLICES)) & 1
        packed = np.packbits(np.pad(bits.astype(bool), ((0, pad), (0, 0), (0, 0))), axis=0, bitorder="little")
        plain = np.ascontiguousarray(np.moveaxis(packed, 0, -1)).view(np.uint64)
        self.slices = np.stack([plain, ~plain])  # [negative weight, component, slice, word]
        self.valid = np.packbits(np.arange(len(rows) + pad) < len(rows), bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of each row's weighted sum, least significant first."""
        size, negative = np.abs(query), (query < 0).astype(int)
        width = int(size.max(initial=0)).bit_length()
        out, carried, place = [], [], 0
        while place < width + SLICES - 1 or carried:
            waiting, carried = carried, []
            for s in range(SLICES):
                if 0 <= place - s < width:
                    use = np.flatnonzero(size >> (place - s) & 1)
                    waiting.append(self.slices[negative[use], use, s])
            maps = np.concatenate([*waiting, np.zeros((1, len(self.valid)), np.uint64)])
            while len(maps) > 1:  # full adders turn three maps into a sum and a carry
                if len(maps) == 2:
                    maps = np.concatenate([maps, np.zeros_like(maps[:1])])
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                either = a ^ b
                carry = a & b | either & c
                carried.append(carry)
                maps = np.concatenate([either ^ c, maps[3 * n :]])
            out.append(maps[0])
            carried = [c[keep] for c in carried if (keep := c.any(axis=1)).any()]
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best ``k`` rows but ``own``, ties to the smaller id."""
        sums = self.sums(query)
        sure, equal, bound = np.zeros_like(self.valid), self.valid, 0
        for place in range(len(sums) - 1, -1, -1):  # one more than k, as the own row may be among them
            more = sure | equal & sums[place]
            if np.bitwise_count(more).sum() > k:
                equal, bound = equal & sums[place], bound | 1 << place
            else:
                sure, equal = more, equal & ~sums[place]
        error = ((1 << self.shift) - 1) * int(np.abs(query).sum())
        bound = max(0, bound - (error >> self.shift))
        above, equal = np.zeros_like(self.valid), self.valid
        for place in range(max(len(sums), bound.bit_length()) - 1, -1, -1):
            bit = sums[place] if place < len(sums) else np.zeros_like(self.valid)
            if bound >> place & 1:
                equal = equal & bit
            else:
                above, equal = above | equal & bit, equal & ~bit
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        near = near[self.ids[near] != own]
        score = self.rows[near] @ query
        best = np.lexsort((self.ids[near], -score))[:k]
        return self.ids[near[best]], score[best]


def _integers(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer rows of the usable vectors."""
    keep = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False))
    ids, vectors = ids.take(pa.array(keep)), vectors.take(pa.array(keep))
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(size), size.max(initial=0)))
    rows[np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    good = np.isfinite(rows).all(axis=1)
    return ids.to_numpy(zero_copy_only=False)[good].astype(np.int64), np.floor(scale * rows[good]).astype(np.int64)


def _blocks(parts: Iterator[pa.RecordBatch], scale: float) -> Iterator[BitSlicedIndex]:
    def index() -> Iterator[BitSlicedIndex]:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, rows = _integers(table.column(0).chunk(0), table.column(1).chunk(0), scale)
        if len(ids):  # a block may hold no usable vector
            yield BitSlicedIndex(ids, rows)

    held, n = [], 0
    for part in parts:
        held.append(part)
        n += part.num_rows
        if n >= BLOCK_ROWS:
            yield from index()
            held, n = [], 0
    if n:
        yield from index()


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    A row never answers for itself.  Each task returns its ``k`` best per query.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), vector)
    asked = queries.select(F.col(key).cast("bigint").alias("id"), vector)
    passes = asked.count() // QUERIES_AT_ONCE + 1
    found = None
    for i in range(passes):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        some = (np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
        if table.num_rows:
            some = _integers(table.column(0).chunk(0), table.column(1).chunk(0), scale)
        sent = spark.sparkContext.broadcast(some)

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for index in _blocks(parts, scale):
                wide = max(index.rows.shape[1], sent.value[1].shape[1])
                if index.rows.shape[1] < wide:
                    index = BitSlicedIndex(index.ids, np.pad(index.rows, ((0, 0), (0, wide - index.rows.shape[1]))))
                for own, query in zip(*sent.value):
                    ids, score = index.top(np.pad(query, (0, wide - len(query))), k, own)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), own)), pa.array(ids), pa.array(score)],
                                                     names=["query_id", "vec_id", "score"])

        part = rows.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
