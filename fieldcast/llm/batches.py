"""Arrow-batch helpers: add columns computed from whole texts, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text handled at once by one task; a single longer text is handled alone.
SLICE_BYTES = 1_000_000

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
          "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
          "array<double>": pa.list_(pa.float64()),
          "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(
              pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))}


def among_others(rows: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``rows``, which returns some of them with new values in the columns ``used``.

    All other columns travel in one struct, so none of their names can clash with what ``step`` adds.
    """
    others = [c for c in rows.columns if c not in used]
    struct = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)
    out = step(rows.select(*(F.col(f"`{c}`") for c in used), struct.alias("__others")))
    return out.select(*(F.col(f"`{c}`") if c in used else F.col("__others").getField(c).alias(c) for c in rows.columns))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every value; null counts as empty."""
    return pc.fill_null(column.cast(pa.string()), "").cast(pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``limit`` bytes (lists: elements)."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, column: str, make: Callable[[], Callable[[pa.RecordBatch], dict]],
              ddl: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Map runs of rows to new rows of schema ``ddl``.

    ``make`` is called once per task and returns the function that turns a
    slice of rows into ``{column: values}``; a slice may give any number of rows.
    """
    schema = T.StructType.fromDDL(ddl)
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in parts:
            for part in slices(batch, column, limit):
                out = work(part)
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, column: str, make: Callable[[], Callable[[pa.RecordBatch], dict]], ddl: str,
                keep: Callable[[dict], np.ndarray] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """Add the columns ``ddl`` that ``make()`` computes from each slice of rows.

    An input column of the same name is replaced.  With ``keep`` only rows
    whose flag it sets stay.  No shuffle: rows stay in their partition.
    """
    new = T.StructType.fromDDL(ddl)
    old = [f for f in df.schema if f.name not in new.names]
    types = [_ARROW[f.dataType.simpleString()] for f in new]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in parts:
            for part in slices(batch, column, limit):
                out = work(part)
                arrays = [part.column(f.name) for f in old] + [pa.array(out[f.name], t) for f, t in zip(new, types)]
                rows = pa.RecordBatch.from_arrays(arrays, names=[f.name for f in old] + new.names)
                yield rows.filter(pa.array(keep(out))) if keep else rows

    return df.mapInArrow(run, T.StructType(old + new.fields))
