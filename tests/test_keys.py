"""Dense ids are exactly 1..N in the requested order, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldcast.operators.keys import dense_ids


@settings(max_examples=15, deadline=None)
@given(keys=st.lists(st.tuples(st.text(max_size=3), st.integers(-5, 5)), unique=True, max_size=40),
       parts=st.integers(1, 7))
def test_dense_ids_follow_order(spark, keys, parts):
    df = spark.createDataFrame(keys or [], "name string, n int").repartition(parts)
    got = [(r.name, r.n, r.id) for r in dense_ids(df, ["name", "n"], "id", num_partitions=parts).collect()]
    expected = sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
    assert sorted(got, key=lambda r: r[2]) == [(a, b, i + 1) for i, (a, b) in enumerate(expected)]


def test_nulls_sort_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    got = sorted((r.id, r.name) for r in dense_ids(df, ["name"], "id").collect())
    assert got == [(1, "a"), (2, "b"), (3, None)]
