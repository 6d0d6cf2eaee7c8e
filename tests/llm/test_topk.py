"""Top-k rows against brute force, with ties, repeated and odd vectors."""

import random

import numpy as np
import pytest

from fieldcast.llm import topk


@pytest.mark.parametrize("block,at_once", [(65_536, 4096), (64, 7)])
def test_same_as_brute_force(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(block)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(80)] + [(400, [0.0] * 8), (401, [-0.5] * 8), (402, [0.25] * 3)]
    odd = [(500, None), (510, [1.0, None] + [0.0] * 6), (520, [float("nan")] * 8), (530, [float("inf")] * 8)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id int, embedding array<double>, score int")
    got = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k=5)
    whole = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in rows}
    want = set()
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert topk.top_k(vectors.where("vec_id = 520 or vec_id = 530").coalesce(1), vectors).count() == 0
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    assert topk.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
