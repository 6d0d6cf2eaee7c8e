"""Counts and base score against plain counting; the mixture must beat it on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fieldcast.llm import ngram_model


def tokens(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split() + [None]


@pytest.mark.parametrize("pack,bits,levels", [(8_000_000, 8, 1), (500, 2, 3)])
def test_scores(spark, monkeypatch, pack, bits, levels):
    monkeypatch.setattr(ngram_model, "PACK_BYTES", pack)
    monkeypatch.setattr(ngram_model, "FAN_BITS", bits)
    met, answers = [], ngram_model._answers
    monkeypatch.setattr(ngram_model, "_answers", lambda asked, left: met.append(len(left)) or answers(asked, left))
    rng = random.Random(8)
    follow = {w: rng.choices("The cat sat on a mat é and then it ran".split(), k=3) for w in
              "The cat sat on a mat é and then it ran".split()}
    rows = []
    for i in range(300):
        said = ["cat"]
        for _ in range(rng.randint(0, 30)):
            said.append(rng.choice(follow[said[-1]]))
        rows.append((i, " ".join(said) + (f" rare{i}\n" if i % 7 == 0 else ""), i % 5 != 1, "clash"))
    rows += [(300, None, True, ""), (301, "", False, ""), (302, "cat " * 3000, None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, train boolean, score string")
    got = {r.doc_id: r for r in ngram_model.score_texts(docs, "train").collect()}
    count = Counter(t for _, text, train, _ in rows if train for t in tokens(text))
    total = sum(count.values())
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        own = tokens(text)
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base)
    held = [i for i, _, train, _ in rows[:300] if not train]
    assert sum(got[i].score for i in held) > 0.75 * sum(got[i].base_score for i in held)
    assert max(met) == levels
    assert ngram_model.score_texts(docs.limit(0), "train").count() == 0


def test_packed_numbers_return():
    for x in ([], [0, 0], [1, 255, 256], [3, 5_000_000_000], [2**64 - 1]):
        x = np.array(x, np.uint64)
        assert np.array_equal(ngram_model._numbers(ngram_model._planes(x)), x)


def test_weights_prefer_the_better_estimate():
    groups = np.array([[0.9, 0.1, 0.01], [0.0, 0.2, 0.01]])
    weights = ngram_model.learn_weights(groups, np.array([3, 5]), np.array([100, 100]))
    assert weights[3, 0] > 0.9 and weights[5, 1] > 0.9 and np.allclose(weights.sum(axis=1), 1)
