"""Periodic passages against direct comparison of all words one period apart."""

import random

import numpy as np

from fieldcast.llm import jobs, periodic_runs, words


def _runs(w, exponent=4):
    found = {}
    for p in range(1, len(w) // exponent + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= exponent * p:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _text(rng):
    out = []
    while len(out) < rng.randrange(80):
        out += [rng.choice("abC") for _ in range(rng.randrange(1, 6))] * (rng.randrange(1, 12) if rng.random() < 0.5 else 1)
    return out


def test_grammar_tells_how_far_places_agree():
    rng = np.random.default_rng(4)
    for _ in range(30):
        symbols = np.concatenate([[90], np.repeat(rng.integers(0, 3, 60), rng.integers(1, 9, 60)), [91]]).astype(np.uint64)
        grammar = periodic_runs.Grammar(symbols)
        a = rng.integers(1, len(symbols) - 2, 200)
        b = rng.integers(a + 1, len(symbols) - 1)
        for forward in (True, False):
            step = 1 if forward else -1
            for x, y, got in zip(a, b, grammar.agree(a, b, forward)):
                x, y, n = x - (not forward), y - (not forward), 0
                while symbols[x] == symbols[y]:
                    x, y, n = x + step, y + step, n + 1
                assert n == got


def test_same_as_direct_comparison(spark):
    rng = random.Random(5)
    texts = [_text(rng) for _ in range(400)] + [["é"] * 5000, ["x", "y"] * 3, ["x"] * 5, ["x"] * 6]
    rows = [(i, " \t".join(t), "lost") for i, t in enumerate(texts)] + [(-1, None, "lost"), (-2, "", "lost"), (-3, " \n ", "lost")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.add_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        want = sorted((r for r in _runs(t) if r[1] >= 6), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in got[i].runs] == want
        gone = {j for start, length, period in want for j in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(t) if j not in gone)
    assert all(got[i].runs == [] and got[i].collapsed == "" for i in (-1, -2, -3))
    assert periodic_runs.add_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "z a b a b a b a b a q q q q q q q q"), (2, "a b"), (3, None)], "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in jobs.periodic_passages(docs).collect()}
    assert got == {1: (2, 10, 8, 1, 8000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


def test_case_matters_and_words_hash_alike():
    found = words.split([b"Aa aA aa AA"], words.AS_WRITTEN)
    assert len(set(found.hash.tolist())) == 4 and len(set(words.split([b"Aa aA aa AA"]).hash.tolist())) == 1
