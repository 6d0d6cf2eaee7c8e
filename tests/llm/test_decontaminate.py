"""Benchmark hits against a brute-force search on small made-up texts."""

import random
import re

import pytest

from fieldcast.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        own = words(body)
        size = min(window, len(own))
        for run in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) == run:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(doc), len(hit), sorted(x for x in found if x is not None)


@pytest.mark.parametrize("block", [10**6, 60])
def test_hits_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "ça", "d1"]) for _ in range(n))
    items = [(str(i), text(rng.randint(1, 9) if i % 4 else 3)) for i in range(12)]
    items += [("x", None), ("y", "--"), (None, "odd one out"), ("0", items[0][1]), ("7", "another body")]
    texts = [text(rng.randint(0, 40)).replace(" ", rng.choice([" ", ", ", "\n"])) for _ in range(40)]
    texts += [None, "", "|", "an Odd one, out!", "another body"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("n_words", decontaminate.F.lit("clash"))
    got = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id string, text string"), window=5)
    rows = got.select("doc_id", "n_words", decontaminate.hit_count().alias("n"), "hit_items").collect()
    assert {r.doc_id: (r.n_words, r.n, r.hit_items) for r in rows} == {
        i: plain(t, items, 5) for i, t in enumerate(texts)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # whatever the number of blocks


def test_passages_are_cut_and_covered_texts_dropped(spark):
    items = spark.createDataFrame([(1, "the Quick brown fox jumps"), (2, "a b")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "Before, the quick (brown) fox jumps! After a b. End of it", 5), (2, "the quick brown fox jumps", 6),
                                  (3, None, 7), (4, "", 8), (5, "clean", 9)], "doc_id int, text string, n_hit int")
    kept = decontaminate.remove_items(docs, items, shortest=3)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "Before, ! After a b. End of it", 5), (3, None, 7), (4, "", 8),
                                                  (5, "clean", 9)]
    assert decontaminate.remove_items(docs, items.limit(0)).count() == 5
