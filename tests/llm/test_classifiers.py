"""Language and quality models: held-out accuracy on made-up texts, and odd rows."""

import random

from pyspark.sql import functions as F

from fieldcast.llm import language, quality

SYLLABLES = {"xa": ["the", "ing", "ow", "sh", "ly", "er"], "xb": ["ção", "que", "nho", "ei", "os", "ra"],
             "xc": ["sch", "ung", "ein", "keit", "zu", "ä"]}


def invented(rng, lang, words):
    part = SYLLABLES[lang]
    return " ".join("".join(rng.choices(part, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_languages_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, rng.randint(3, 60)), lang) for i in range(400) for lang in [rng.choice([*SYLLABLES])]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 250").union(docs.sparkSession.createDataFrame(
        [(1000, "no label", None), (1001, None, "xa"), (1002, "", "xb")], docs.schema)))
    assert model.languages == ["xa", "xb", "xc"]
    got = language.add_language(docs.where("doc_id >= 250").withColumn("score", F.lit("clash")), model)
    assert got.where("lang = lang_pred and score between 0 and 1").count() >= 148
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 !"), (4, "x" * 200_000)], "id int, text string")
    out = {r.id: r for r in language.add_language(odd, model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and out[1].rejected and out[4].lang_pred in model.languages
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.add_language(odd, empty).collect()} == {"und"}


def test_quality_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        text, bad = invented(rng, "xa", rng.randint(20, 90)), i % 5 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join(w for w in text.split()[:4] for _ in range(20))
        rows.append((i, text, int(not bad), "clash"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int, quality_score string")
    trusted = docs.where("quality = 1 and doc_id < 700").select("doc_id")
    model = quality.fit_quality(docs.where("doc_id < 1000"), trusted)
    assert 0.7 < model.prior < 0.9
    scored = quality.add_quality(docs.where("doc_id >= 1000"), model)
    assert scored.where("(quality_score >= 0.5) = (quality = 1)").count() >= 490
    kept = quality.add_quality(docs, model, good_only=True)
    assert kept.where("quality = 0").count() <= 5 and kept.where("quality = 1").count() >= 1190
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (4, "word " * 50_000)], "id int, text string")
    out = {r.id: r.quality_score for r in quality.add_quality(odd, model).collect()}
    assert len(out) == 4 and all(0 <= s <= 1 for s in out.values()) and out[1] == out[2]
    assert quality.fit_quality(docs.limit(0), trusted) is None
    assert quality.fit_quality(docs, trusted.limit(0)) is None
    assert {r.quality_score for r in quality.add_quality(odd, None).collect()} == {0.5}
