"""The whole pipeline over the stored tables, and its stages on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir


def test_each_stage_keeps_the_documents_columns(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir("odd")), "test")
        assert docs.columns == columns and 0.5 * n < docs.count() <= n, name
        n = docs.count()


def test_columns_of_any_name_keep_their_values(spark):
    extra = ["id", "spans", "n_words", "hit_words", "hit_items", "quality_score", "simhash", "__row", "root", "more_spans", "a.b"]
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    docs = rows.select("*", *(F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        got = [r for r in kept.collect()]
        assert got and all(r[c] == f"{c} of {r.doc_id}" for r in got for c in extra), name


def test_run_gives_tokens_for_what_is_kept(spark):
    out = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert out.columns == ["doc_id", "token_ids", "n_tokens"]
    assert out.where("n_tokens > 0").count() > 100


def test_empty_documents_pass_through(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("sf0.001")).count() == 0, name
