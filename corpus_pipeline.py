"""Turns a raw document table into token ids for training, in five stored stages.

Good texts are kept, one of each near-duplicate group stays, benchmark passages
and personal data are cut out, and what is left is encoded.  Every stage reads
what the one before it wrote, so lost executors cost one stage at most; a new run starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import bpe, decontaminate, near_duplicates, privacy, quality
from fieldcast.llm.storage import stored
from fieldcast.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1").select("doc_id")
    model = quality.fit_quality(docs, trusted)
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; documents that are hardly anything else go."""
    return decontaminate.remove_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it."""
    return privacy.sanitise(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = bpe.encode(docs.select("doc_id", "text"), bpe.read_vocabulary(ranks))
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("keep good texts", keep_good_texts),
    ("keep one of each near-duplicate group", keep_one_of_each_group),
    ("cut benchmark passages", cut_benchmark_passages),
    ("hide personal data", hide_personal_data),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
