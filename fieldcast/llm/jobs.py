"""Corpus jobs over stored tables: each takes a session and the tables' folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import (
    bpe, decontaminate, language, near_duplicates, ngram_model, page_text, periodic_runs, privacy, quality, sharding, token_alignment,
    topk, warc,
)
from fieldcast.llm.storage import stored
from fieldcast.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def _fold(key: str, folds: int) -> F.Column:
    """Number of the fold that a row falls in, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, tables_dir, "benchmark", "item_id", "text"))
    n_hit = decontaminate.hit_count()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of training."""
    held = _fold("doc_id", 4) == 2
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held))
    return language.add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a third of them is held out of training."""
    held = _fold("doc_id", 3) == 1
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    good = _table(spark, tables_dir, "labels", "doc_id", "quality").where("quality = 1")
    model = quality.fit_quality(docs.where(~held), good.where(~held))
    return quality.add_quality(docs, model).select(
        "doc_id", held.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE encoding of each document and the bytes its ids decode to, as digests.

    ``ranks`` is the rank file, by default the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = bpe.read_vocabulary(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode(_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    coded = coded.withColumns({"n_tokens": F.size("token_ids").cast("bigint"), "ids_sha256": F.sha2(ids, 256)})
    return bpe.decode(coded, vocabulary).select("doc_id", "n_tokens", "ids_sha256",
                                                F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected entities of each document, and with them the terms that reveal one."""
    found = privacy.add_spans(_table(spark, tables_dir, "documents", "doc_id", "text"))
    kinds = privacy.KINDS[:4]
    of = lambda *some: F.filter("spans", lambda s: F.split(s, ":")[0].isin(*some))
    return found.select("doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds),
                        F.sha2(F.array_join(of(*kinds), ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products over all vectors for every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them."""
    held = _fold("doc_id", 5) == 1
    docs = _table(spark, tables_dir, "documents", "doc_id", "text").withColumn("train", ~held)
    return ngram_model.score_texts(docs, "train").withColumn("held_out", held)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = page_text.add_main_text(_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to WARC archives, read them back and list the records."""
    path = warc.write_archives(_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    number = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1)
    found = stored(warc.read_archives(spark, path).select(
        number("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.expr("try_cast(nullif(regexp_extract(refers_to, '^urn:page:(-?[0-9]+)$', 1), '') as bigint)").alias("refers_to")), "warc")
    told = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    revisits = found.where("record_type = 'revisit'").join(told, "refers_to").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to")
    return found.where("record_type = 'response'").union(revisits)


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of each document, with copies of a text together and near-equal bytes per shard."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    found = sharding.assign_shards(rows, F.col("digest"), F.col("size"), shards)
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Runs of each document of ``docs`` (``doc_id``, ``text``), the one with most periods, and digests of all and of what is left."""
    found = periodic_runs.add_runs(docs.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("exponent"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
                                                   r["period"].cast("string"), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how usual their links are.

    ``folder`` holds both tokenizer files, by default the one named by ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    both = (token_alignment.ByteLevelTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
            token_alignment.PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model")))
    found = token_alignment.link_support(_table(spark, tables_dir, "documents", "doc_id", "text"), *both)
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
                        "count_sum", "groups_sha256")
