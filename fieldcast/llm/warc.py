"""WARC archives of web pages, written and read as distributed text.

The reader trusts no record mark by itself, since a payload may hold one too.  Every
task cuts its part of a file at each mark and emits where a record there would end.
From these offsets, pointer jumping finds what can be reached from the start of the
file: with every round a record knows the record twice as many steps ahead, so a file of
n records takes log2(n) rounds.  Marks that are never reached lie inside payloads, and
the text cut there is put together again.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once: the one with the
smallest id as a response, the others as revisits that refer to it.  A null payload is
stored as an empty one.  Record ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.storage import stored
from fieldcast.operators.joins import broadcast_if_small
from fieldcast.session import scratch_path

MARK = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
REVISIT_BYTES = 100


def write_archives(pages: DataFrame, path: str | None = None, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2000-01-01T00:00:00Z") -> str:
    """Write one record per page to WARC files in the new folder ``path`` and return the folder."""
    path = path or scratch_path(pages.sparkSession, "warc")
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    long = rows.where(F.col("size") >= REVISIT_BYTES).select("id", "digest")
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = stored(long.join(first, "digest").where("id <> first").select("id", "first"), "revisits")
    rows = rows.join(broadcast_if_small(again, 100_000), "id", "left")
    revisit = F.col("first").isNotNull()
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MARK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        F.when(revisit, line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha256:"), "digest"), line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)
    return path


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every mark, with the place of each piece and what its header says."""
    text = spark.read.option("lineSep", MARK).text(path)
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("bytes"),
                       F.substring_index("value", BREAK, 1).alias("header"))
    field = lambda name, pattern: F.regexp_extract("header", rf"(?im)^{name}:\s*{pattern}\s*$", 1)
    rows = rows.withColumns({
        "size": F.octet_length("bytes").cast("bigint"), "skip": F.octet_length("header") + len(BREAK),
        "length": F.expr("try_cast(nullif(regexp_extract(header, '(?im)^content-length:[ \\\\t]*([0-9]{1,18})[ \\\\t\\\\r]*$', 1), '') as bigint)"),
        "type": field("warc-type", r"(\S+)"), "id": field("warc-record-id", r"<?([^>\s]+)>?"),
        "refers_to": field("warc-refers-to", r"<?([^>\s]+)>?")})
    whole = F.col("size") == F.col("skip") + F.col("length") + len(BREAK)
    body = F.expr("substring(bytes, skip + 1, cast(length as int))")
    return stored(rows.withColumn("digest", F.when(whole, F.sha2(body, 256))).drop("header"), "warc")


def _placed(pieces: DataFrame) -> DataFrame:
    """Add ``start``, the offset of each piece's mark in its file: sums within a block, then over blocks."""
    taken = F.col("size") + len(MARK)
    inside = Window.partitionBy("file", "block").orderBy("row")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (pieces.groupBy("file", "block").agg(F.sum(taken).alias("taken"))
              .select("file", "block", F.coalesce(F.sum("taken").over(before), F.lit(0)).alias("base")))
    return (pieces.withColumn("start", F.sum(taken).over(inside) - taken - len(MARK)).join(blocks, ["file", "block"])
            .withColumn("start", F.col("start") + F.col("base")).drop("base"))


def reachable(links: DataFrame) -> DataFrame:
    """Of ``file``, ``start``, ``next`` keep what a chain from offset 0 of the file reaches."""
    jumps = stored(links.select("file", "start", "next", (F.col("start") == 0).alias("reached")), "jumps")
    known = 0
    while (now := jumps.where("reached").count()) > known:
        known = now
        ahead = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        found = jumps.where("reached and next is not null").select("file", F.col("next").alias("start"), F.lit(True).alias("hit"))
        jumps = stored(jumps.join(ahead, ["file", "next"], "left").join(found.distinct(), ["file", "start"], "left")
                       .select("file", "start", F.col("further").alias("next"),
                               (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "jumps")
    return jumps.where("reached").select("file", "start")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``.

    Returns ``id``, ``type``, ``refers_to``, ``payload``, ``payload_bytes`` and
    ``payload_digest`` (SHA-256 of the payload as read).  Without ``payload`` in
    the query, payloads aren't moved.
    """
    pieces = _pieces(spark, path)
    placed = stored(_placed(pieces.drop("bytes")).withColumn(
        "next", F.col("start") + len(MARK) + F.col("skip") + F.col("length") + len(BREAK)), "warc")
    found = stored(reachable(placed.where("start >= 0 and length is not null")), "warc")
    records = placed.join(found, ["file", "start"])
    columns = ["id", "type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    place = ["file", "block", "row"]
    simple = (records.where("digest is not null").join(pieces.select(*place, "bytes"), place)
              .withColumn("payload", F.expr("substring(bytes, skip + 1, cast(length as int))")))
    # A record cut by marks in its payload owns all pieces up to the next reached one.
    owner = Window.partitionBy("file", "block").orderBy("start")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marked = placed.select(*place, "start").join(found.withColumn("own", F.col("start")), ["file", "start"], "left")
    carried = marked.groupBy("file", "block").agg(F.max("own").alias("own")).select(
        "file", "block", F.max("own").over(before).alias("earlier"))
    owned = (marked.withColumn("own", F.max("own").over(owner)).join(carried, ["file", "block"])
             .select(*place, F.col("start").alias("at"), F.coalesce("own", "earlier").alias("start")))
    cut = records.where("digest is null").select("file", "start", "id", "type", "refers_to", "skip", "length")
    parts = stored(owned.join(cut, ["file", "start"]), "warc")
    joined = (pieces.select(*place, "bytes").join(broadcast_if_small(parts, 100_000), place)
              .groupBy("file", "start", "id", "type", "refers_to", "skip", "length")
              .agg(F.array_sort(F.collect_list(F.struct("at", "bytes"))).alias("parts")))
    text = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, F.lit(MARK.encode()), x["bytes"]))
    cut = (joined.withColumn("bytes", text)
           .withColumn("payload", F.expr(f"substring(bytes, skip + {len(MARK) + 1}, cast(length as int))"))
           .withColumn("digest", F.sha2("payload", 256)))
    return simple.select(*columns[:4], F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest")).union(
        cut.select(*columns[:4], F.col("length"), F.col("digest")))
