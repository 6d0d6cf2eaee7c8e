"""Exact round trips through WARC files, with payloads that hold record marks themselves."""

import hashlib
import os

from fieldcast.llm import warc


def test_round_trip(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
    texts = ["", None, "short", "short", "é" * 60, "é" * 60, "é" * 60, "x" * 99, "x" * 99, fake, fake * 3 + "tail", "WARC/1.0\r\n",
             "head " + fake[:-2], "WARC/1.", "\r\n\r\n" * 9, "y" * 300_000 + fake, "Content-Length: 3\r\n\r\n" + fake]
    rows = [(100 - i, "http://a.example/\r\nx" if i % 2 else None, t, "clash") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for files, cut in ((1, "134217728"), (3, "200"), (1, "5000")):
        path = warc.write_archives(pages.coalesce(files), str(tmp_path / f"{files}-{cut}"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
        got = {r.id: r for r in warc.read_archives(spark, path).collect()}
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert len(got) == len(rows), (files, cut)
        for i, (page, _, text, _) in enumerate(rows):
            r, data = got[f"urn:page:{page}"], (text or "").encode()
            first = min(p for p, _, t, _ in rows if t == text)
            if len(data) >= 100 and page != first:
                assert (r.type, r.refers_to, r.payload_bytes) == ("revisit", f"urn:page:{first}", 0)
            else:
                assert (r.type, bytes(r.payload), r.payload_digest) == ("response", data, hashlib.sha256(data).hexdigest())
    assert any(f.startswith("part-") for f in os.listdir(path))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages)).count() == 0
