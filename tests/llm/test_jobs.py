"""Reports of the corpus jobs on the dirty tables against plain computations over the same rows."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import tiktoken
import xxhash

from conftest import data_dir
from fieldcast.llm import bpe, jobs

ODD = data_dir("odd")
SPACES = r"[^\x20\x09-\x0D]+"


def rows_of(name, *columns):
    return duckdb.sql(f"SELECT {', '.join(columns)} FROM read_parquet('{ODD}/{name}.parquet')").fetchall()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def collected(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_benchmark_hits(spark):
    split, windows = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)), {}
    for item, text in rows_of("benchmark", "item_id", "text"):
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    sizes, want = {len(w) for w in windows}, Counter()
    for doc, text in rows_of("documents", "doc_id", "text"):
        own, hit, items = split(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want[doc, len(own), len(hit), len(names), sha(",".join(names)), bool(hit)] += 1
    assert collected(jobs.benchmark_hits(spark, ODD), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_token_ids(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    plain, want = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}), Counter()
    for doc, text in rows_of("documents", "doc_id", "text"):
        ids = plain.encode_ordinary(text or "")
        want[doc, len(ids), sha(",".join(map(str, ids))), sha((text or "").encode())] += 1
    assert collected(jobs.token_ids(spark, ODD), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_fingerprints_and_components(spark):
    prints = []
    for doc, text in rows_of("documents", "doc_id", "text"):
        own = re.findall(SPACES, lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]).encode(), 42) for i in range(max(1, len(own) - 3) if own else 0)]
        prints.append((doc, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    values, root = sorted({p for _, p in prints}), {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    least = {}
    for doc, p in prints:
        least[find(p)] = min(doc, least.get(find(p), doc))
    want = Counter((doc, f"{p:016x}", least[find(p)]) for doc, p in prints)
    assert collected(jobs.near_duplicate_groups(spark, ODD), "doc_id", "fingerprint", "component_id") == want


def test_unigram_likelihood(spark):
    texts = [(doc, re.findall(SPACES, lower(text)) + [None]) for doc, text in rows_of("documents", "doc_id", "text")]
    held = lambda doc: zlib.crc32(str(doc).encode()) % 5 == 1
    count = Counter(w for doc, own in texts if not held(doc) for w in own)
    total = count.total()
    score = lambda w: math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1)))
    want = Counter((doc, held(doc), len(own), sum(w in count for w in own), total, round(sum(map(score, own)), 4)) for doc, own in texts)
    got = jobs.text_likelihood(spark, ODD).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_archived_pages(spark):
    pages = [(page, (html or "").encode()) for page, html in rows_of("pages", "page_id", "html")]
    first = {}
    for page, data in sorted(pages):
        if len(data) >= 100:
            first.setdefault(data, page)
    want = Counter((p, len(d), sha(d), *(("response", None) if first.get(d, p) == p else ("revisit", first[d]))) for p, d in pages)
    assert collected(jobs.archived_pages(spark, ODD), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_nearest_vectors(spark):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows_of("embeddings", "vec_id", "embedding")
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = Counter()
    for q, query in vectors.items():
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors.items() if i != q)[:5]
            want.update((q, r, i, -s) for r, (s, i) in enumerate(scores, 1))
    assert collected(jobs.nearest_vectors(spark, ODD), "query_id", "rank", "vec_id", "score") == want
