"""Aligned tokens against a walk over all bytes, with texts that a tokenizer changes and rows without text."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldcast.llm import token_alignment


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    return (token_alignment.ByteLevelTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
            token_alignment.PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model")))


def _walk(text, both):
    """Groups and links of one text, byte by byte."""
    ids = [t.encode([" " + text])[0] for t in both]
    owner = [[i for i, k in enumerate(x) for _ in t.tokens[k]] for x, t in zip(ids, both)]
    data = [b"".join(t.tokens[k] for k in x) for x, t in zip(ids, both)]
    if data != [f" {text}".encode()] * 2:
        return [], []
    links = [(ids[0][a], ids[1][b]) for a, b in dict.fromkeys(zip(*owner))]
    cuts = [0] + [i for i in range(1, len(data[0])) if all(o[i] != o[i - 1] for o in owner)] + [len(data[0])]
    return [tuple([x[i] for i in dict.fromkeys(o[a:b])] for x, o in zip(ids, owner)) for a, b in zip(cuts, cuts[1:])], links


def test_shared_ends_of_random_intervals():
    rng = np.random.default_rng(1)
    for _ in range(300):
        first, second = (np.union1d(rng.integers(1, 200, rng.integers(1, 150)), [70, 200]) for _ in range(2))
        got = token_alignment.shared_ends(first, second, np.searchsorted(first, [70, 200]))
        assert first[got].tolist() == np.intersect1d(first, second).tolist()


def test_same_ids_as_the_tokenizer_of_the_file(both):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = ["  two  blanks\n\n", "it's <|endoftext|>", "ÄÖ 漢字 é  x", "123 4567", "a" * 5000]
    assert both[0].encode([" " + t for t in texts]) == [e.ids for e in plain.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_texts_that_end_with_one_blank(spark, both):
    texts = ["late rain ", "a\n ", " ", "rain  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in token_alignment.align_tokens(docs, *both).collect()}
    assert [got[i].second_ids for i in range(4)] == pieces.encode(texts)
    assert [got[i].first_ids for i in range(4)] == both[0].encode([" " + t for t in texts])
    assert all(r.n_links > 0 for r in token_alignment.link_support(docs, *both).collect())


def test_same_as_walking_over_all_bytes(spark, both):
    rng = random.Random(3)
    words = ["field", "weather", "don't", "naïve", "漢字仮名", "12,345.6", "مطر", "https://x.example/a?b=c", "\n", "  ", "🌧", "!\x1c", "\n b", "\t", "▁", "</s>", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(80)] + ["w" * 20_000, "rain"] + ["rain"] * 30
    rows = [(i, t, "lost") for i, t in enumerate(texts + [None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first_ends string").repartition(5)
    got = {r.doc_id: r for r in token_alignment.align_tokens(docs, *both).collect()}
    support = {r.doc_id: r for r in token_alignment.link_support(docs, *both).collect()}
    want = {i: _walk(t, both) if t else ([], []) for i, t, *_ in rows}
    count = Counter(link for _, links in want.values() for link in links)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert len(got) == len(support) == len(rows) and sum(1 for g, _ in want.values() if not g) < 70
    for i, (groups, links) in want.items():
        r = got[i]
        cuts = [list(zip([0, *e], e)) for e in (r.first_ends, r.second_ends)]
        assert [(r.first_ids[a:b], r.second_ids[c:d]) for (a, b), (c, d) in zip(*cuts)] == groups
        written = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        assert support[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert tuple(support[i])[1:4] == (len(r.first_ids), len(r.second_ids), len(groups))
        assert (support[i].n_links, support[i].n_best, support[i].count_sum) == (
            len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))


def test_tables_without_text(spark, both):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for some, n in ((docs, 2), (docs.limit(0), 0)):
        assert [tuple(r)[2:] for r in token_alignment.align_tokens(some, *both).collect()] == [([], [], [], [])] * n
        assert [tuple(r)[1:] for r in token_alignment.link_support(some, *both).collect()] == [(0, 0, 0, 0, "", 0, 0)] * n


def test_rows_of_a_pack_are_no_larger_than_a_text(spark, both):
    texts = [f"rain {i} and wind over field {i * 7919}" for i in range(3000)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, number long").coalesce(1)
    rows = token_alignment._packs(docs, both, "text").toArrow()
    assert len(set(rows["pack"].to_pylist())) == 1
    assert max(rows.slice(i, 1).combine_chunks().nbytes for i in range(0, len(rows), 50)) < 1000
    assert max(len(x) for x in rows["links"].drop_null().to_pylist()) <= 4 * max(map(len, texts))
