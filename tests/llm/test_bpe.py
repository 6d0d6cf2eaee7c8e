"""Encoding against a public tokenizer library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from fieldcast.llm import bpe


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_same_ids_as_the_library_and_exact_round_trip(spark, vocabulary):
    rng = random.Random(5)
    texts = [None, "", " ", "a" * 3000, "ab" * 700, " " * 900 + "x", "It's 12 o'clock  \n\n now<|endoftext|>", "漢字かな 😀é́\u0000 ñ",
             "".join(rng.choice("aeinrst") for _ in range(2000)), "the cat sat on the mat " * 50]
    texts += ["".join(chr(rng.choice([32, 97, 101, 116, 104, 233, 1078, 9, rng.randint(33, 2000)])) for _ in range(80))
              for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == known.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
    assert len(rows) == len(texts)


def test_forgetting_pieces_changes_nothing(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    encoder = bpe.Vocabulary(vocabulary.ranks).encoder
    first = [encoder([t])[1].tolist() for t in ("unforgettable thing", "another", "unforgettable thing")]
    assert first[0] == first[2]


def test_very_long_words_as_the_library_encodes_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.read_vocabulary(path)
    plain = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(7)
    parts = ["weather", "ing", "مطر", "naïve", "the", "x", "漢"]
    for n in (40, 129, 700, 20_000):
        for text in ("".join(rng.choices("abcdefgh", k=n)), "".join(rng.choices(parts, k=n // 4)), "-" * n, ("ab" * 9 + "c") * (n // 19)):
            assert vocabulary.encoder([text])[1].tolist() == plain.encode_ordinary(text)
