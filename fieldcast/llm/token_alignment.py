"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers cut the same bytes.  Places where tokens of both end split a text into the
smallest groups that both cover with whole tokens.  They are found by divide and conquer: from the middle
of an interval outwards, token ends of the first tokenizer are looked up among those of the second by
bisection; the first one they share splits the interval in two, and an interval without any is a
group.  All intervals of many texts are searched at the same time.

Two tokens are linked where they overlap.  How often two ids are linked in the whole corpus
tells which translation of an id is the usual one.  Texts are gathered in packs that name each pair of ids
once, so frequent pairs cost one row a pack.

A text that is null or empty, or that either tokenizer changes, has no tokens and no groups.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.batches import add_columns, map_texts
from fieldcast.llm.bpe import PATTERN
from fieldcast.llm.storage import stored

PACK_BYTES = 2_500_000
REMEMBERED = 200_000  # distinct words whose tokens a task keeps

# A blank after a character that is not white space starts a word; no token of either kind holds both.
_WORDS = re.compile(r" +[^ ]*(?:(?<!\S) +[^ ]*)*")


class ByteLevelTokenizer:
    """Byte-level BPE from a JSON tokenizer file whose merges are in the order of their ids; special tokens are plain text."""

    def __init__(self, path: str):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        coded = {chr(b): b for b in plain}  # such files write every other byte as a character from 256 on
        coded |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        with open(path, encoding="utf-8") as file:
            entries = json.load(file)
        special = {t["id"] for t in entries["added_tokens"]}
        self.ranks = {bytes(coded[c] for c in t): i for t, i in entries["model"]["vocab"].items() if i not in special}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            out[i] = token
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, which starts with a blank."""
        return [self._encoding.encode_ordinary(t) for t in texts]


class PieceTokenizer:
    """A SentencePiece model that puts a blank before each text and has no piece with a blank after other characters."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        if any(b" " in t.lstrip(b" ") for t in self.tokens):
            raise ValueError(f"{path} has pieces that go on after a blank")

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if self._pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, which starts with a blank."""
        blank = self._pieces.piece_to_id("▁")  # the model adds no blank to an empty text
        return [ids or [blank] for ids in self._pieces.encode([t[1:] for t in texts], num_threads=1)]


Tokenizers = tuple[ByteLevelTokenizer | PieceTokenizer, ByteLevelTokenizer | PieceTokenizer]


def shared_ends(first: np.ndarray, second: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Indices in ``first`` of the ends that both rising arrays hold, ascending.

    ``edges`` are the indices in ``first`` of the texts' last ends, which are shared.
    """
    low, high = np.concatenate([[0], edges[:-1] + 1]), edges  # ends low to high - 1 may split an interval
    tried, found = np.zeros(len(low), int), [edges]
    while True:
        left = np.flatnonzero(tried < high - low)
        if not len(left):
            return np.sort(np.concatenate(found))
        left = left[np.argsort(low[left], kind="stable")]  # in text order, which keeps the look-up fast
        low, high, tried = low[left], high[left], tried[left]
        side = np.where(tried % 2 == 1, tried + 1, -tried) // 2
        at = low + (high - low - 1) // 2 + side
        hit = second[np.searchsorted(second, first[at])] == first[at]
        found.append(at[hit])
        low, high, tried = (np.concatenate(x) for x in (
            (low[~hit], low[hit], at[hit] + 1), (high[~hit], at[hit], high[hit]), (tried[~hit] + 1, np.zeros(2 * hit.sum(), int))))


class Aligned(NamedTuple):
    """Tokens of many texts by both tokenizers, and their groups.  Each pair holds the first and the second tokenizer's."""

    ids: list[np.ndarray]
    sizes: list[np.ndarray]  # tokens of each text
    ends: list[np.ndarray]  # bytes up to each token's end
    groups: np.ndarray  # of each text
    cuts: list[np.ndarray]  # tokens up to each group's end


class _Aligner:
    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.lengths = [np.array([len(t) for t in x.tokens]) for x in tokenizers]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.same = np.zeros(0, bool)
        self.size, self.ids = ([np.zeros(0, kind) for _ in self.tokenizers] for kind in (np.int64, np.int32))

    def _learn(self, words: list[str]) -> None:
        same = np.ones(len(words), bool)
        for k, tokenizer in enumerate(self.tokenizers):
            coded = tokenizer.encode(words)
            same &= [b"".join(map(tokenizer.tokens.__getitem__, c)) == w.encode() for c, w in zip(coded, words)]
            self.size[k] = np.concatenate([self.size[k], [len(c) for c in coded]])
            self.ids[k] = np.concatenate([self.ids[k], *(np.array(c, np.int32) for c in coded)])
        self.same = np.concatenate([self.same, same])
        self.number.update(zip(words, range(len(self.number), len(self.same))))

    def __call__(self, texts: list[str | None]) -> Aligned:
        if len(self.number) > REMEMBERED:
            self._forget()
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        flat = [w for some in words for w in some]
        if new := set(flat).difference(self.number):
            self._learn(sorted(new))
        word = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        of = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        kept = (np.bincount(of, weights=~self.same[word], minlength=len(texts)) == 0)[of]
        word, of = word[kept], of[kept]
        ids, sizes = [], []
        for size, known in zip(self.size, self.ids):
            n = size[word]
            ids.append(known[np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[word] - (np.cumsum(n) - n), n)])
            sizes.append(np.bincount(of, weights=n, minlength=len(texts)).astype(np.int64))
        ends = [np.cumsum(n[x], dtype=np.int64) for n, x in zip(self.lengths, ids)]
        last = np.cumsum(sizes[0])
        cuts = shared_ends(*ends, last[sizes[0] > 0] - 1)
        return Aligned(ids, sizes, ends, np.diff(np.searchsorted(cuts, last), prepend=0),
                       [cuts + 1, np.searchsorted(ends[1], ends[0][cuts]) + 1])


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def align_tokens(docs: DataFrame, first: ByteLevelTokenizer | PieceTokenizer, second: ByteLevelTokenizer | PieceTokenizer,
                 text: str = "text") -> DataFrame:
    """Add ``first_ids`` and ``second_ids``, the tokens of both tokenizers, and ``first_ends`` and ``second_ends``.

    The ends list, for each group in text order, how many tokens of that tokenizer the groups up to it hold.
    Input columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast((first, second))

    def make():
        align = _Aligner(sent.value)

        def work(part: pa.RecordBatch) -> dict:
            found = align(part.column(text).to_pylist())
            of, out = np.repeat(np.arange(part.num_rows), found.groups), {}
            for name, ids, size, cuts in zip(("first", "second"), found.ids, found.sizes, found.cuts):
                out |= {f"{name}_ids": _lists(size, ids), f"{name}_ends": _lists(found.groups, cuts - (np.cumsum(size) - size)[of])}
            return out

        return work

    return add_columns(docs, text, make, "first_ids array<int>, second_ids array<int>, first_ends array<int>, second_ends array<int>")


@lru_cache(4)
def _marked(known: int) -> list[str]:
    """Every id below ``known`` followed by a comma, then by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(known)]


def written_groups(found: Aligned) -> list[str]:
    """The groups of each text: ids joined by commas, the two tokenizers' by a bar, and groups by semicolons."""
    known = 1 << int(max(x.max(initial=0) for x in found.ids)).bit_length()
    names, code = _marked(known), np.zeros(sum(map(len, found.ids)), np.int64)
    starts = [np.concatenate([[0], c])[:-1].astype(np.int64) for c in found.cuts]
    for k, other in ((0, starts[1]), (1, found.cuts[0])):
        ids = found.ids[k].astype(np.int64)
        ids[found.cuts[k] - 1] += (k + 1) * known
        code[np.arange(len(ids)) + np.repeat(other, found.cuts[k] - starts[k])] = ids
    edges = np.cumsum(sum(found.sizes)).tolist()
    return ["".join(map(names.__getitem__, code[a:b].tolist()))[:-1] for a, b in zip([0, *edges], edges)]


_TOLD = "doc_id bigint, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def _packs(docs: DataFrame, tokenizers: Tokenizers, text: str) -> DataFrame:
    """Texts gathered in packs, as two kinds of rows.

    A row for each text holds its ``links`` as places among the pack's distinct pairs of ids.  A row for each such pair
    holds its ``place`` and how often the pack has it.  No row is larger than one text's links, however large the packs.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def make():
        align = _Aligner(sent.value)

        def work(part: pa.RecordBatch) -> dict:
            found = align(part.column(text).to_pylist())
            # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
            every = np.sort(np.concatenate(found.ends), kind="stable")
            every = every[np.diff(every, prepend=0) > 0]
            pair = [x[np.searchsorted(e, every)].astype(np.int64) for x, e in zip(found.ids, found.ends)]
            pairs, link, count = np.unique(pair[0] << 32 | pair[1], return_inverse=True, return_counts=True)
            edge = np.concatenate([[0], found.ends[0]])[np.cumsum(found.sizes[0])]
            until = np.searchsorted(every, edge, "right")
            links = [x.astype(np.int32).tobytes() for x in np.split(link, until[:-1])]
            told = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in written_groups(found)]
            of_texts = {"doc_id": part.column("doc_id"), "n_first": found.sizes[0], "n_second": found.sizes[1], "n_groups": found.groups,
                        "n_links": np.diff(until, prepend=0), "groups_sha256": told, "links": links}
            of_pairs = {"place": np.arange(len(pairs), dtype=np.int32), "pairs": pairs, "n": count}
            rows = pa.concat_tables([pa.table(of_texts), pa.table(of_pairs)], promote_options="default")
            pack = np.full(len(rows), part.column("number")[0].as_py())
            return {"pack": pack} | {c: rows[c].combine_chunks() for c in rows.column_names}

        return work

    return map_texts(docs, text, make, f"pack bigint, {_TOLD}, links binary, place int, pairs bigint, n bigint", PACK_BYTES)


def _supported(own: pa.Table, totals: pa.Table) -> pa.Table:
    link = np.frombuffer(b"".join(own["links"].to_pylist()), np.int32)
    ends, totals = np.concatenate([[0], np.cumsum(own["n_links"].to_numpy())]), totals.sort_by("place")
    out = {c: own[c] for c in ("doc_id", "n_first", "n_second", "n_groups", "n_links", "groups_sha256")}
    for name, column in (("n_best", "best"), ("count_sum", "n")):
        out[name] = np.diff(np.concatenate([[0], np.cumsum(totals[column].to_numpy()[link].astype(np.int64))])[ends])
    return pa.table(out)


def link_support(docs: DataFrame, first: ByteLevelTokenizer | PieceTokenizer, second: ByteLevelTokenizer | PieceTokenizer,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How each text is cut by both tokenizers, and how usual its links are in the whole table.

    Returns ``doc_id``, the numbers of tokens ``n_first`` and ``n_second`` and of groups, a digest of the groups as
    ``written_groups`` writes them (empty without tokens), and: ``n_links``, the pairs of overlapping tokens;
    ``n_best``, those in which the second token's id has no partner that it is linked with more often; and
    ``count_sum``, which adds up how often the ids of each link are linked.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("number"))
    packs = stored(_packs(rows, (first, second), "text"), "links")
    asked = packs.where("place is not null").select("pack", "place", "pairs", "n")
    second_id = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("second_id")
    totals = stored(asked.groupBy("pairs").agg(F.sum("n").alias("n")).select("*", second_id), "links")
    # At most one row for each id of the second vocabulary.
    most = F.broadcast(totals.groupBy("second_id").agg(F.max("n").alias("most")))
    totals = totals.join(most, "second_id").select("pairs", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    answers = asked.drop("n").join(totals, "pairs").select("pack", "place", "n", "best")
    told = packs.where("place is null").drop("place", "pairs", "n").withColumnRenamed("pack", "own")
    return told.groupBy("own").cogroup(answers.groupBy("pack")).applyInArrow(
        _supported, f"{_TOLD}, n_best bigint, count_sum bigint")
