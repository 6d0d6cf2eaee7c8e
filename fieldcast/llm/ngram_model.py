"""Word n-gram language model with deleted interpolation.

Word and word-pair counts are gathered from all training texts.  A word's probability
mixes its relative frequency after the word before it, its overall relative frequency and a
uniform share.  The mixture depends on how often the context was seen: contexts are put in
buckets by frequency, and expectation-maximisation learns each bucket's weights on
deleted counts, that is, on each training word with its own occurrence left out.

Texts are packed once into stored runs of a few megabytes.  Each pack lists its distinct
words and pairs by rising hash and asks for their counts in all packs.  Lists are added up in
levels: up to about 256 lists of one block meet, each cut into 256 hash ranges, and the sums of
each range go on as one list to the next level, until a single block is left.  Answers return
the same way.  So a pack sends the same number of rows whatever the size of the corpus, a task
holds about one pack's worth of entries, and a frequent word costs one entry per pack.

Words are separated by white space, with A-Z lower-cased; every text ends with one end token.
Null and empty texts have just that token.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm import words
from fieldcast.llm.batches import map_texts, text_bytes
from fieldcast.llm.storage import stored

PACK_BYTES = 8_000_000
FAN_BITS = 8  # lists that meet at a level, and hash ranges that each is cut into, as a power of two
BUCKETS = 24  # of context frequency, by powers of two
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)


def _planes(x: np.ndarray) -> bytes:
    """The bytes that each number takes, then all lowest bytes, all second bytes and so on: this compresses well."""
    width = max((int(x.max()).bit_length() + 7) // 8, 1) if len(x) else 1
    return bytes([width]) + x.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view(np.uint64)[:, 0]


class Mixture(NamedTuple):
    weights: np.ndarray  # [bucket, (after the context, overall, uniform)]
    total: int  # training tokens
    distinct: int

    def parts(self, of_pair: np.ndarray, of_context: np.ndarray, of_word: np.ndarray, less: int = 0) -> np.ndarray:
        """The estimates to be mixed, with ``less`` occurrences left out."""
        pair, context, word = (np.maximum(x.astype(float) - less, 0) for x in (of_pair, of_context, of_word))
        return np.stack([pair / np.maximum(context, 1), word / max(self.total - less, 1),
                         np.full(len(word), 1 / (self.distinct + 1))], axis=1)


def _bucket(of_context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(of_context.astype(float) + 1)), BUCKETS - 1).astype(int)


class _Pack(NamedTuple):
    """Tokens of a pack's texts, and its distinct words (order 0) and pairs (order 1) by rising hash."""

    size: np.ndarray  # tokens per text
    first: np.ndarray  # position of each text's first token
    grams: tuple[np.ndarray, np.ndarray]
    place: tuple[np.ndarray, np.ndarray]  # of each token among the distinct ones


def _pack(texts: list[bytes]) -> _Pack:
    sizes, hashes, i = [], [], 0
    while i < len(texts):  # in short runs, to keep the byte arrays small
        j, held = i, 0
        while j < len(texts) and (j == i or held + len(texts[j]) < 1_000_000):
            held += len(texts[j])
            j += 1
        found = words.split(texts[i:j])
        count = found.counts()
        sizes.append(count + 1)
        hashes.append(np.insert(found.hash, np.cumsum(count), END))
        i = j
    size, word = np.concatenate(sizes), np.concatenate(hashes)
    first = np.cumsum(size) - size
    before = np.roll(word, 1)
    before[first] = START
    pair = words.mixed(before * np.uint64(0x9E3779B97F4A7C15) + word)
    found = [np.unique(x, return_inverse=True) for x in (word, pair)]
    return _Pack(size, first, tuple(f[0] for f in found), tuple(f[1] for f in found))


def _texts(text: bytes, sizes: np.ndarray) -> list[bytes]:
    data = pa.decompress(text, int(sizes.sum()), "zstd", asbytes=True) if len(text) else b""
    ends = np.cumsum(sizes).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _unpack(row: dict) -> tuple[_Pack, np.ndarray, np.ndarray]:
    return (_pack(_texts(row["text"], np.array(row["sizes"], np.int64))), np.array(row["ids"], np.int64),
            np.array(row["train"], bool))


def _packed(docs: DataFrame, text: str) -> DataFrame:
    def make():
        def work(part: pa.RecordBatch) -> dict:
            texts = text_bytes(part.column(text))
            return {"pack": [int.from_bytes(os.urandom(8), "little") >> 1], "ids": [part.column("id").to_pylist()],
                    "train": [part.column("train").cast(pa.int32()).to_pylist()], "sizes": [[len(t) for t in texts]],
                    "text": [pa.compress(b"".join(texts), "zstd", asbytes=True)]}

        return work

    return map_texts(docs, text, make, "pack bigint, ids array<bigint>, train array<int>, sizes array<int>, text binary",
                     PACK_BYTES)


class _Level(NamedTuple):
    """Where lists meet: the node ``part`` is a hash range, numbered after its order, times ``blocks`` plus a block."""

    depth: int
    blocks: int
    bits: int

    def sent(self, sender: int, span: int, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """The rows that bring the list of range ``span`` to the nodes of one block; ranges without grams send none."""
        known = self.bits * (self.depth + 1)
        low = (span << self.bits) % (1 << known)
        bounds = np.array([(low + i) << (64 - known) for i in range(1, 1 << self.bits)], np.uint64)
        cuts = [0, *np.searchsorted(grams, bounds).tolist(), len(grams)]
        runs = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        block = sender % self.blocks
        return pa.RecordBatch.from_pydict(
            {"part": pa.array([((span << self.bits) + i) * self.blocks + block for i, _, _ in runs], pa.int64()),
             "sender": pa.array([sender] * len(runs), pa.int64()),
             "grams": pa.array([_planes(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in runs], pa.binary()),
             "counts": pa.array([_planes(counts[a:b]) for _, a, b in runs], pa.binary())})


_ASKED = "part bigint, sender bigint, grams binary, counts binary"
_ANSWERED = "sender bigint, part bigint, counts binary, distinct bigint, tokens bigint"


def _levels(packs: int) -> list[_Level]:
    levels, blocks = [], packs
    while not levels or blocks > 1:
        blocks = max(-(-blocks >> FAN_BITS), 1)
        levels.append(_Level(len(levels), blocks, FAN_BITS))
    return levels


def _asked(packs: DataFrame, level: _Level) -> DataFrame:
    """Distinct words and pairs of each pack with their training counts, sent to the first level."""

    def ask(parts):
        for part in parts:
            for row in part.to_pylist():
                pack, _, train = _unpack(row)
                trained = np.repeat(train, pack.size)
                for order in (0, 1):
                    grams = pack.grams[order]
                    count = np.bincount(pack.place[order][trained], minlength=len(grams))
                    yield level.sent(row["pack"], order, grams, count)

    return packs.mapInArrow(ask, _ASKED)


def _met(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of a node's lists, their summed counts, each entry's place among them, and where lists begin and end."""
    lists = [np.cumsum(_numbers(b), dtype=np.uint64) for b in rows["grams"].to_pylist()]
    counts = np.concatenate([_numbers(b) for b in rows["counts"].to_pylist()])
    grams, place = np.unique(np.concatenate(lists), return_inverse=True)
    return grams, np.bincount(place, weights=counts).astype(np.uint64), place, np.cumsum([0, *map(len, lists)])


def _answer(rows: pa.Table, total: np.ndarray, place: np.ndarray, cuts: np.ndarray, distinct: int, tokens: int) -> pa.Table:
    """``total`` in each list's own order; the sums over the node stand in the first row."""
    rest = [0] * (rows.num_rows - 1)
    return pa.table({"sender": rows["sender"], "part": rows["part"],
                     "counts": pa.array([_planes(total[place[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     "distinct": [distinct, *rest], "tokens": [tokens, *rest]})


def _answers(asked: DataFrame, levels: list[_Level]) -> DataFrame:
    """Training counts over all packs for every list of ``asked``, which stands at the first of ``levels``."""
    here, *above = levels

    def finish(rows: pa.Table) -> pa.Table:
        _, total, place, cuts = _met(rows)
        return _answer(rows, total, place, cuts, int((total > 0).sum()), int(total.sum()))

    if not above:
        return asked.groupBy("part").applyInArrow(finish, _ANSWERED)
    asked = stored(asked, "lists")

    def pass_on(rows: pa.Table) -> pa.Table:
        grams, total, _, _ = _met(rows)
        part = rows["part"][0].as_py()
        return pa.Table.from_batches([above[0].sent(part, part // here.blocks, grams, total)])

    def hand_back(rows: pa.Table, got: pa.Table) -> pa.Table:
        _, _, place, cuts = _met(rows)
        total = np.concatenate([_numbers(b) for b in got.sort_by("part")["counts"].to_pylist()])
        return _answer(rows, total, place, cuts, sum(got["distinct"].to_pylist()), sum(got["tokens"].to_pylist()))

    answers = _answers(asked.groupBy("part").applyInArrow(pass_on, _ASKED), above)
    return asked.groupBy("part").cogroup(answers.groupBy("sender")).applyInArrow(hand_back, _ANSWERED)


def _counted(packs: DataFrame, answers: DataFrame) -> DataFrame:
    """Per text the training counts of its words and of its pairs, and of each context."""

    def join(own: pa.Table, got: pa.Table) -> pa.Table:
        pack, ids, train = _unpack(own.to_pylist()[0])
        got = got.sort_by("part")
        counts = np.concatenate([_numbers(b) for b in got["counts"].to_pylist()])
        word = counts[: len(pack.grams[0])][pack.place[0]]
        pair = counts[len(pack.grams[0]) :][pack.place[1]]
        ends = (pack.first + pack.size).tolist()
        split = lambda x: [_planes(x[a:b]) for a, b in zip(pack.first.tolist(), ends)]
        return pa.table({"id": ids, "train": train, "of_word": split(word), "of_pair": split(pair)})

    return packs.groupBy("pack").cogroup(answers.select("sender", "part", "counts").groupBy("sender")).applyInArrow(
        join, "id bigint, train boolean, of_word binary, of_pair binary")


def _token_counts(part: pa.RecordBatch, ends: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per text, and each token's counts: of the word, of the pair and of its context."""
    own = [_numbers(b) for b in part.column("of_word").to_pylist()]
    size = np.array([len(x) for x in own], np.int64)
    word, pair = (np.concatenate([np.zeros(0, np.uint64), *x])
                  for x in (own, map(_numbers, part.column("of_pair").to_pylist())))
    context = np.roll(word, 1)
    context[np.cumsum(size) - size] = ends  # a start stands before each text, as often as an end after it
    return size, word, pair, context


def learn_weights(groups: np.ndarray, buckets: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation; ``groups`` holds the estimates to mix."""
    weights = np.full((BUCKETS, groups.shape[1]), 1 / groups.shape[1])
    for _ in range(rounds):
        share = weights[buckets] * groups
        share *= (n / share.sum(axis=1))[:, None]
        for j in range(groups.shape[1]):
            weights[:, j] = np.bincount(buckets, weights=share[:, j], minlength=BUCKETS) + 1e-3
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _mixture(counted: DataFrame, total: int, distinct: int, ends: int) -> Mixture:
    """Learn the weights from all training tokens, grouped by bucket and rounded estimates."""
    plain = Mixture(np.zeros((0, 3)), total, distinct)

    def group():
        def work(part: pa.RecordBatch) -> dict:
            _, word, pair, context = _token_counts(part, ends)
            parts = plain.parts(pair, context, word, less=1)
            level = np.where(parts > 0, np.round(4 * np.log2(np.maximum(parts, 1e-30))), -999).astype(np.int64)
            keys = np.stack([_bucket(np.maximum(context, 1) - 1), level[:, 0], level[:, 1]], axis=1)
            keys, n = np.unique(keys, axis=0, return_counts=True) if len(keys) else (keys, [])
            return {"bucket": keys[:, 0], "pair": keys[:, 1], "word": keys[:, 2], "n": n}

        return work

    rows = (map_texts(counted.where("train").select("of_word", "of_pair"), "of_word", group,
                      "bucket int, pair int, word int, n bigint")
            .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow())
    level = np.stack([rows["pair"].to_numpy(), rows["word"].to_numpy()], axis=1).reshape(-1, 2)
    groups = np.where(level > -999, np.exp2(level / 4), 0)
    groups = np.hstack([groups, np.full((len(groups), 1), 1 / (distinct + 1))])
    return Mixture(learn_weights(groups, rows["bucket"].to_numpy(), rows["n"].to_numpy()), total, distinct)


def score_texts(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts whose column ``train`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the add-a-half
    unigram ``base_score`` and the mixture's ``score``, both log10 probabilities of the text.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), text, F.coalesce(train, F.lit(False)).alias("train"))
    packs = stored(_packed(rows, text), "packs")
    levels = _levels(packs.count())
    answers = stored(_answers(_asked(packs, levels[0]), levels), "counts")
    words_only = F.col("part") < (levels[0].blocks << FAN_BITS)
    total, distinct = answers.where(words_only).agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    ends = rows.where("train").count()
    counted = stored(_counted(packs, answers), "counts")
    model = _mixture(counted, total, distinct, ends)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = sent.value

        def work(part: pa.RecordBatch) -> dict:
            size, word, pair, context = _token_counts(part, ends)
            first = np.cumsum(size) - size
            base = np.log10((word + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
            mixed = np.log10((model.parts(pair, context, word) * model.weights[_bucket(context)]).sum(axis=1))
            add = lambda x: np.add.reduceat(x, first) if len(first) else x
            return {"doc_id": part.column("id"), "n_tokens": size, "n_known": add((word > 0).astype(np.int64)),
                    "train_tokens": np.full(len(size), model.total), "base_score": add(base), "score": add(mixed)}

        return work

    return map_texts(counted, "of_word", make, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
                     "base_score double, score double").withColumnRenamed("doc_id", doc_id)
