"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A text is cut by the split pattern and every distinct piece becomes rows of
(piece, position, token), at first one row per byte.  A recursive query joins
neighbouring tokens with the merge table and contracts each piece's pair of
lowest rank, leftmost first, until none is left.  Very long pieces are contracted in
overlapping windows, which are joined where they agree.  Decoding joins the ids with the
vocabulary and puts their bytes together in order.

Each task has its own in-process DuckDB on one thread, works on bounded runs of
rows and remembers pieces it has encoded, so memory doesn't grow with the table.
Null and empty texts have no tokens; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fieldcast.llm.batches import add_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces remembered by a task, and bytes of new pieces contracted by one query.
REMEMBERED = 350_000
QUERY_BYTES = 150_000
LONG_PIECE = 128

# Each step contracts the leftmost pair of lowest rank of every piece that has a pair left.
_CONTRACT = """
WITH RECURSIVE steps AS (
    SELECT piece, place, token, false AS done FROM bytes
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT piece, place, token, next_place, merged::BIGINT << 32 | place AS rank FROM (
                SELECT *, lead(piece) OVER w AS next_piece, lead(place) OVER w AS next_place, lead(token) OVER w AS next_token
                FROM steps WHERE NOT done WINDOW w AS (ORDER BY place)
            ) LEFT JOIN merges ON token = first AND next_token = second AND piece = next_piece
        ), lowest AS (
            SELECT piece, min(rank) AS rank, arg_min(next_place, rank) AS gone FROM pairs GROUP BY piece
        )
        SELECT piece, place, CASE WHEN pairs.rank = lowest.rank THEN (lowest.rank >> 32)::INT ELSE token END,
               lowest.rank IS NULL
        FROM pairs JOIN lowest USING (piece) WHERE place IS DISTINCT FROM gone
    )
)
SELECT piece, token FROM steps WHERE done ORDER BY place
"""

# For long pieces.  Equal lowest pairs that don't overlap are contracted in one step if no pair with
# the merged token could rank lower than it ("calm"); otherwise only the leftmost.
_CONTRACT_LONG = """
WITH RECURSIVE steps AS (
    SELECT piece, place, token, 0 AS step FROM bytes
    UNION ALL
    SELECT piece, place, CASE WHEN take THEN merged ELSE token END, step + 1 FROM (
        SELECT *, coalesce(lag(take) OVER (PARTITION BY piece ORDER BY place), false) AS taken FROM (
            SELECT *, lowest AND CASE WHEN calm THEN row_number() OVER (PARTITION BY piece, lowest, run ORDER BY place) % 2 = 1
                                      ELSE seen = 1 END AS take FROM (
                SELECT *, seen - row_number() OVER (PARTITION BY piece ORDER BY place) AS run FROM (
                    SELECT *, sum(lowest::INT) OVER (PARTITION BY piece ORDER BY place) AS seen FROM (
                        SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY piece), false) AS lowest,
                               count(merged) OVER (PARTITION BY piece) AS pairs FROM (
                            SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY place) AS following FROM steps
                        ) LEFT JOIN merges ON token = first AND following = second
                    ) WHERE pairs > 0
                )
            )
        )
    ) WHERE NOT taken
)
SELECT piece, token FROM steps QUALIFY step = max(step) OVER (PARTITION BY piece) ORDER BY piece, place
"""

_DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes FROM tokens JOIN vocabulary USING (token) GROUP BY text
"""


def _database() -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    db.execute("SET threads = 1")
    db.execute("SET memory_limit = '300MB'")
    db.execute("SET enable_progress_bar = false")
    db.execute("SET temp_directory = ''")  # nothing is spilled to the machine's own disk
    return db


class Vocabulary:
    """Ranks of a byte-level vocabulary.  A task's database and memory stay with it between batches."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(self)

    @cached_property
    def decoder(self) -> _Decoder:
        return _Decoder(self)


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.ranks = ranks = vocabulary.ranks
        self.find = regex.compile(vocabulary.pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        rows = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks]
        first, second, merged = np.array(rows, np.int32).reshape(-1, 3).T
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.length[rank] = len(token)
        least = np.full(max(ranks.values()) + 1, 2**31 - 1)
        np.minimum.at(least, first, merged)
        np.minimum.at(least, second, merged)
        self.db = _database()
        merges = pa.table({"first": first, "second": second, "merged": merged, "calm": least[merged] > merged})
        self.db.register("given", merges)
        self.db.execute("CREATE TABLE merges AS FROM given")
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.start, self.size, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _contract(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each piece, and all tokens."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = np.array([len(p) for p in pieces])
        rows = {"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), size),
                "place": np.arange(len(data), dtype=np.int32), "token": self.bytes[data]}
        self.db.register("bytes", pa.table(rows))
        query = _CONTRACT_LONG if size.max() > LONG_PIECE else _CONTRACT
        out = self.db.execute(query).fetchnumpy()
        return np.bincount(out["piece"], minlength=len(pieces)), out["token"].astype(np.int32)

    def _contract_long(self, piece: bytes, half: int = LONG_PIECE // 2) -> np.ndarray:
        """Tokens of a long piece, from those of windows that overlap by ``half``.

        Tokens are the right ones for a piece exactly if any two neighbours are right for their own bytes.
        Two windows that share two neighbouring tokens can thus be joined between them.
        """
        if 2 * half >= len(piece):
            return self._contract([piece])[1]
        starts = range(0, len(piece) - half, half)
        windows = [piece[a : a + 2 * half] for a in starts]
        per = max(1, QUERY_BYTES // (2 * half))
        found = [self._contract(windows[i : i + per]) for i in range(0, len(windows), per)]
        sizes, tokens = (np.concatenate(x) for x in zip(*found))
        ends, last = np.cumsum(sizes), np.cumsum(self.length[tokens])
        joined, seen = [], 0  # tokens, and the place up to which they are settled
        for k, start in enumerate(starts):
            own = tokens[ends[k] - sizes[k] : ends[k]]
            cut = last[ends[k] - sizes[k] : ends[k]] - last[ends[k] - 1] + start + len(windows[k])
            first = int(np.searchsorted(cut, seen, "right")) if k else 0
            upto = len(own)
            if k + 1 < len(starts):
                other = tokens[ends[k] : ends[k + 1]]
                other_cut = last[ends[k] : ends[k + 1]] - last[ends[k + 1] - 1] + starts[k + 1] + len(windows[k + 1])
                _, a, b = np.intersect1d(cut[:-1], other_cut[:-1], return_indices=True)
                same = (own[a] == other[b]) & (own[a + 1] == other[b + 1]) & (cut[a] > seen)
                if not same.any():
                    return self._contract_long(piece, 16 * half)
                upto = int(a[same.argmax()]) + 1
                seen = int(cut[upto - 1])
            joined.append(own[first:upto])
        return np.concatenate(joined)

    def _learn(self, pieces: list[str]) -> None:
        sizes, tokens, some, held = [self.size], [self.tokens], [], 0
        whole = [self.ranks.get(p.encode()) for p in pieces]
        known = [p for p, r in zip(pieces, whole) if r is not None]
        sizes.append(np.ones(len(known), np.int64))
        tokens.append(np.array([r for r in whole if r is not None], np.int32))
        new = sorted((p for p, r in zip(pieces, whole) if r is None), key=lambda p: len(p.encode()))
        long = [p for p in new if len(p.encode()) > LONG_PIECE]
        new = new[: len(new) - len(long)]
        for i, p in enumerate(new):
            some.append(p.encode())
            held += len(some[-1])
            if held >= QUERY_BYTES or i == len(new) - 1:
                size, token = self._contract(some)
                sizes.append(size)
                tokens.append(token)
                some, held = [], 0
        for p in long:
            tokens.append(self._contract_long(p.encode()))
            sizes.append(np.array([len(tokens[-1])]))
        for p in known + new + long:
            self.number[p] = len(self.number)
        self.size, self.tokens = np.concatenate(sizes), np.concatenate(tokens)
        self.start = np.cumsum(self.size) - self.size

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each text, and all tokens."""
        if len(self.number) > REMEMBERED:
            self._forget()
        found = [self.find(t) for t in texts]
        flat = [p for pieces in found for p in pieces]
        new = set(flat).difference(self.number)
        if new:
            self._learn(list(new))
        number = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        size = self.size[number]
        ends = np.cumsum(size)
        tokens = self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[number] - (ends - size), size)]
        last = np.concatenate([[0], ends])[np.cumsum([0, *map(len, found)])]
        return np.diff(last), tokens


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.db = _database()
        rows = {"token": pa.array(vocabulary.ranks.values(), pa.int32()), "hex": [t.hex() for t in vocabulary.ranks]}
        self.db.register("given", pa.table(rows))
        self.db.execute("CREATE TABLE vocabulary AS FROM given")

    def __call__(self, sizes: np.ndarray, tokens: np.ndarray) -> list[bytes]:
        rows = {"text": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                "place": np.arange(len(tokens), dtype=np.int32), "token": tokens}
        self.db.register("tokens", pa.table(rows))
        out = [b""] * len(sizes)
        for text, data in self.db.execute(_DECODE).fetchall():
            out[text] = data
        return out


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "token_ids") -> DataFrame:
    """Add the ids of each text's tokens; special tokens in a text are ordinary text."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = sent.value.encoder
        return lambda part: {tokens: _lists(*encoder([t or "" for t in part.column(text).to_pylist()]))}

    return add_columns(docs, text, make, f"`{tokens}` array<int>")


def decode(rows: DataFrame, vocabulary: Vocabulary, tokens: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for."""
    sent = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        decoder = sent.value.decoder

        def work(part: pa.RecordBatch) -> dict:
            lists = part.column(tokens)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            return {decoded: decoder(sizes, lists.flatten().to_numpy(zero_copy_only=False))}

        return work

    return add_columns(rows, tokens, make, f"`{decoded}` binary")
