"""Benchmark decontamination with a generalised suffix automaton of the test items.

The words of all test items form one automaton.  Training texts are streamed
through it word by word; the longest match ending at each word tells which item
windows occur there.  A window is ``window`` consecutive words of an item, or
the whole item when it is shorter.  Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased.

Null and empty texts have no words and no hits.  Items without words are
ignored; an item whose id is null still marks words but is not listed.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.batches import add_columns, among_others, slices, text_bytes

WINDOW = 10
# Item text held by one automaton; larger benchmarks are scanned in several blocks.
BLOCK_BYTES = 500_000
# Text that goes through one block before the next block's automaton takes its place.
TURN_BYTES = 32_000_000

_KEEP = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_FOLD = bytes((c + 32 if 65 <= c < 91 else c) if c in _KEEP else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Suffix automaton over the words of many items, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        worded = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.translate(_FOLD).split()]
            if words:
                worded.append((item, words))
                last = 0
                for w in words:
                    last = self._extend(last, w)
        self.shortest = min((min(window, len(w)) for _, w in worded), default=0)
        self._mark_windows(worded, window)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _split(self, p: int, w: int) -> int:
        """The state reached from ``p`` by ``w``, cloned if it also holds longer strings."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def _mark_windows(self, worded: list[tuple[str | None, list[int]]], window: int) -> None:
        found: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, words in worded:
            size, state = min(window, len(words)), 0
            for i, w in enumerate(words):
                state = self.next[state][w]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    found[at][size].add(item)
        self.windows = {s: sorted((n, frozenset(x)) for n, x in by.items()) for s, by in found.items()}
        # The nearest state on the suffix path, itself included, that ends a window.
        self.ends = [-1] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[s] = s if s in self.windows else self.ends[self.link[s]]

    def occurrences(self, words: list[int]) -> list[tuple[int, int, frozenset]]:
        """Every window that occurs in ``words``, as (first word, end, items)."""
        out, state, length = [], 0, 0
        for i, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            at = self.ends[state]
            while at > 0:
                out += [(i + 1 - n, i + 1, items) for n, items in self.windows[at] if n <= length]
                at = self.ends[self.link[at]]
        return out

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Per text: word count, merged hit runs as word positions, items found."""
        tokens = b" | ".join([*(t.translate(_FOLD) for t in texts), b""]).split()
        known = self.vocabulary.get
        codes = np.fromiter((known(t, 0) for t in tokens), np.int64, len(tokens)) if tokens else np.zeros(0, np.int64)
        bars = np.flatnonzero(np.fromiter(map(b"|".__eq__, tokens), bool, len(tokens)))
        first = np.concatenate([[0], bars[:-1] + 1]) if len(bars) else bars
        out = [(int(n), [], set()) for n in bars - first]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes > 0, [False]])))
        starts, stops = edges[::2], edges[1::2]
        long = (stops - starts >= self.shortest) if self.shortest else np.zeros(len(starts), bool)
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            found = self.occurrences(codes[start:stop].tolist())
            if found:
                text = int(np.searchsorted(bars, start))
                shift = start - int(first[text])
                _, runs, items = out[text]
                runs += [(a + shift, b + shift) for a, b, _ in found]
                items.update(*(i for _, _, i in found))
        return [(n, merged(runs), items) for n, runs, items in out]


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open intervals, ascending."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``hit_items`` to ``docs``.

    ``hit_words`` lists the hit runs as flat pairs of word positions, end
    exclusive; ``hit_items`` the ids, as strings, of the items whose windows occur.
    All item text is sent to the tasks, in blocks of bounded size.  A task holds one block's
    automaton at a time and passes each batch of texts through one block after the other.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    blocks = _item_blocks(items)

    def make():
        held: dict[int, ItemAutomaton] = {}

        def scanner(k: int):
            if k not in held:
                held.clear()
                held[k] = ItemAutomaton(blocks[k].value, window)
            return held[k].scan

        def work(part: pa.RecordBatch) -> dict:
            found: list[tuple[int, list, set]] = []
            for k in range(len(blocks)):
                scan = scanner(k)
                new = [f for piece in slices(part, text) for f in scan(text_bytes(piece.column(text)))]
                found = [(n, merged(runs + more), ids | others) for (n, runs, ids), (_, more, others) in zip(found, new)] if k else new
            return {"n_words": [n for n, _, _ in found], "hit_words": [[x for pair in runs for x in pair] for _, runs, _ in found],
                    "hit_items": [sorted(ids - {None}) for _, _, ids in found]}

        return work

    return add_columns(docs, text, make, "n_words bigint, hit_words array<int>, hit_items array<string>", limit=TURN_BYTES)


def _item_blocks(items: DataFrame) -> list[Broadcast]:
    """The items (``id``, ``text``) in blocks of about ``BLOCK_BYTES``, fetched and sent one by one."""
    send = items.sparkSession.sparkContext.broadcast
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1))
    rows = items.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "text")).alias("items")).toLocalIterator()
    return [send([(item, (text or "").encode()) for item, text in row["items"]]) for row in rows] or [send([])]


def hit_count(hit_words: str = "hit_words") -> F.Column:
    """Number of words inside the runs of ``hit_words``."""
    return F.aggregate(F.transform(hit_words, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("bigint"), lambda a, x: a + x)


def _without(text: str | None, hits: list[int], shortest: int) -> str | None:
    if not hits:
        return text
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data)]
    out, last = [], 0
    for a, b in zip(hits[::2], hits[1::2]):
        if b - a >= shortest:
            out.append(data[last : at[a][0]])
            last = at[b - 1][1]
    return b"".join([*out, data[last:]]).decode()


def remove_items(docs: DataFrame, items: DataFrame, text: str = "text", shortest: int = 1, coverage: float = 0.8,
                 **names) -> DataFrame:
    """Cut test items out of ``docs``; keeps the columns of ``docs``, whatever their names.

    Hit runs of at least ``shortest`` words are cut from the text, and a text
    of which more than ``coverage`` of the words are hit is dropped whole.
    """

    def make():
        def work(part: pa.RecordBatch) -> dict:
            return {text: [_without(t, h, shortest) for t, h in
                           zip(part.column(text).to_pylist(), part.column("hit_words").to_pylist())]}

        return work

    def cut(rows: DataFrame) -> DataFrame:
        found = find_items(rows, items, text=text, **names).where(hit_count() <= coverage * F.col("n_words"))
        return add_columns(found, text, make, f"`{text}` string")

    return among_others(docs, [text], cut)
