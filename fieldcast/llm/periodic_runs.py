"""Passages that repeat with a fixed period, found by recompression.

A run is a stretch of words in which each word equals the one a period earlier, and which
no neighbouring word extends.  The words of many texts become one run-length grammar: in turn,
blocks of equal symbols shrink to one symbol, and then pairs of a left and a right symbol
do, until little is left.  Equal passages are compressed alike, so the grammar tells how far two
places agree by comparing a few symbols at each level, however long the passage is.

For every period a grid of places one period apart is laid over the words.  A run of at
least four periods covers four grid places in a row, which must hold the same word; only those
places are extended, exactly, to both sides.

Words are separated by white space and compared as written, by 64-bit hashes.  Null and
empty texts have no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldcast.llm import words
from fieldcast.llm.batches import add_columns, text_bytes

EXPONENT = 4  # periods that a run must cover
SHORTEST = 6  # words
CANDIDATES_AT_ONCE = 500_000
_LEVELS = 64
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_SALT = np.arange(_LEVELS, dtype=np.uint64) * _A


class Grammar:
    """Run-length grammar of a sequence of symbols whose first and last symbol are unique."""

    def __init__(self, symbols: np.ndarray):
        start = np.arange(len(symbols) + 1)
        self.levels = []
        for level in range(_LEVELS):
            first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            count = np.diff(first, append=len(symbols))
            begin = start[first]
            self.levels.append((start, symbols, np.repeat(begin, count), np.repeat(start[first + count], count)))
            if len(first) < 4:
                break
            block = symbols[first]
            many = count > 1
            block[many] = words.mixed(block[many] * _B + count[many].astype(np.uint64))
            left = words.mixed(block + _SALT[level]) >> np.uint64(63) == 1
            pair = np.flatnonzero(left[:-1] & ~left[1:])
            block[pair] = words.mixed(words.mixed(block[pair] + _A) + block[pair + 1])
            kept = np.ones(len(block), bool)
            kept[pair + 1] = False
            symbols, start = block[kept], np.append(begin[kept], start[-1])

    def _parsed(self, level: int, place: np.ndarray) -> np.ndarray:
        """Whether a symbol of ``level`` begins at each place."""
        start = self.levels[level][0]
        return start[np.searchsorted(start, place)] == place

    def _step(self, level: int, a: np.ndarray, b: np.ndarray, todo: np.ndarray, forward: bool) -> np.ndarray:
        """Move the places ``todo`` over equal symbols; returns those that moved."""
        start, symbol, begin, end = self.levels[level]
        x, y = (np.searchsorted(start, p[todo]) - (not forward) for p in (a, b))
        same = symbol[x] == symbol[y]
        todo, x, y = todo[same], x[same], y[same]
        if forward:
            by = np.minimum(end[x] - a[todo], end[y] - b[todo])
        else:
            by = -np.minimum(a[todo] - begin[x], b[todo] - begin[y])
        a[todo] += by
        b[todo] += by
        return todo

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, or of those before them if not ``forward``."""
        origin, a, b = a, a.copy(), b.copy()
        highest, rising = np.zeros(len(a), int), np.arange(len(a))
        for level in range(len(self.levels)):
            highest[rising] = level
            todo, rising = rising, []
            while len(todo):
                if level + 1 < len(self.levels):
                    up = self._parsed(level + 1, a[todo]) & self._parsed(level + 1, b[todo])
                    rising.append(todo[up])
                    todo = todo[~up]
                todo = self._step(level, a, b, todo, forward)
            rising = np.concatenate(rising) if rising else np.zeros(0, int)
        for level in range(len(self.levels) - 2, -1, -1):
            todo = np.flatnonzero(highest > level)
            while len(todo):
                todo = self._step(level, a, b, todo, forward)
        return np.abs(a - origin)


def _extended(grammar: Grammar, a: np.ndarray, period: np.ndarray, exponent: int) -> np.ndarray:
    """(start, end, period) of the runs around the places ``a`` that are long enough."""
    b = a + period
    start, end = a - grammar.agree(a, b, False), b + grammar.agree(a, b, True)
    runs = np.stack([start, end, period], axis=1)[end - start >= exponent * period]
    return _least_periods(runs)


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its smallest period, by start and then end."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def runs_of(symbols: np.ndarray, longest: int, exponent: int = EXPONENT) -> np.ndarray:
    """(start, end, period) of every run in ``symbols``, by start and then end.

    ``symbols`` holds texts of at most ``longest`` symbols, with a unique symbol before, between and after them.
    """
    grammar, found, held, n = None, [np.zeros((0, 3), int)], [], 0
    for period in range(1, longest // exponent + 1):
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        streak = same[: len(same) - exponent + 2].copy()
        for i in range(1, exponent - 1):
            streak &= same[i : len(same) - exponent + 2 + i]
        at = np.flatnonzero(streak)
        if len(at):  # of the steps inside such a streak, every third is enough to meet each run
            at = np.unique(at + -at % (exponent - 1)) * period
            held.append((at, np.full(len(at), period)))
            n += len(at)
        if n >= CANDIDATES_AT_ONCE or n and period == longest // exponent:
            grammar = grammar or Grammar(symbols)
            found.append(_extended(grammar, *(np.concatenate(x) for x in zip(*held)), exponent))
            held, n = [], 0
    return _least_periods(np.concatenate(found))


def _with_borders(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with a unique symbol before, between and after the texts, and the place of each text's first word."""
    count = found.counts()
    ends = np.cumsum(count)
    unique = words.mixed(np.arange(1, len(count) + 2, dtype=np.uint64) * _B)
    return np.insert(found.hash, np.concatenate([[0], ends]), unique), ends - count + np.arange(len(count)) + 1


def add_runs(docs: DataFrame, text: str = "text", exponent: int = EXPONENT, shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs`` and ``collapsed``.

    ``runs`` lists start, length and smallest period, in words, of every run that covers at least
    ``exponent`` periods (3 or more) and ``shortest`` words, by start and then period.  ``collapsed`` is
    the text with one period left of each run and one blank between words.  Input columns of these names are replaced.
    """

    def make():
        def work(part: pa.RecordBatch) -> dict:
            texts = text_bytes(part.column(text))
            found = words.split(texts, words.AS_WRITTEN)
            symbols, first = _with_borders(found)
            runs = runs_of(symbols, found.counts().max(initial=0), exponent)
            runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            of = np.searchsorted(first, runs[:, 0], "right") - 1
            listed, dropped = [[] for _ in texts], {}
            for i, (start, end, period) in zip(of.tolist(), runs.tolist()):
                start, end = start - int(first[i]), end - int(first[i])
                listed[i].append({"start": start, "length": end - start, "period": period})
                dropped.setdefault(i, []).append((start + period, end))
            return {"runs": listed, "collapsed": [_joined(t, dropped.get(i, ())) for i, t in enumerate(texts)]}

        return work

    return add_columns(docs, text, make, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def _joined(text: bytes, dropped: list[tuple[int, int]]) -> str:
    kept, last = text.split(), 0
    if dropped:
        some, kept = kept, []
        for a, b in sorted(dropped):
            kept += some[last:a]
            last = max(last, b)
        kept += some[last:]
    return b" ".join(kept).decode()
