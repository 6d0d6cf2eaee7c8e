"""Words of many texts at once as numpy arrays of positions and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random-looking 64-bit value per byte value.
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base modulo 2**64, grown when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def __getitem__(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 1 << 16), self.base)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


class Words(NamedTuple):
    text: int  # how many texts were given
    of: np.ndarray  # index of each word's text
    start: np.ndarray  # byte positions in the joined texts
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.of, minlength=self.text)


def split(texts: list[bytes], fold: np.ndarray = LOWER) -> Words:
    """White-space separated words of all texts with their hashes; ``fold`` maps bytes, by default to lower case.

    A word's hash depends on its bytes alone.  Two different words share a
    hash with a chance of about 2**-64.
    """
    data = fold[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    gap = SPACE[data]
    change = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    start, end = change[::2], change[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP[len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _DOWN[len(data) + 1][start])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    counts = np.diff(np.searchsorted(start, ends), prepend=0)
    return Words(len(texts), np.repeat(np.arange(len(texts)), counts), start, end, hashes)
