"""Text quality by positive-unlabelled learning.

Only trusted good texts carry labels; everything else is unlabelled web text, of
which an estimated share (the class prior) is good too.  A linear model over the
shape of a text is trained to minimise the non-negative unbiased risk: the risk of
the bad class is the unlabelled risk less the good texts' part in it, and is never
allowed below zero.  The shape is how often each kind of character follows each
other kind, how often a word repeats the one before, and how many words differ.
It names no words, so it holds for languages that no label covers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm import words
from fieldcast.llm.batches import add_columns, among_others, map_texts, text_bytes
from fieldcast.llm.samples import sample_per_label

SAMPLE = 8000  # trusted texts, and unlabelled texts, learned from at most

# Kinds of bytes: control, letters by case, digits, blanks, line ends, non-ASCII, and groups of punctuation.
_KIND = np.zeros(256, np.uint8)
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                             bytes(range(128, 256)), b".", b",;:", b"!?", b"'\"`", b"-_/\\", b"()[]{}<>", b"|", b"*#$%&@",
                             b"+=~^"), 1):
    _KIND[list(_chars)] = _k
# Then repeated words, distinct words, trust in the counts (less for short texts) and a constant.
FEATURES = 256 + 4
TRUST_BYTES = 60
CUTS = 4000  # thresholds tried, evenly spaced over the margins of the sample


class QualityModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    prior: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return standard(x, self.centre, self.spread) @ self.weights - self.threshold


def standard(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features as deviations from the usual, drawn towards zero for short texts, with a constant last."""
    z = np.clip((x - centre) / spread, -8, 8) * x[:, -2:-1]
    z[:, -2:] = x[:, -2:]
    return z


def shape(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; all but the constant are zero for an empty one."""
    out = np.zeros((len(texts), FEATURES))
    kinds = _KIND[np.frombuffer(b"".join(texts), np.uint8)]
    pairs = kinds[:-1] * np.uint8(16) + kinds[1:]
    start = 0
    for i, t in enumerate(texts):
        if len(t) > 1:
            out[i, :256] = np.bincount(pairs[start : start + len(t) - 1], minlength=256) / (len(t) - 1)
        start += len(t)
    found = words.split(texts)
    count = found.counts()
    same = (found.hash[1:] == found.hash[:-1]) & (found.of[1:] == found.of[:-1])
    out[:, 256] = np.bincount(found.of[1:][same], minlength=len(texts)) / np.maximum(count, 1)
    order = np.lexsort((found.hash, found.of))
    of, hashes = found.of[order], found.hash[order]
    first = np.ones(len(of), bool)
    first[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    out[:, 257] = np.bincount(of[first], minlength=len(texts)) / np.maximum(count, 1) ** 0.9
    out[:, :258] = np.sqrt(out[:, :258])
    size = np.array([len(t) for t in texts])
    out[:, 258] = size / (size + TRUST_BYTES)
    out[:, 259] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, epochs: int, seed: int) -> np.ndarray:
    """Minimise the non-negative risk for ``prior``; without one, plain logistic loss of good against mixed."""
    rng = np.random.default_rng(seed)
    w, seen = np.zeros(good.shape[1]), np.full(good.shape[1], 1e-6)
    for _ in range(epochs * max(1, len(mixed) // 256)):
        p, u = good[rng.integers(len(good), size=256)], mixed[rng.integers(len(mixed), size=256)]
        fp, fu = _sigmoid(p @ w), _sigmoid(u @ w)
        if prior is None:
            step = (u.T @ fu - p.T @ (1 - fp)) / 256
        else:  # the loss of calling x good is sigmoid(-f), of calling it bad sigmoid(f)
            up, uu = p.T @ (fp * (1 - fp)) / 256, u.T @ (fu * (1 - fu)) / 256
            bad_risk = fu.mean() - prior * fp.mean()
            step = -prior * up + (uu - prior * up) if bad_risk >= 0 else -(uu - prior * up)
        step = step + 1e-4 * w
        seen += step * step
        w -= 0.3 * step / np.sqrt(seen)
    return w


def _tallied(margins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many margins have 0, 1, 2 and so on of the rising ``edges`` at or below them."""
    return np.bincount(np.searchsorted(edges, margins, side="right"), minlength=len(edges) + 1)


def train(good: np.ndarray, mixed: np.ndarray, tally: Callable[[QualityModel, np.ndarray], np.ndarray] | None = None,
          epochs: int = 20, seed: int = 1) -> QualityModel:
    """Fit on the features of trusted texts and of unlabelled texts.

    ``tally`` counts the margins of all unlabelled texts between given edges; the class prior and the
    threshold come from these counts.  Without it ``mixed`` is counted.
    """
    tally = tally or (lambda model, edges: _tallied(model.margin(mixed), edges))
    centre, spread = mixed.mean(axis=0), mixed.std(axis=0) + 0.02
    p, u = standard(good, centre, spread), standard(mixed, centre, spread)
    w = _descend(p, u, None, epochs, seed)
    # Nearly all good texts lie above the bound, so the unlabelled share above it is the good share.
    bound = np.quantile(p @ w, 0.02)
    below, above = tally(QualityModel(centre, spread, w, 0.0, 0.0), np.array([bound]))
    prior = float(np.clip(above / (below + above) / 0.98, 0.05, 0.98))
    w = _descend(p, u, prior, epochs, seed)
    fp, fu = np.sort(p @ w), u @ w
    low, high = min(fp[0], fu.min()), max(fp[-1], fu.max())
    cuts = np.concatenate([[low - 1], np.linspace(low, high, CUTS)])
    counts = tally(QualityModel(centre, spread, w, 0.0, prior), cuts)
    missed = np.searchsorted(fp, cuts) / len(fp)
    passed = 1 - np.cumsum(counts)[:-1] / counts.sum()
    risk = prior * missed + np.maximum(0, passed - prior * (1 - missed))
    low = cuts[risk <= risk.min() + 0.003]  # a flat stretch is the gap between the classes
    return QualityModel(centre, spread, w, float((low[0] + low[-1]) / 2), prior)


def fit_quality(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                sample: int = SAMPLE) -> QualityModel | None:
    """Train from ``docs`` as unlabelled text and those whose ``key`` is in ``trusted`` as good text.

    About ``sample`` texts of each are learned from; the class prior and the threshold come from counts over
    all of ``docs``.  Returns None if either is empty.
    """
    ids = sample_per_label(trusted.select(key).distinct().withColumn("one", F.lit(1)), "one", key, sample).select(key)
    ids = ids.withColumn("good", F.lit(1))
    rows = docs.select(key, text)
    some = sample_per_label(rows.withColumn("one", F.lit(0)), "one", key, sample).select(text, F.lit(0).alias("good"))
    # The trusted ids are a bounded sample, so they can be sent to every task.
    rows = some.union(rows.join(F.broadcast(ids), key).select(text, "good"))

    def make():
        def work(part: pa.RecordBatch) -> dict:
            features = shape(text_bytes(part.column(text))).astype(np.float32)
            return {"good": part.column("good"), "shape": [x.tobytes() for x in features]}

        return work

    got = map_texts(rows, text, make, "good int, shape binary").toArrow()
    good = got["good"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    x = np.stack([np.frombuffer(b, np.float32) for b in got["shape"].to_pylist()]).astype(float)
    x, good = x[order := np.lexsort((*x.T, good))], good[order]
    return train(x[good], x[~good], lambda model, edges: _tally_all(docs, text, model, edges))


def _margins(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """Margins of many texts, a few thousand at a time to keep their features small."""
    return np.concatenate([np.zeros(0), *(model.margin(shape(texts[i : i + 2000])) for i in range(0, len(texts), 2000))])


def _tally_all(docs: DataFrame, text: str, model: QualityModel, edges: np.ndarray) -> np.ndarray:
    """``_tallied`` over every text of ``docs``: one small row per interval comes back."""
    sent = docs.sparkSession.sparkContext.broadcast((model, edges))

    def make():
        model, edges = sent.value

        def work(part: pa.RecordBatch) -> dict:
            counts = _tallied(_margins(model, text_bytes(part.column(text))), edges)
            return {"at": np.flatnonzero(counts), "n": counts[counts > 0]}

        return work

    rows = map_texts(docs.select(text), text, make, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(edges) + 1, np.int64)
    counts[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return counts


def add_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", good_only: bool = False) -> DataFrame:
    """Add ``quality_score``, 0 to 1; 0.5 or more means good.  With ``good_only`` the other rows go.

    Null and empty texts are scored by their shape like any other.  Without a
    model every text scores 0.5.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = sent.value

        def work(part: pa.RecordBatch) -> dict:
            texts = text_bytes(part.column(text))
            return {"quality_score": _sigmoid(_margins(model, texts)) if model else np.full(len(texts), 0.5)}

        return work

    return add_columns(docs, text, make, "quality_score double",
                       keep=(lambda out: out["quality_score"] >= 0.5) if good_only else None)


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """The documents that ``model`` scores 0.5 or more; keeps their columns, whatever their names."""
    return among_others(docs, [text], lambda rows: add_quality(rows, model, text, good_only=True))
