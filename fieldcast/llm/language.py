"""Language identification from averaged embeddings of hashed subwords.

A text's bytes, lower-cased and with digits and punctuation as blanks, give
subwords of three and four bytes that are hashed into a fixed number of buckets.
Its embedding is the average of its subwords' embeddings; a linear softmax on top
gives the languages.  Both layers are trained together by stochastic gradient
descent in numpy on a bounded sample.  A part of that sample sets the softmax
temperature and the confidence below which a prediction should be rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.batches import add_columns, map_texts, text_bytes
from fieldcast.llm.samples import sample_per_label

BUCKETS = 4096
DIMENSIONS = 16
PER_LANGUAGE = 1000  # training texts of each language at most
TRAINING_TEXTS = 8000  # of all languages together, 16 KB each
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each bucket for each language: embedding times softmax layer
    bias: np.ndarray
    reject_below: float

    def predict(self, bags: np.ndarray) -> np.ndarray:
        return _softmax(bags @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subword_shares(texts: list[bytes]) -> np.ndarray:
    """Share of each bucket among a text's subwords, word ends included."""
    data = _FOLD[np.frombuffer(b" ".join([b"", *texts, b"  "]), np.uint8)]
    three = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16
    hashes = [(g * np.uint32(m)) >> np.uint32(20) for g, m in
              ((three, 0x9E3779B1), (three | data[3:] << np.uint32(24), 0x85EBCA77))]
    out, start = np.zeros((len(texts), BUCKETS), np.float32), 0
    for i, t in enumerate(texts):
        end = start + len(t) + 1
        for h in hashes:
            out[i] += np.bincount(h[start:end], minlength=BUCKETS)
        out[i] /= 2 * (end - start)
        start = end
    return out


def train(languages: list[str], bags: np.ndarray, target: np.ndarray, epochs: int = 12, seed: int = 1) -> LanguageModel:
    """Fit the model; ``target`` holds the position in ``languages`` of each row of ``bags``."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    held, fit = order[: len(order) // 5], order[len(order) // 5 :]
    layers = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, len(languages))),
              np.zeros(len(languages))]
    seen = [np.full(p.shape, 1e-8) for p in layers]
    for _ in range(epochs):
        rng.shuffle(fit)
        for i in range(0, len(fit), 32):
            rows = fit[i : i + 32]
            x = bags[rows]
            inner = x @ layers[0]
            error = _softmax(inner @ layers[1] + layers[2])
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            steps = [x.T @ (error @ layers[1].T), inner.T @ error, error.sum(axis=0)]
            for p, s, g in zip(layers, seen, steps):
                s += g * g
                p -= 0.2 * g / np.sqrt(s)
    weights, bias = layers[0] @ layers[1], layers[2]
    scale, reject = 1.0, 0.0
    if len(held):
        raw, truth = bags[held] @ weights + bias, target[held]
        rows = np.arange(len(held))
        scale = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0),
                    key=lambda k: -np.log(_softmax(k * raw)[rows, truth] + 1e-12).mean())
        chance = _softmax(scale * raw)
        wrong = chance.max(axis=1)[chance.argmax(axis=1) != truth]
        # Rejecting below this confidence leaves at most one error in a hundred held-out texts.
        reject = float(np.sort(wrong)[::-1][len(held) // 100]) if len(wrong) > len(held) // 100 else 0.0
    return LanguageModel(languages, (scale * weights).astype(np.float32), scale * bias, reject)


def fit_languages(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of at most about ``per_language`` texts of each non-null language.

    With many languages each gets fewer, so that the sample stays below about ``TRAINING_TEXTS``.
    """
    told = rows.select(key, text, lang).where(f"`{lang}` is not null")
    languages = told.agg(F.count_distinct(lang)).first()[0]
    sample = sample_per_label(told, lang, key, min(per_language, TRAINING_TEXTS // max(languages, 1)))

    def make():
        def work(part: pa.RecordBatch) -> dict:
            texts = text_bytes(part.column(text))
            bags = [b.astype(np.float32).tobytes() for i in range(0, len(texts), 500)
                    for b in subword_shares(texts[i : i + 500])]
            return {"lang": part.column(lang), "bag": bags}

        return work

    got = map_texts(sample.select(text, lang), text, make, "lang string, bag binary").toArrow()
    order = sorted(range(got.num_rows), key=lambda i: (got["lang"][i].as_py(), got["bag"][i].as_py()))
    names = [got["lang"][i].as_py() for i in order]
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    bags = np.stack([np.frombuffer(got["bag"][i].as_py(), np.float32) for i in order])
    return train(languages, bags, np.array([languages.index(x) for x in names]))


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected``, set below the calibrated confidence.

    A null text, a text without any letter, and every text if the model
    knows no language, get ``und`` with score 0 and are rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = sent.value

        def work(part: pa.RecordBatch) -> dict:
            texts, names, scores = part.column(text).to_pylist(), [], []
            for i in range(0, len(texts), 500):
                some = texts[i : i + 500]
                known = [bool(t and model.languages and _LETTER.search(t)) for t in some]
                chance = model.predict(subword_shares([(t or "").encode() for t in some])) if any(known) else None
                names += [model.languages[int(chance[j].argmax())] if k else UNKNOWN for j, k in enumerate(known)]
                scores += [min(1.0, float(chance[j].max())) if k else 0.0 for j, k in enumerate(known)]
            return {"lang_pred": names, "score": scores,
                    "rejected": [n == UNKNOWN or s <= model.reject_below for n, s in zip(names, scores)]}

        return work

    return add_columns(docs, text, make, "lang_pred string, score double, rejected boolean")
