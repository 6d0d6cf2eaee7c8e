"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are protected
entities, found by pattern.  A term can reveal an entity without containing it, as a
name does that stands beside its owner's address.  How strongly it does is
estimated from the corpus: the share of a term's occurrences that stand close to
one entity, and the information in bits that the term gives about that entity.
Terms beyond both thresholds are generalised, and nearly certain ones removed,
wherever they occur outside of entities; words inside one are not counted either.  Copies of one passage count once, however many there are and
even if they differ in a few words: all counts are of places whose wider surroundings
have nothing in common on one side at least.  A line that stands in many different
texts therefore counts for each of them.  Places with no words beyond the nearest few
can't be told apart and count as one.

Counts cover all documents.  Only counts of candidate terms are gathered, through a
bit set of fixed size that every task gets; exact joins then drop its false hits.
Null and empty texts hold nothing.  ``add_spans`` needs unique document ids.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm import words
from fieldcast.llm.batches import add_columns, among_others, map_texts, text_bytes
from fieldcast.llm.storage import broadcast_if_light, numbered, stored

KINDS = ("email", "ip", "card", "phone", "term", "clue")
NEAR_WORDS = 4  # a term this close to an entity occurs with it
WINDOW = 8  # pairs of words in each of the two windows that follow on either side
PARTS = 4  # a window on the left with one on the right
SURROUNDINGS = 5  # different ones needed at least
SHARE, BITS = 0.5, 4.0  # disclosure thresholds
REMOVE_SHARE = 0.9  # from here on a term is a clue: removed, not generalised

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
# Letters, digits and non-ASCII bytes make terms.
_TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SET_BITS = 1 << 24
_LOW = (1 << 58) - (1 << 63)  # one of 64 surroundings has a hash below this


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of every protected entity, in order; positions count code points."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = last + len(text[last : m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hash(data: bytes) -> int:
    return int(words.split([data.translate(bytes(c if c > 32 else 95 for c in range(256)))]).hash[0])


def _outside(texts: list[str | None]) -> tuple[words.Words, np.ndarray, list[tuple[int, int, int]]]:
    """All terms, which of them lie outside of entities, and (start, end, hash) of the entities, in bytes."""
    data = [(t or "").encode() for t in texts]
    found = words.split([d.translate(_TERMS) for d in data])
    free, entities, first = np.ones(len(found.start), bool), [], 0
    for text, size in zip(texts, map(len, data)):
        place, byte = 0, first
        for a, k, b in find_entities(text) if text else ():
            byte += len(text[place:a].encode())
            place, end = a, byte + len(text[a:b].encode())
            free[np.searchsorted(found.end, byte, "right") : np.searchsorted(found.start, end)] = False
            entities.append((byte, end, _hash(f"{k}{text[a:b]}".encode()) - (1 << 63)))
        first += size + 1
    return found, free, entities


def _surroundings(term: np.ndarray, of: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the terms at ``which`` in the texts ``of``, a hash of their surroundings and the ``PARTS`` that copies share.

    The least pair of words stands for a window, so a changed word seldom changes it.
    """
    none, reach = np.uint64(2**64 - 1), NEAR_WORDS + 2 * WINDOW + 1
    at = np.arange(len(term)) + (of + 1) * reach
    least = np.full((at[-1] if len(at) else 0) + 2 * reach + WINDOW, none)
    same = of[1:] == of[:-1]
    least[at[:-1][same]] = words.mixed(term[:-1] * np.uint64(3) + term[1:])[same]
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    at, sides = at[which], []
    for near, far in ((-NEAR_WORDS - 1 - WINDOW, -reach), (NEAR_WORDS + 1, NEAR_WORDS + 1 + WINDOW)):
        close = least[at + near]
        sides.append((close, np.where(least[at + far] == none, close, least[at + far])))
    parts = np.stack([words.mixed(words.mixed(a + np.uint64(i)) + b) for i, (a, b) in
                      enumerate((a, b) for a in sides[0] for b in sides[1])], axis=1)
    return words.mixed(parts.sum(axis=1, dtype=np.uint64)).view(np.int64), parts.view(np.int64)


def _differing(term: np.ndarray, whole: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Indices of one place for each different surrounding of a term, as ``_count_differing`` counts them."""
    if not len(term):
        return np.zeros(0, int)
    key = words.mixed(parts.view(np.uint64) + words.mixed(term)[:, None]).ravel()
    order = np.argsort(key)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    least = np.empty(len(key), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(np.repeat(whole, PARTS)[order], starts), np.diff([*starts, len(key)]))
    first = np.flatnonzero((least.reshape(-1, PARTS) == whole[:, None]).all(axis=1))
    return first[np.unique(words.mixed(term[first]) + whole[first].view(np.uint64), return_index=True)[1]]


def _count_differing(places: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the number ``n`` of surroundings that share no part with one of smaller hash."""
    least = places.groupBy(*keys, "part").agg(F.min("whole").alias("whole"))
    return (least.groupBy(*keys, "whole").agg(F.count("*").alias("parts")).where(F.col("parts") == PARTS)
            .groupBy(*keys).agg(F.count("*").alias("n")))


def _terms_near(texts: list[str | None]) -> dict:
    """Every part of the surroundings of each term close to an entity; term 0 is the entity itself."""
    found, free, entities = _outside(texts)
    term, of, start = found.hash[free], found.of[free], found.start[free]
    near = []
    text_end = np.cumsum([len((t or "").encode()) + 1 for t in texts])
    for a, _, entity in entities:
        text, middle = bisect_left(text_end, a + 1), bisect_left(start, a)
        close = [i for i in range(max(0, middle - NEAR_WORDS), min(len(term), middle + NEAR_WORDS)) if of[i] == text]
        near += [*((entity, int(term[i].view(np.int64)), i) for i in close), *((entity, 0, i) for i in close[len(close) // 2 :][:1])]
    entity, beside, place = np.array(near, np.int64).reshape(-1, 3).T
    whole, parts = _surroundings(term, of, place)
    return {"entity": np.repeat(entity, PARTS), "term": np.repeat(beside, PARTS), "whole": np.repeat(whole, PARTS),
            "part": parts.ravel()}


def _bit_set(terms: DataFrame) -> np.ndarray:
    """A set of ``_SET_BITS`` bits with those of all ``terms`` set."""
    place = F.col("term").bitwiseAND(_SET_BITS - 1)
    rows = (terms.groupBy(F.shiftright(place, 3).alias("byte"))
            .agg(F.bit_or(F.expr(f"shiftleft(1, cast(term & 7 as int))")).alias("bits")).toArrow())
    out = np.zeros(_SET_BITS // 8, np.uint8)
    out[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _in_set(bits: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Which terms may be in the bit set."""
    place = term & np.uint64(_SET_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def revealing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Terms (as hashes) that reveal a protected entity, with the ``share`` of their occurrences beside it."""
    spark, texts = docs.sparkSession, docs.select(text)
    near = map_texts(texts, text, lambda: lambda part: _terms_near(part.column(text).to_pylist()),
                     "entity bigint, term bigint, whole bigint, part bigint")
    near = stored(_count_differing(near, "entity", "term").where(F.col("n") >= SURROUNDINGS), "terms")
    candidates = near.where("term != 0")

    def places(bits: np.ndarray, ddl: str, result) -> DataFrame:
        sent = spark.sparkContext.broadcast(bits)

        def work(part: pa.RecordBatch) -> dict:
            found, free, _ = _outside(part.column(text).to_pylist())
            term = found.hash[free]
            hit = np.flatnonzero(_in_set(sent.value, term))
            whole, parts = _surroundings(term, found.of[free], hit)
            first = _differing(term[hit], whole, parts)
            return result(len(term), term[hit][first].view(np.int64), whole[first], parts[first])

        return map_texts(texts, text, lambda: work, ddl)

    def each(size, term, whole, parts) -> dict:
        return {"term": np.repeat(term, PARTS), "whole": np.repeat(whole, PARTS), "part": parts.ravel()}

    def count(size, term, whole, parts) -> dict:
        terms, n = np.unique(term, return_counts=True)
        low = whole < _LOW
        rows = each(size, term[low], whole[low], parts[low])
        none = np.zeros(len(terms) + 1, np.int64)
        counts = {"term": np.append(terms, 0), "n": np.append(n, size), "whole": none, "part": none}  # term 0 counts all
        rows["n"] = np.zeros(len(rows["term"]), np.int64)
        return {c: np.concatenate([counts[c], rows[c]]) for c in counts}

    bits = _bit_set(candidates)
    if not bits.any():
        return candidates.select("term", F.lit(0.0).alias("share"))
    # Common words show in a single run of texts, or by the surroundings of low hash, that they stand mostly elsewhere.
    # Whether a surrounding counts depends on those of smaller hash only, so the low ones count in the total as well.
    # Only the places of the other terms are all compared.
    seen = stored(places(bits, "term bigint, n bigint, whole bigint, part bigint", count).groupBy("term", "part")
                  .agg(F.min("whole").alias("whole"), F.max("n").alias("most"), F.sum("n").alias("all"))
                  .groupBy("term", "whole").agg(F.count("*").alias("parts"), F.max("most").alias("most"), F.sum("all").alias("all"))
                  .groupBy("term").agg(F.greatest(F.max("most"), F.count_if(F.col("parts") == PARTS)).alias("least"),
                                       F.sum("all").alias("all")), "terms")
    everything = seen.where("term = 0").first()["all"]
    candidates = stored(candidates.join(seen, "term").where(F.col("n") >= SHARE * F.col("least")).select(*near.columns), "terms")
    total = _count_differing(places(_bit_set(candidates), "term bigint, whole bigint, part bigint", each), "term")
    entity = near.where("term = 0").select("entity", F.col("n").alias("of_entity"))
    share = F.least(F.col("n") / F.col("total"), F.lit(1.0))
    gain = F.log2(share * everything / (F.col("of_entity") * 2 * NEAR_WORDS))
    return (candidates.join(total.withColumnRenamed("n", "total"), "term").join(entity, "entity")
            .where((share >= SHARE) & (gain >= BITS)).groupBy("term").agg(F.max(share).alias("share")))


def add_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``spans``: every ``kind:start:end`` by start, in code points, end exclusive.

    Kinds are those of ``KINDS``; ``term`` marks text to generalise and ``clue`` text to remove.
    """

    def base():
        def work(part: pa.RecordBatch) -> dict:
            return {"spans": [[f"{KINDS[k]}:{a}:{b}" for a, k, b in find_entities(t)] if t else []
                              for t in part.column(text).to_pylist()]}

        return work

    revealing = stored(revealing_terms(docs, text), "terms")
    bits = _bit_set(revealing)
    found = add_columns(docs, text, base, "spans array<string>")
    if not bits.any():
        return found
    sent = docs.sparkSession.sparkContext.broadcast(bits)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), text).where("id is not null")

    def places():
        def work(part: pa.RecordBatch) -> dict:
            texts = text_bytes(part.column(text))
            found, free, _ = _outside(part.column(text).to_pylist())
            hit = free & _in_set(sent.value, found.hash)
            first = np.cumsum([0] + [len(t) + 1 for t in texts])
            of = found.of[hit]
            out = {"id": part.column("id").take(pa.array(of)), "term": found.hash[hit].view(np.int64), "a": [], "b": []}
            text_of, byte, place = -1, 0, 0  # code points are counted on from the hit before
            for i, a, b in zip(of.tolist(), (found.start[hit] - first[of]).tolist(), (found.end[hit] - first[of]).tolist()):
                if i != text_of:
                    text_of, byte, place = i, 0, 0
                place += len(texts[i][byte:a].decode())
                out["a"].append(place)
                place += len(texts[i][a:b].decode())
                out["b"].append(place)
                byte = b
            return out

        return work

    kind = F.when(F.col("share") >= REMOVE_SHARE, "clue").otherwise("term")
    more = (map_texts(rows, text, places, "id bigint, term bigint, a bigint, b bigint").join(revealing, "term")
            .groupBy("id").agg(F.collect_list(F.concat_ws(":", kind, "a", "b")).alias("more_spans")))
    more = broadcast_if_light(stored(more.withColumnRenamed("id", "__id"), "terms"), "more_spans")
    found = found.join(more, F.col(doc_id) == F.col("__id"), "left").drop("__id")
    part = lambda s, i: F.split(s, ":")[i]
    keyed = F.transform(F.concat("spans", F.coalesce("more_spans", F.array())),
                        lambda s: F.struct(part(s, 1).cast("int"), F.array_position(F.lit([*KINDS]), part(s, 0)), s.alias("span")))
    return found.withColumn("spans", F.transform(F.array_sort(keyed), lambda x: x["span"])).drop("more_spans")


def _without(text: str | None, spans: list[str]) -> str | None:
    out, last = [], 0
    for kind, a, b in (s.split(":") for s in spans):
        if int(a) >= last:
            out += [text[last : int(a)], "" if kind == "clue" else f"<{kind}>"]
        last = max(last, int(b))
    return "".join([*out, text[last:]]) if spans else text


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace entities and revealing terms by their kind and cut clues out.

    Keeps the columns of ``docs``, whatever their names; no ids are needed.
    """

    def make():
        return lambda part: {text: [_without(t, s) for t, s in
                                    zip(part.column(text).to_pylist(), part.column("spans").to_pylist())]}

    return among_others(docs, [text], lambda rows: add_columns(
        add_spans(numbered(rows, "documents"), "__row", text), text, make, f"`{text}` string"))
