"""Fingerprints and groups against brute force on small made-up inputs."""

import random

import numpy as np
import pytest
import xxhash

from fieldcast.llm import graph, near_duplicates


def plain_simhash(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    words = [w for w in words if w]
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_matches_the_definition():
    texts = ["", "one", "A b C", "a b c d", "a b c d e f g  h\n a b", "Ä Öl ä " * 9]
    assert near_duplicates.simhash([t.encode() for t in texts]).tolist() == [plain_simhash(t) for t in texts]


@pytest.mark.parametrize("dense", [1500, 3])
@pytest.mark.parametrize("radius", [0, 1, 2])
def test_shards_link_every_close_pair(monkeypatch, dense, radius):
    monkeypatch.setattr(near_duplicates, "DENSE", dense)
    monkeypatch.setattr(near_duplicates, "PAIRS_AT_ONCE", 50)
    rng = random.Random(radius)
    points = {rng.getrandbits(64) for _ in range(60)}
    for p in list(points)[:20]:
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            points.add(p)
    bits = 4 * radius + 1
    points = np.array(sorted(points), np.uint64)
    a, b = [], []
    for q in range(4):
        value = (points >> np.uint64(16 * q)).astype(np.uint16)
        leaves = near_duplicates.tree_shards(np.bincount(value, minlength=1 << 16), radius, 20)
        assert len(leaves) > 1
        for leaf in leaves:
            x, y = near_duplicates.shard_links(points[np.isin(value, leaf)], q, radius, bits)
            a += x.tolist()
            b += y.tolist()
    pairs = set(zip(a, b)) | set(zip(b, a))
    close = plain_components(points.tolist(), lambda x, y: (x ^ y).bit_count() <= bits)
    found = plain_components(points.tolist(), lambda x, y: (x, y) in pairs)
    assert found == close


def test_components_of_a_long_chain_and_an_empty_table(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (101, 100)]
    rows = graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in rows} == {(i, 0) for i in range(1, 41)} | {(101, 100)}
    assert graph.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_with_odd_rows(spark):
    base = [f"w{i}" for i in range(300)]
    near = base[:150] + ["other"] + base[151:]
    rows = [(5, " ".join(base), 1), (3, " ".join(near), 2), (9, " ".join(base).upper(), 3), (4, None, 4), (8, "", 5),
            (7, "quite another text", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, simhash int")
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    prints = {d: plain_simhash(t) for d, t, _ in rows}
    want = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {d: r.component_id for d, r in got.items()} == want
    assert want[9] == want[5] and want[8] == 4 and got[4].simhash == 0
    kept = near_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    say = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, say("a")), (None, say("b")), (None, say("b")), (None, say("c")), (7, say("c")), (5, say("c")),
            (5, say("c")), (5, say("d")), (9, say("e")), (9, say("e"))]
    kept = near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(None, "a0"), (None, "b0"), (5, "c0"), (5, "d0"), (9, "e0")]
    assert sorted(((r.doc_id, r.text.split()[0]) for r in kept), key=lambda r: r[1]) == want
