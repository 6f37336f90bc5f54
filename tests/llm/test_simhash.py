"""Near-duplicate groups against all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from urbangrid.llm import simhash_dedup
from urbangrid.llm.components import connected_components
from urbangrid.llm.simhash_dedup import fingerprint_links, group_near_duplicates


def fingerprint(text, n=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(values, distance):
    """Smallest index reachable from each index, by trying all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("at_once", [4_000_000, 3000])
def test_groups_like_all_pairs(make_docs, monkeypatch, at_once):
    monkeypatch.setattr(simhash_dedup, "VALUES_AT_ONCE", at_once)
    r = random.Random(8)
    texts = [None, "", " \t", "One", "one", "ÉTÉ x", "été x", "a b c", "a b c d", "w " * 700]
    for _ in range(12):
        words = [f"{r.choice('abcdefgh')}{r.randint(0, 999)}" for _ in range(r.randint(60, 400))]
        for _ in range(5):
            texts.append(" ".join(words).upper() if r.random() < 0.3 else " ".join(words))
            words[r.randrange(len(words))] = "new"
    prints = [fingerprint(t) for t in texts]
    expected = components(prints, 4)
    assert len(set(expected)) < len(set(prints))
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in group_near_duplicates(make_docs(texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, expected))}


@pytest.mark.parametrize("at_once", [4_000_000, 2000])
def test_links_join_close_fingerprints(spark, monkeypatch, at_once):
    monkeypatch.setattr(simhash_dedup, "VALUES_AT_ONCE", at_once)
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(10):
            for _ in range(r.randint(1, 4)):
                v ^= 1 << r.randrange(64)
            values.add(v)
    values = sorted(values)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = connected_components(fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"), len(values), 4))
    group = {x.node: x.component for x in links.collect()}
    expected = components(values, 4)
    same = {}
    for s, c in zip(signed, expected):
        assert same.setdefault(c, group.get(s, s)) == group.get(s, s)
    assert len(set(same.values())) == len(same)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5), (7, None)], "a long, b long")
    assert {x.node: x.component for x in connected_components(edges).collect()} == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_null_and_repeated_ids_and_empty_tables(make_docs):
    rows = group_near_duplicates(make_docs([(None, "p q"), (4, "p q"), (4, "p q"), (None, "other words here now")])).collect()
    assert sorted((x.doc_id or -1, x.component_id or -1) for x in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert group_near_duplicates(make_docs([])).collect() == []
    with pytest.raises(ValueError):
        group_near_duplicates(make_docs([]), max_distance=3)
