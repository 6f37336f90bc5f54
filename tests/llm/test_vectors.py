"""Vector searches against all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urbangrid.llm import hard_negatives, vectors
from urbangrid.llm.hard_negatives import HyperplaneTree, mine_hard_negatives
from urbangrid.llm.top_k_search import best_rows, top_k

SCHEMA = "vec_id long, embedding array<float>, label int"


def whole(vector):
    return None if vector is None or any(x is None or not math.isfinite(x) for x in vector) else [
        math.floor(256 * float(np.float32(x))) for x in vector]


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def made_up(n, width=8, seed=1):
    """Vectors around a few centres, with copies, ties and vectors that take no part."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = r.choice(centres)
        rows.append((i, [x + r.gauss(0, 0.2) for x in centre], r.randrange(4)))
        if i % 9 == 0:
            rows[-1] = (i, rows[i // 2][1], r.randrange(4))
    rows[3:8] = [(3, None, 1), (4, [None] * width, 1), (5, [float("nan")] * width, 2), (6, [float("inf")] + [0.0] * (width - 1), 2),
                 (7, [0.0] * width, None)]
    return rows


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_IN_SEGMENT", 150)
    monkeypatch.setattr(vectors, "QUERIES_IN_BLOCK", 40)


def test_best_like_all_pairs(spark, small_segments):
    rows = made_up(700)
    table = spark.createDataFrame(rows, SCHEMA)
    able = {i: whole(v) for i, v, _ in rows if whole(v)}
    expected = set()
    for q in able:
        if q % 7 == 0:
            best = sorted((-score(able[q], v), i) for i, v in able.items() if i != q)[:5]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(x) for x in top_k(table, table.where("vec_id % 7 = 0")).collect()} == expected


@pytest.mark.parametrize("kind", [np.float32, np.float64, np.int64])
def test_lists_of_any_type_and_length(kind):
    r = np.random.default_rng(5)
    for n in (1, 2, 5, 300):
        rows = r.integers(-9, 9, (n, 3)).astype(kind)
        queries = np.vstack([r.integers(-9, 9, (9, 3)), np.zeros((1, 3))]).astype(kind)
        ids = r.permutation(n)
        got = {q: list(zip(near, scores)) for q, near, scores in best_rows(ids, rows, queries, 4)}
        for q, query in enumerate(queries):
            assert got[q] == [(i, s) for s, i in sorted(((row @ query, i) for i, row in zip(ids, rows)), key=lambda x: (-x[0], x[1]))[:4]]


def test_few_empty_and_repeated_rows(spark):
    rows = [(1, [1.0], 0), (2, [2.0, 1.0], 0), (2, [0.5, 9.0], 0), (3, [], 0), (None, [9.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "segment": F.lit("y"), "v": F.lit(0)})
    got = {tuple(x) for x in top_k(table, table.where("vec_id = 2")).collect()}
    assert got == {(2, 1, 1, 256 * 128), (2, 2, 3, 0)}
    assert top_k(table.limit(0), table).collect() == []
    assert top_k(table, table.limit(0)).collect() == []


def test_products_stay_exact_or_fail():
    def column(x):
        return pa.chunked_array([pa.array([x], pa.list_(pa.int64()))])

    for big in (3000, 2 ** 20, 2 ** 29):
        a, b = vectors.matrices(column([big, 1]), column([big, 1]))
        assert int((a @ b.T)[0, 0]) == big * big + 1
    with pytest.raises(ValueError):
        vectors.matrices(column([2 ** 40]), column([2 ** 40]))


def test_hard_negatives_like_all_pairs(spark, small_segments, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    rows = made_up(600, seed=2)
    table = spark.createDataFrame(rows, SCHEMA)
    able = {i: (whole(v), label) for i, v, label in rows if whole(v) and label is not None}

    def best(a, keep, k):
        scored = ((score(able[a][0], v), i) for i, (v, label) in able.items() if i != a and keep(label, score(able[a][0], v)))
        return sorted(scored, key=lambda x: (-x[0], x[1]))[:k]

    expected = set()
    for a in able:
        if a % 10 == 0:
            for p, positive in best(a, lambda label, s: label == able[a][1], 5):
                window = best(a, lambda label, s: label != able[a][1] and 30 * p <= 100 * s <= 90 * p, 10)
                expected |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(window, 1)}
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(expected) > 1000
    assert {tuple(x) for x in got} == expected


def test_subtrees_outside_the_ring_are_left_out(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    r = np.random.default_rng(3)
    rows = np.round(r.normal(0, 900, (30, 6))[r.integers(0, 30, 3000)] + r.normal(0, 5, (3000, 6)))
    rows[2000:] = rows[5]
    tree = HyperplaneTree(np.arange(3000), rows, np.zeros(3000, int))
    queries = rows[:50]
    products = queries @ rows.T
    high = np.sort(products, 1)[:, -1100]
    q, ids, scores = tree.search(queries, np.ones(50), np.full(50, -1), np.full(50, -np.inf), high, False, 3)
    for i in range(50):
        order = np.lexsort((np.arange(3000), -products[i]))
        assert list(ids[q == i]) == [x for x in order if products[i, x] <= high[i]][:3]
    assert tree.compared < 0.6 * 50 * 3000


def test_few_labels_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.5, 0.0], 1), (4, [0.95, 0.0], 1), (5, [1.0, 0.0], None), (6, None, 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("score", "rank", "anchor_id", "row", "block")})
    got = {tuple(x) for x in mine_hard_negatives(table, F.col("vec_id") == 1).collect()}
    assert got == {(1, 2, 1, 3, 65536, 32768)}
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 1).collect() == []
    assert mine_hard_negatives(table.where("label = 0"), F.col("vec_id") == 1).collect() == []
