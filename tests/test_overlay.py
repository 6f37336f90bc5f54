"""Shared areas against counted unit squares, for made-up polygons that are also turned."""

import math
import random

import pytest
from pyspark.sql import functions as F

from urbangrid.functions import polygon as poly
from urbangrid.operators import spatial_join as sj
from urbangrid.operators.overlay import shared_areas

REGION = "id long, region array<array<array<struct<x:double,y:double>>>>"


def staircase(r, x, y, size):
    """A ring of horizontal and vertical edges around (x, y); it may cross itself."""
    xs, ys = [x + r.randint(-size, size) for _ in range(r.randint(2, 5))], [y + r.randint(-size, size) for _ in range(5)]
    ring = []
    for i in range(len(xs)):
        ring += [(xs[i], ys[i]), (xs[(i + 1) % len(xs)], ys[i])]
    return ring


def inside(ring, x, y):
    n = sum((ay > y) != (by > y) and x < ax for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]) if ax == bx)
    return n % 2 == 1


def covers(region, x, y):
    return any(p and inside(p[0], x, y) and not any(inside(h, x, y) for h in p[1:]) for p in region)


def layer(r, n, sizes):
    out = {}
    for i in range(n):
        parts = []
        for _ in range(r.choice((1, 1, 2))):
            x, y, size = r.randint(0, 40), r.randint(0, 40), r.choice(sizes)
            rings = [staircase(r, x, y, size)] + [staircase(r, x, y, max(1, size // 2)) for _ in range(r.choice((0, 1, 2)))]
            ring = rings[0]
            rings[0] = r.choice((ring, ring[::-1], ring + ring[:1], [v for v in ring for _ in range(2)]))
            parts.append(rings)
        out[i] = parts + ([[[(3, 3), (9, 3)]]] if r.random() < 0.3 else [])
    return out


@pytest.mark.parametrize("angle", [0.0, 0.3])
def test_like_counted_squares(spark, angle):
    r = random.Random(7)
    a, b = layer(r, 25, (3, 6)), layer(r, 12, (4, 20, 40))
    c, s = math.cos(angle), math.sin(angle)

    def frame(polygons):
        rows = [(i, [[[(x * c - y * s, x * s + y * c) for x, y in ring] for ring in part] for part in region])
                for i, region in polygons.items()]
        return spark.createDataFrame(rows + [(90, None), (91, []), (92, [[]])], REGION)

    squares = [(x + 0.5, y + 0.5) for x in range(-45, 90) for y in range(-45, 90)]
    in_a = {i: {q for q in squares if covers(v, *q)} for i, v in a.items()}
    in_b = {i: {q for q in squares if covers(v, *q)} for i, v in b.items()}
    expected = {(i, j): (len(p & q), len(p)) for i, p in in_a.items() for j, q in in_b.items() if p & q}
    got = {(x.a_id, x.b_id): (x.shared, x.a_area) for x in shared_areas(frame(a), frame(b)).where("shared > 1e-6").collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_a_region_wide_polygon_stays_small_in_the_index(spark):
    def square(x, y, side):
        return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]

    rows = [(i, [[square(float(i % 10), float(i // 10), 1.0)]]) for i in range(100)] + [(100, [[square(-5000.0, -5000.0, 10_000.0)]])]
    shapes = spark.createDataFrame(rows, REGION).select("id", poly.region_bbox("region").alias("bbox"),
                                                        poly.ring_edges(F.col("region")[0][0]).alias("shape"))
    size, nbytes, levels = sj.plan_index(shapes, F.size)
    index = sj.level_indexes(shapes, size, levels, sj.clip_edges)
    assert sum(one.count() for one in index.values()) < 121 + 300
    points = spark.createDataFrame([(3.5, 2.5), (-4000.0, 70.0), (9000.0, 1.0), (None, 1.0)], "x double, y double")
    found = sj.locate(points, index, F.col("x"), F.col("y"), size, poly.inside_edges, "found", nbytes).collect()
    assert [f.found for f in found] == [[23, 100], [100], [], []]
