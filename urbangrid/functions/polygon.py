"""Polygon expressions over array geometry.

A ring is ``array<struct<x, y>>``; a polygon part is ``array<ring>`` (first ring outer,
later rings holes); a region is ``array<part>``. Every predicate treats rings as closed
implicitly (an edge from the last vertex back to the first), so a ring may or may not
repeat its first vertex. All functions are higher-order Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def pairs_to_ring(pairs) -> Column:
    """GeoJSON ring (array of [x, y] pairs) to array<struct<x, y>>."""
    return F.transform(_c(pairs), lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def pairs_rings_to_part(rings) -> Column:
    """GeoJSON Polygon coordinates (rings of pairs) to one part: array<ring>."""
    return F.transform(_c(rings), pairs_to_ring)


def ring_edges(ring) -> Column:
    """array<struct<x1, y1, x2, y2>>: every edge of the implicitly closed ring."""
    r = _c(ring)
    n = F.size(r)
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
            r[F.pmod(i + 1, n)]["x"].alias("x2"), r[F.pmod(i + 1, n)]["y"].alias("y2"),
        ),
    )).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def crossings(edges, px, py) -> Column:
    """Number of edges crossed by the ray from (px, py) towards +x (half-open in y)."""
    px, py = _c(px), _c(py)
    return F.size(F.filter(_c(edges), lambda e: ((e["y1"] > py) != (e["y2"] > py)) & (
        px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])))


def inside_edges(edges, px, py) -> Column:
    """Even-odd containment of a point in the rings whose edges are given."""
    return F.pmod(crossings(edges, px, py), F.lit(2)) == 1


def ring_signed_area2(ring) -> Column:
    """Twice the signed shoelace area of an implicitly closed ring, shifted to its first vertex."""
    r = _c(ring)
    x0, y0 = r[0]["x"], r[0]["y"]
    return F.aggregate(
        ring_edges(r), F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0)),
    )


def ring_centroid_moments(ring) -> Column:
    """struct<a2, cx6, cy6>: twice the signed area and the first moments (times 6) about vertex 0.

    The centroid of the ring is (x0 + cx6 / (3 a2), y0 + cy6 / (3 a2)).
    """
    r = _c(ring)
    x0, y0 = r[0]["x"], r[0]["y"]

    def step(acc, e):
        ax, ay = e["x1"] - x0, e["y1"] - y0
        bx, by = e["x2"] - x0, e["y2"] - y0
        cr = ax * by - bx * ay
        return F.struct(
            (acc["a2"] + cr).alias("a2"),
            (acc["cx"] + (ax + bx) * cr).alias("cx"),
            (acc["cy"] + (ay + by) * cr).alias("cy"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(ring_edges(r), zero, step)


def rings_bbox(rings) -> Column:
    """struct<minx, miny, maxx, maxy> over every vertex of an array of rings."""
    flat = F.flatten(_c(rings))
    xs = F.transform(flat, lambda p: p["x"])
    ys = F.transform(flat, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


def region_bbox(region) -> Column:
    """Bounding box of a region (parts of rings)."""
    return rings_bbox(F.flatten(_c(region)))


def drop_zero_area_rings(part) -> Column:
    return F.filter(_c(part), lambda r: ring_signed_area2(r) != 0)


def part_edge_sets(part) -> Column:
    """struct<outer, holes>: edges of the first ring and an array of edges of the others."""
    p = _c(part)
    return F.struct(
        ring_edges(p[0]).alias("outer"),
        F.transform(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), ring_edges).alias("holes"),
    )


def in_part(edge_set, px, py) -> Column:
    """Inside the outer ring and outside every hole."""
    es = _c(edge_set)
    return inside_edges(es["outer"], px, py) & ~F.exists(es["holes"], lambda h: inside_edges(h, px, py))


def in_region(part_edge_sets, px, py) -> Column:
    """Inside some part of a region given as an array of part edge sets."""
    return F.exists(_c(part_edge_sets), lambda es: in_part(es, px, py))


def region_part_edge_sets(region) -> Column:
    """Part edge sets of a region after dropping zero-area rings and parts whose outer ring is gone."""
    kept = F.filter(_c(region), lambda p: (F.size(p) > 0) & (ring_signed_area2(p[0]) != 0))
    return F.transform(F.transform(kept, drop_zero_area_rings), part_edge_sets)
