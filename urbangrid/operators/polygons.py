"""Polygon repair: close rings, drop repeated vertices and degenerate rings, flag self-crossings.

Cleaning is per row with higher-order functions. The self-crossing check is an edge
self-join: edges are exploded, bucketed into grid cells scaled to their own ring, and
only edges sharing a cell are tested, so a ring with thousands of vertices never
produces all edge pairs.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.functions import polygon as poly


def _collapse_repeats(ring: Column) -> Column:
    """Drop every vertex equal to the one before it."""
    n = F.size(ring)
    keep = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                    lambda i: (i == 0) | (ring[i] != ring[F.greatest(i - 1, F.lit(0))]))
    return F.when(n > 0, F.transform(keep, lambda i: ring[i])).otherwise(ring)


def _close(ring: Column) -> Column:
    n = F.size(ring)
    return F.when((n > 0) & (ring[0] != F.element_at(ring, -1)), F.concat(ring, F.array(ring[0]))).otherwise(ring)


def _ring_ok(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (poly.ring_signed_area2(ring) != 0)


def clean_region(df: DataFrame, geom: str) -> DataFrame:
    """Replace ``geom`` with its cleaned region and add rings_dropped and vertices_dropped."""
    collapsed = F.transform(F.col(geom), lambda p: F.transform(p, lambda r: F.struct(
        _close(_collapse_repeats(r)).alias("ring"), (F.size(r) - F.size(_collapse_repeats(r))).alias("removed"))))
    df = df.withColumn("__c", collapsed)
    kept = F.transform(
        F.filter(F.col("__c"), lambda p: (F.size(p) > 0) & _ring_ok(p[0]["ring"])),
        lambda p: F.transform(F.filter(p, lambda rr: _ring_ok(rr["ring"])), lambda rr: rr["ring"]))
    df = df.withColumn("__k", kept)
    n_in = F.aggregate(F.col(geom), F.lit(0), lambda acc, p: acc + F.size(p))
    n_out = F.aggregate(F.col("__k"), F.lit(0), lambda acc, p: acc + F.size(p))
    removed = F.aggregate(F.flatten(F.col("__c")), F.lit(0), lambda acc, rr: acc + rr["removed"])
    return (df.withColumns({"rings_dropped": (n_in - n_out).cast("int"),
                            "vertices_dropped": removed.cast("int")})
            .withColumn(geom, F.col("__k")).drop("__c", "__k"))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return (F.least(ax, bx) <= px) & (px <= F.greatest(ax, bx)) & (F.least(ay, by) <= py) & (py <= F.greatest(ay, by))


def segments_intersect(a: Column, b: Column) -> Column:
    """Closed segments a and b (struct<x1, y1, x2, y2>) share at least one point."""
    o1 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    o2 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    o3 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    o4 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    proper = (o1 != o2) & (o3 != o4)
    touch = (((o1 == 0) & _on_segment(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"]))
             | ((o2 == 0) & _on_segment(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"]))
             | ((o3 == 0) & _on_segment(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"]))
             | ((o4 == 0) & _on_segment(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])))
    return proper | touch


def self_crossing_rings(df: DataFrame, id_col: str, geom: str) -> DataFrame:
    """id_col, self_crossing: whether two non-adjacent edges of one ring intersect.

    Rings must be closed (last vertex equals first). Only ids with at least one ring
    appear; each ring's edges are bucketed into about sqrt(edges) x sqrt(edges) cells.
    """
    rings = df.select(id_col, F.posexplode(geom).alias("part", "rings")).select(
        id_col, "part", F.posexplode("rings").alias("ring_no", "ring"))
    edges = rings.select(
        id_col, "part", "ring_no", (F.size("ring") - 1).alias("n_edges"),
        poly.rings_bbox(F.array(F.col("ring"))).alias("bb"),
        F.posexplode(F.slice(poly.ring_edges(F.col("ring")), 1, F.greatest(F.size("ring") - 1, F.lit(0)))).alias(
            "k", "e"))
    side = F.greatest(F.col("bb")["maxx"] - F.col("bb")["minx"], F.col("bb")["maxy"] - F.col("bb")["miny"])
    cell = side / F.greatest(F.ceil(F.sqrt(F.col("n_edges").cast("double"))), F.lit(1.0)) + F.lit(1e-9)
    e = F.col("e")
    edges = edges.withColumn("cell", cell).withColumns({
        "gx0": F.floor((F.least(e["x1"], e["x2"]) - F.col("bb")["minx"]) / F.col("cell")),
        "gx1": F.floor((F.greatest(e["x1"], e["x2"]) - F.col("bb")["minx"]) / F.col("cell")),
        "gy0": F.floor((F.least(e["y1"], e["y2"]) - F.col("bb")["miny"]) / F.col("cell")),
        "gy1": F.floor((F.greatest(e["y1"], e["y2"]) - F.col("bb")["miny"]) / F.col("cell")),
    })
    keyed = (edges.select(id_col, "part", "ring_no", "n_edges", "k", "e",
                          F.explode(F.sequence("gx0", "gx1")).alias("gx"), "gy0", "gy1")
             .select(id_col, "part", "ring_no", "n_edges", "k", "e", "gx",
                     F.explode(F.sequence("gy0", "gy1")).alias("gy")))
    a = keyed.alias("a")
    b = keyed.alias("b")
    keys = [id_col, "part", "ring_no", "gx", "gy"]
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.k") < F.col("b.k")]
    pairs = a.join(b, cond, "inner")
    ka, kb, n = F.col("a.k"), F.col("b.k"), F.col("a.n_edges")
    adjacent = (kb - ka == 1) | ((ka == 0) & (kb == n - 1))
    hits = pairs.where(~adjacent & segments_intersect(F.col("a.e"), F.col("b.e")))
    crossing = hits.select(F.col(f"a.{id_col}").alias(id_col)).distinct().withColumn("self_crossing", F.lit(True))
    return crossing


