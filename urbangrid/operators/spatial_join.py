"""Point-in-polygon joins through a uniform grid index.

Each polygon's bounding box is exploded into the square grid cells it covers; each
point has exactly one grid cell. The polygon side is grouped into one row per grid
cell holding its candidate polygons, so joining points to it is an equi-join on the
cell key that never multiplies point rows. The exact test (bounding box, then ray
crossings over the edges) runs as a higher-order filter over the few candidates.
Polygons much larger than the others are kept in a coarser grid, which the points meet in
a join of its own, so one region-wide polygon doesn't fill millions of small cells.

The candidate table grows with the polygon layer, not with the events: it is broadcast
when its measured size is under the limit and shuffled on the key otherwise, in which
case adaptive execution splits grid cells that hold many points.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measure

Predicate = Callable[[Column, Column, Column], Column]


# A polygon whose box is longer than so many grid cells is stored in larger squares, at most
# MOST_SQUARES of them along a side. Shorter edge lists make small squares worth their rows until then.
LONGEST_IN_CELLS = 64
MOST_SQUARES = 16


def _side_class(bbox: Column) -> Column:
    """Four times the binary logarithm of the longer side of a box, rounded up; null for a point."""
    return F.ceil(4 * F.log2(F.greatest(bbox["maxx"] - bbox["minx"], bbox["maxy"] - bbox["miny"])))


def _level(side_class: int, cell: float) -> int:
    over = side_class / 4 - math.log2(cell)
    return math.ceil(over - math.log2(MOST_SQUARES)) if over > math.log2(LONGEST_IN_CELLS) else 0


def grid_level(bbox: Column, cell: float) -> Column:
    """The level of the grid that holds a box: its squares are 2 ** level times the grid cell."""
    over = _side_class(bbox) / 4 - F.lit(math.log2(cell))
    return F.when(over > math.log2(LONGEST_IN_CELLS), F.ceil(over - math.log2(MOST_SQUARES))).otherwise(0).cast("int")


def plan_index(shapes: DataFrame, shape_size: Callable[[Column], Column], bbox: str = "bbox",
               cell: float | None = None, per_width: float = 1.0) -> tuple[float, int, list[int]]:
    """Grid cell size, estimated index bytes and the levels in use, from one aggregate over the polygon table.

    The default cell is the median bounding-box side divided by ``per_width``, so a
    typical polygon covers a few cells (more with clipped edges, which then get shorter
    edge lists); the byte estimate counts every copy of a polygon's shape per covered cell.
    """
    b = F.col(bbox)
    w, h = b["maxx"] - b["minx"], b["maxy"] - b["miny"]
    mw, mh, n, units, aw, ah, sides = measure(
        shapes, F.percentile_approx(w, 0.5, 1000), F.percentile_approx(h, 0.5, 1000), F.count("*"),
        F.sum(shape_size(F.col("shape"))), F.avg(w), F.avg(h), F.collect_set(_side_class(b)))
    if cell is None:
        cell = (max(mw or 0.0, mh or 0.0) or 1.0) / per_width
    per_poly = min(((aw or 0.0) / cell + 2) * ((ah or 0.0) / cell + 2), (LONGEST_IN_CELLS + 1.0) ** 2)
    nbytes = int(per_poly * ((units or 0) * 40 + (n or 0) * 96))
    return cell, nbytes, sorted({0} | {_level(s, cell) for s in sides})


Clip = Callable[[Column, Column, Column, Column], Column]


def clip_edges(edges: Column, x0: Column, y0: Column, y1: Column) -> Column:
    """Edges that a +x ray from a point of the grid cell [x0, ...) x [y0, y1) can cross."""
    return F.filter(edges, lambda e: (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1)
                    & (F.greatest(e["x1"], e["x2"]) >= x0))


def grid_index(polys: DataFrame, id_col: str, shape_col: str, bbox: str, cell: float,
               extra: list[str] | None = None, clip: Clip | None = None, level: int | None = None) -> DataFrame:
    """One row per grid cell (gx, gy) with the array of candidate polygons covering it.

    With a ``level``, only the polygons of that level are taken, in squares of its size, so a
    polygon never covers more than some hundred squares; without one, all go to the same cells.

    ``polys`` has an id, a shape (whatever the predicate reads) and a bounding box
    struct<minx, miny, maxx, maxy>. Polygons with an empty box are skipped. ``clip``
    reduces a shape to what points of one grid cell need (shape, x0, y0, y1): for ray
    casting, the edges in the cell's row band that reach the cell's left side, so a
    boundary with thousands of vertices costs each point only the edges its ray meets.
    """
    extra = extra or []
    b = F.col(bbox)
    if level is not None:
        polys = polys.where(grid_level(b, cell) == level)
        cell = cell * 2 ** level
    gx0, gx1 = F.floor(b["minx"] / cell), F.floor(b["maxx"] / cell)
    gy0, gy1 = F.floor(b["miny"] / cell), F.floor(b["maxy"] / cell)
    keyed = (polys.where(b["minx"].isNotNull())
             .select(F.col(id_col).alias("id"), b.alias("bbox"), F.col(shape_col).alias("shape"),
                     *[F.col(c) for c in extra],
                     F.explode(F.sequence(gx0, gx1)).alias("gx"), gy0.alias("gy0"), gy1.alias("gy1"))
             .withColumn("gy", F.explode(F.sequence("gy0", "gy1"))).drop("gy0", "gy1"))
    if clip is not None:
        x0 = F.col("gx") * F.lit(cell)
        y0 = F.col("gy") * F.lit(cell)
        keyed = keyed.withColumn("shape", clip(F.col("shape"), x0, y0, y0 + F.lit(cell)))
    cand = F.struct(F.col("id"), F.col("bbox"), F.col("shape"), *[F.col(c) for c in extra])
    return keyed.groupBy("gx", "gy").agg(F.collect_list(cand).alias("cands"))


def level_indexes(polys: DataFrame, cell: float, levels: list[int], clip: Clip | None = None) -> dict[int, DataFrame]:
    """The grid index of each level of a polygon table with the columns id, shape and bbox."""
    return {level: grid_index(polys, "id", "shape", "bbox", cell, clip=clip, level=level) for level in levels}


def locate(points: DataFrame, index: DataFrame | dict[int, DataFrame], x: Column, y: Column, cell: float,
           predicate: Predicate, out: str, broadcast_bytes: int | None = None,
           limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``out``: sorted array of candidate ids whose polygon contains (x, y).

    ``index`` is one grid index, or one for each level. One output row per input row. Rows
    with a null coordinate get an empty array.
    """
    if isinstance(index, dict):
        parts = [f"{out}_{level}" for level in index]
        for part, (level, one) in zip(parts, index.items()):
            points = locate(points, one, x, y, cell * 2 ** level, predicate, part, broadcast_bytes, limit)
        found = F.col(parts[0]) if len(parts) == 1 else F.array_sort(F.concat(*parts))
        return points.withColumn(out, found).drop(*parts)
    tmp = "__pip"
    pts = points.withColumns({
        f"{tmp}_x": x, f"{tmp}_y": y,
    }).withColumns({
        f"{tmp}_gx": F.floor(F.col(f"{tmp}_x") / cell),
        f"{tmp}_gy": F.floor(F.col(f"{tmp}_y") / cell),
    })
    idx = index.select(F.col("gx").alias(f"{tmp}_gx"), F.col("gy").alias(f"{tmp}_gy"),
                       F.col("cands").alias(f"{tmp}_cands"))
    if broadcast_bytes is not None:
        idx = broadcast_if_small(idx, broadcast_bytes, limit)
    joined = pts.join(idx, [f"{tmp}_gx", f"{tmp}_gy"], "left")
    px, py = F.col(f"{tmp}_x"), F.col(f"{tmp}_y")

    def hit(c):
        b = c["bbox"]
        return (b["minx"] <= px) & (px <= b["maxx"]) & (b["miny"] <= py) & (py <= b["maxy"]) & predicate(
            c["shape"], px, py)

    found = F.array_sort(F.transform(F.filter(F.coalesce(F.col(f"{tmp}_cands"), F.array()), hit),
                                     lambda c: c["id"]))
    res = joined.withColumn(out, found)
    return res.drop(f"{tmp}_x", f"{tmp}_y", f"{tmp}_gx", f"{tmp}_gy", f"{tmp}_cands")


def within(points: DataFrame, index: DataFrame | dict[int, DataFrame], x: Column, y: Column, cell: float, predicate: Predicate,
           broadcast_bytes: int | None = None, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Spatial filter: the points inside any indexed polygon, with their own columns only.

    Each point row appears at most once however many polygons contain it.
    """
    cols = points.columns
    found = locate(points, index, x, y, cell, predicate, "__within", broadcast_bytes, limit)
    return found.where(F.size("__within") > 0).select(*cols)
