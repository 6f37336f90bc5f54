"""Shared areas of two polygon layers.

Both layers are cut along the squares of a grid: a square keeps, of each polygon, the edges
that a horizontal line through the square can meet on its way to the right. Polygons of a
square are paired where their boxes overlap, and the area that both cover is measured within
that square alone; a pair's area is the sum over its squares. Larger polygons lie in larger
squares, and a pair meets in the squares of the larger one.

Within a square the area is cut into horizontal strips at every vertex and every crossing of
edges. Inside a strip no edges cross, so what both polygons cover is a row of trapezoids, whose
widths are counted at half height.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.functions import polygon as poly
from urbangrid.operators import spatial_join as sj

# Positions of edges in strips that are held at a time.
POSITIONS_AT_ONCE = 1_000_000


def covered_area(box: tuple[float, float, float, float], shapes: list[np.ndarray]) -> float:
    """The area of the box (x0, y0, x1, y1) that every shape covers.

    A shape has a row for each edge: part, ring, x1, y1, x2, y2. Ring 0 of a part bounds it, the
    other rings are holes (both by the even-odd rule), and a shape covers what any part covers.
    """
    left, low, right, high = 0.0, 0.0, box[2] - box[0], box[3] - box[1]
    edges = np.concatenate([np.hstack([np.full((len(s), 1), float(i)), s]) for i, s in enumerate(shapes)])
    ring = edges[:, :3]
    ax, ay, bx, by = (edges[:, 3:] - np.array([box[0], box[1]] * 2)).T
    level = ay != by
    ring, ax, ay, bx, by = ring[level], ax[level], ay[level], bx[level], by[level]
    ax, bx, ay, by = np.where(ay < by, ax, bx), np.where(ay < by, bx, ax), np.minimum(ay, by), np.maximum(ay, by)
    slope = (bx - ax) / (by - ay)
    base = ax - slope * ay  # x at height 0
    heights = [np.array([low, high]), ay, by]
    with np.errstate(divide="ignore", invalid="ignore"):
        heights += [(side - base) / slope for side in (left, right)]
        for i in range(len(base) - 1):
            y = (base[i + 1:] - base[i]) / (slope[i] - slope[i + 1:])
            heights.append(y[(y > np.maximum(ay[i], ay[i + 1:])) & (y < np.minimum(by[i], by[i + 1:]))])
    heights = np.concatenate(heights)
    heights = np.unique(heights[(heights >= low) & (heights <= high)])
    middles, talls = (heights[1:] + heights[:-1]) / 2, np.diff(heights)
    rings = np.unique(ring, axis=0)
    total, step = 0.0, max(1, POSITIONS_AT_ONCE // (len(base) + 1))
    for at in range(0, len(middles), step):
        y = middles[at:at + step, None]
        crossed = (ay <= y) & (y < by)
        x = np.clip(base + slope * y, left, right)
        order = np.argsort(x, axis=1)
        width = np.diff(np.take_along_axis(x, order, 1), prepend=left, append=right, axis=1)
        covered = np.ones(width.shape, bool)
        parity = {}
        for r in map(tuple, rings):
            met = np.take_along_axis(crossed & (ring == r).all(1), order, 1)
            beyond = np.cumsum(met[:, ::-1], axis=1)[:, ::-1] % 2 == 1  # edges of the ring from here to the right
            parity[r] = np.hstack([beyond, np.zeros((len(y), 1), bool)])
        for shape in range(len(shapes)):
            inside = np.zeros(width.shape, bool)
            for _, part, _ in (r for r in parity if r[0] == shape and r[2] == 0):
                holes = [p for r, p in parity.items() if r[:2] == (shape, part) and r[2] > 0]
                inside |= parity[shape, part, 0.0] & ~np.any(holes, axis=0) if holes else parity[shape, part, 0.0]
            covered &= inside
        total += float(((width * covered).sum(1) * talls[at:at + step]).sum())
    return total


def _edges(region: Column) -> Column:
    """All edges of a region as one array of struct<part, ring, x1, y1, x2, y2>."""
    return F.flatten(F.flatten(F.transform(region, lambda part, p: F.transform(part, lambda ring, r: F.transform(
        poly.ring_edges(ring), lambda e: F.struct(p.cast("double").alias("part"), r.cast("double").alias("ring"),
                                                  *(e[c].alias(c) for c in ("x1", "y1", "x2", "y2"))))))))


def _squares(layer: DataFrame, cell: float, levels: list[int], side: str) -> DataFrame:
    """The layer's polygons in every square of their own and all larger levels that they reach."""
    box = F.col("bbox")
    own = layer.withColumn("own", sj.grid_level(box, cell)).withColumn(
        "level", F.explode(F.filter(F.array(*map(F.lit, levels)), lambda v: v >= F.col("own"))))
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    for axis in ("x", "y"):
        own = own.withColumn(f"g{axis}", F.explode(F.sequence(F.floor(box[f"min{axis}"] / size), F.floor(box[f"max{axis}"] / size))))
    x0, y0 = F.col("gx") * size, F.col("gy") * size
    return own.select("level", "gx", "gy", F.col("id").alias(f"{side}_id"), F.col("own").alias(f"{side}_own"), F.struct(
        F.greatest(x0, box["minx"]).alias("minx"), F.greatest(y0, box["miny"]).alias("miny"),
        F.least(x0 + size, box["maxx"]).alias("maxx"), F.least(y0 + size, box["maxy"]).alias("maxy")).alias(f"{side}_box"),
        sj.clip_edges(F.col("edges"), x0, y0, y0 + size).alias(f"{side}_edges"))


def _measured(pairs: DataFrame) -> DataFrame:
    """``a_id``, ``b_id`` and the area of each row's box that all its shapes cover."""

    def run(batches):
        for batch in batches:
            areas = []
            for row in batch.select(["box", "shapes"]).to_pylist():
                shapes = [np.array([tuple(e.values()) for e in s], float).reshape(-1, 6) for s in row["shapes"]]
                areas.append(covered_area(tuple(row["box"].values()), shapes))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(areas, pa.float64())], names=["a_id", "b_id", "area"])

    kinds = dict(pairs.dtypes)
    return pairs.select("a_id", "b_id", "box", "shapes").mapInArrow(run, f"a_id {kinds['a_id']}, b_id {kinds['b_id']}, area double")


def shared_areas(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``shared`` and ``a_area`` for every two polygons that cover a common area.

    Both tables have ``id`` (each once) and ``region`` (parts of rings of x and y, in one plane;
    a part covers its first ring without the others, by the even-odd rule, and a region what
    any part covers). Rings close by themselves; their direction, repeated vertices and empty
    rings don't matter. Regions without vertices or null ones cover nothing.
    """
    def shapes(layer: DataFrame) -> DataFrame:
        return layer.select("id", poly.region_bbox("region").alias("bbox"), _edges(F.col("region")).alias("edges")).where("bbox.minx is not null")

    a, b = shapes(a), shapes(b)
    cell, _, levels = sj.plan_index(a.unionByName(b.select(*a.columns)).withColumnRenamed("edges", "shape"), F.size)
    left, right = _squares(a, cell, levels, "a"), _squares(b, cell, levels, "b")
    box = F.struct(*(F.greatest(f"a_box.{c}", f"b_box.{c}").alias(c) for c in ("minx", "miny")),
                   *(F.least(f"a_box.{c}", f"b_box.{c}").alias(c) for c in ("maxx", "maxy")))
    met = left.join(right, ["level", "gx", "gy"]).where(F.col("level") == F.greatest("a_own", "b_own")).withColumn("box", box)
    met = met.where("box.minx < box.maxx and box.miny < box.maxy")

    def reached(edges: str) -> Column:
        return sj.clip_edges(F.col(edges), F.col("box.minx"), F.col("box.miny"), F.col("box.maxy"))

    shared = _measured(met.withColumn("shapes", F.array(reached("a_edges"), reached("b_edges")))
                       ).groupBy("a_id", "b_id").agg(F.sum("area").alias("shared")).where("shared > 0")
    alone = left.where("level = a_own and a_box.minx < a_box.maxx and a_box.miny < a_box.maxy")
    whole = _measured(alone.select("a_id", F.col("a_id").alias("b_id"), F.col("a_box").alias("box"), F.array("a_edges").alias("shapes"))
                      ).groupBy("a_id").agg(F.sum("area").alias("a_area"))
    return shared.join(whole, "a_id")
