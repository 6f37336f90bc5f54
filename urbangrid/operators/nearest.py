"""Exact nearest-neighbour join of points to a small target set (road nodes).

Target points are bucketed into square cells; every cell's 3 x 3 neighbourhood is
collected into one candidate row, so each query point joins exactly one row and the
nearest candidate is picked in place (no row multiplication, no regrouping). A match
is exact when its distance is at most the cell size, because every target point
outside the neighbourhood is farther than that.

Points far from every target point are finished in the same pass while the target points are
few enough to be sent to every task: they lie there in packs with a box around each, and only
packs whose box can hold the nearest one are opened, once per distinct coordinate of a batch.

With more target points, far points are searched once per distinct coordinate by joins, so a
place that many records share costs no more than any other. The search descends through nested
squares: the box around a square's target points gives a least and a greatest distance, and
only squares whose least distance is within the smallest greatest one are opened. No row
ever holds more than one cell's target points.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measure
from urbangrid.session import scratch_path

# A square holds 16 x 16 squares of the next finer level.
LEVEL_BITS = 4

# Target points that share a box in the tasks' own search.
PACK = 128


class PackedPoints:
    """Target points in packs of neighbours: sorted into columns by x, then cut into packs by y."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, y: np.ndarray):
        packs = -(-len(ids) // PACK)
        column = np.empty(len(ids), int)
        column[np.argsort(x, kind="stable")] = np.arange(len(ids)) // (PACK * math.ceil(math.sqrt(packs)))
        order = np.lexsort((y, column))
        self.ids, self.x, self.y = ids[order], x[order], y[order]
        at = np.arange(0, len(ids), PACK)
        self.boxes = [f.reduceat(v, at) for v in (self.x, self.y) for f in (np.minimum, np.maximum)]

    def nearest(self, x: float, y: float) -> tuple[float, int]:
        """Squared distance and id of the nearest target point; ties go to the smallest id."""
        x0, x1, y0, y1 = self.boxes
        least = np.maximum(0, np.maximum(x0 - x, x - x1)) ** 2 + np.maximum(0, np.maximum(y0 - y, y - y1)) ** 2
        most = np.maximum(np.abs(x0 - x), np.abs(x1 - x)) ** 2 + np.maximum(np.abs(y0 - y), np.abs(y1 - y)) ** 2
        best = (math.inf, 0)
        for pack in np.flatnonzero(least <= most.min()):
            at = slice(pack * PACK, (pack + 1) * PACK)
            d2 = (self.x[at] - x) ** 2 + (self.y[at] - y) ** 2
            best = min(best, (float(d2.min()), int(self.ids[at][d2 == d2.min()].min())))
        return best


def _pack_search(ref: DataFrame) -> Callable[[Column, Column], Column]:
    """A function that gives struct<d2, id> of the nearest target point, or null without a point."""
    points = ref.select("id", "x", "y").toPandas()
    packed = ref.sparkSession.sparkContext.broadcast(PackedPoints(*(points[c].to_numpy() for c in ("id", "x", "y"))))

    @F.pandas_udf("d2 double, id long")
    def search(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        places = pd.DataFrame({"x": x, "y": y})
        distinct = places.dropna().drop_duplicates()
        found = [packed.value.nearest(*p) for p in distinct.itertuples(index=False)]
        distinct = distinct.assign(d2=[f[0] for f in found], id=pd.array([f[1] for f in found], "Int64"))
        return places.merge(distinct, "left", ["x", "y"])[["d2", "id"]]

    return search


def _neighbourhood_index(ref: DataFrame, cell: float) -> DataFrame:
    """(gx, gy) -> array<struct<id, x, y>> of the target points in the 3 x 3 block around each cell."""
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    gx, gy = F.floor(F.col("x") / cell), F.floor(F.col("y") / cell)
    spread = (ref.select("id", "x", "y", gy.alias("cy"), F.explode(F.transform(around, lambda o: gx + o)).alias("gx"))
              .select("id", "x", "y", "gx", F.explode(F.transform(around, lambda o: F.col("cy") + o)).alias("gy")))
    return spread.groupBy("gx", "gy").agg(F.collect_list(F.struct("id", "x", "y")).alias("cands"))


def _best(cands: Column, px: Column, py: Column) -> Column:
    """struct<d2, id> of the nearest candidate; ties to the smallest id."""
    scored = F.transform(cands, lambda c: F.struct(
        ((c["x"] - px) * (c["x"] - px) + (c["y"] - py) * (c["y"] - py)).alias("d2"), c["id"].alias("id")))
    return F.array_min(scored)


def _once(value: Column) -> Column:
    """The value as a generated column, which the optimizer can't copy into every place that uses it."""
    return F.explode(F.array(value))


def _join_some(points: DataFrame, side: DataFrame, keys: dict[str, Column], when: Column) -> DataFrame:
    """Left join ``side`` to the rows where ``when`` holds; the others get nulls.

    ``side`` has the columns named in ``keys``. Rows that need no partner get a key of their
    own, so a shuffled join spreads them instead of sending all of them to one task.
    """
    own = F.when(when, F.lit(0).cast("long")).otherwise(F.monotonically_increasing_id() + 1)
    names = {k: f"__key_{k}" for k in keys}
    left = points.withColumns({**{names[k]: F.when(when, c).otherwise(F.lit(0)) for k, c in keys.items()},
                               "__key_own": own})
    right = side.withColumnsRenamed(names).withColumn("__key_own", F.lit(0).cast("long"))
    return left.join(right, [*names.values(), "__key_own"], "left").drop(*names.values(), "__key_own")


def _search(far: DataFrame, ref: DataFrame, cell: float, x0: float, y0: float, extent: float,
            nbytes: int, limit: int) -> DataFrame:
    """x, y, found = struct<d2, id> for each distinct coordinate of ``far``, by nested squares."""
    levels = 0
    while cell * 2 ** (LEVEL_BITS * levels) <= extent:
        levels += 1
    px, py = F.col("x"), F.col("y")
    squares = ref.withColumns({"gx": F.floor((px - x0) / cell), "gy": F.floor((py - y0) / cell)})
    open_squares = far.select("x", "y", F.lit(0).cast("long").alias("gx"), F.lit(0).cast("long").alias("gy"),
                              F.lit(math.inf).alias("bound"))
    for level in reversed(range(levels)):
        def up(c, bits):
            return F.shiftright(F.col(c), bits)

        boxes = squares.groupBy(up("gx", LEVEL_BITS * level).alias("sx"), up("gy", LEVEL_BITS * level).alias("sy")).agg(
            F.min("x").alias("minx"), F.max("x").alias("maxx"), F.min("y").alias("miny"), F.max("y").alias("maxy"))
        inner = boxes.groupBy(up("sx", LEVEL_BITS).alias("gx"), up("sy", LEVEL_BITS).alias("gy")).agg(
            F.collect_list(F.struct("sx", "sy", "minx", "maxx", "miny", "maxy")).alias("inner"))

        def reach(s):
            dx = F.greatest(s["minx"] - px, px - s["maxx"], F.lit(0.0))
            dy = F.greatest(s["miny"] - py, py - s["maxy"], F.lit(0.0))
            ex = F.greatest(F.abs(s["minx"] - px), F.abs(s["maxx"] - px))
            ey = F.greatest(F.abs(s["miny"] - py), F.abs(s["maxy"] - py))
            return F.struct((dx * dx + dy * dy).alias("least"), (ex * ex + ey * ey).alias("greatest"),
                            s["sx"].alias("sx"), s["sy"].alias("sy"))

        step = open_squares.join(broadcast_if_small(inner, nbytes, limit), ["gx", "gy"])
        step = step.withColumn("inner", F.transform("inner", reach))
        step = step.withColumn("bound", F.least("bound", F.array_min(F.col("inner.greatest"))))
        step = step.select("x", "y", "bound", F.explode(
            F.filter("inner", lambda s: s["least"] <= F.col("bound"))).alias("s"))
        open_squares = step.select("x", "y", F.col("s.sx").alias("gx"), F.col("s.sy").alias("gy"), "bound")
    members = squares.groupBy("gx", "gy").agg(F.collect_list(F.struct("id", "x", "y")).alias("cands"))
    met = open_squares.join(broadcast_if_small(members, nbytes, limit), ["gx", "gy"])
    return met.select("x", "y", _best(F.col("cands"), px, py).alias("b")).groupBy("x", "y").agg(
        F.min("b").alias("found"))


def nearest(points: DataFrame, ref: DataFrame, x: Column, y: Column, out_id: str, out_dist: str,
            cell: float | None = None, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``out_id`` and ``out_dist``: the nearest target point to (x, y) and its distance.

    ``ref`` has columns id, x, y in the same planar units; those without a coordinate are never
    nearest. Rows with a null or NaN coordinate get nulls. One output row per input row.
    ``limit`` bounds what is sent to every task, in bytes; beyond it, distinct far coordinates are
    written once to the session's scratch folder and ``points`` is read twice.
    """
    def placed(a, b):
        return a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)

    # Of target points in one place only the smallest id can win.
    ref = ref.where(placed(F.col("x"), F.col("y"))).groupBy("x", "y").agg(F.min("id").alias("id"))
    n, x0, x1, y0, y1 = measure(ref, F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    if not n:
        return points.withColumns({out_id: F.lit(None).cast("long"), out_dist: F.lit(None).cast("double")})
    extent = max(x1 - x0, y1 - y0, 1e-9)
    if cell is None:
        cell = max(extent / max(math.sqrt(n), 1.0), 1e-9)
    nbytes = int(n) * 9 * 40
    px, py, near = F.col("__nn_x"), F.col("__nn_y"), F.col("__nn_near")
    pts = points.withColumns({"__nn_x": x.cast("double"), "__nn_y": y.cast("double")})
    index = broadcast_if_small(_neighbourhood_index(ref, cell).withColumnRenamed("cands", "__nn_c"), nbytes, limit)
    pts = _join_some(pts, index, {"gx": F.floor(px / cell), "gy": F.floor(py / cell)}, placed(px, py))
    pts = pts.withColumn("__nn_near", _once(_best(F.col("__nn_c"), px, py))).drop("__nn_c")
    pts = pts.withColumn("__nn_near", F.when(near["d2"] <= cell * cell, near))

    unmatched = placed(px, py) & near.isNull()
    if nbytes <= limit:
        far = _pack_search(ref)(F.when(unmatched, px), F.when(unmatched, py))
        pts = pts.withColumn("__nn_far", far).withColumn("__nn_near", _once(F.coalesce(near, F.when(unmatched, F.col("__nn_far")))))
        return pts.withColumns({out_id: near["id"], out_dist: F.sqrt(near["d2"])}).drop("__nn_x", "__nn_y", "__nn_near", "__nn_far")
    spark = points.sparkSession
    path = scratch_path(spark, "far-points")
    pts.where(unmatched).select(px.alias("x"), py.alias("y")).distinct().write.parquet(path)
    far = spark.read.parquet(path)
    n_far = far.count()
    if n_far:
        found = _search(far, ref, cell, x0, y0, extent, nbytes, limit).withColumnRenamed("found", "__nn_far")
        pts = _join_some(pts, broadcast_if_small(found, n_far * 100, limit), {"x": px, "y": py}, unmatched)
        pts = pts.withColumn("__nn_near", F.coalesce(near, F.col("__nn_far"))).drop("__nn_far")
    return pts.withColumns({out_id: near["id"], out_dist: F.sqrt(near["d2"])}).drop("__nn_x", "__nn_y", "__nn_near")
