"""Classes of at least k rows that share one published range of time and place.

Rows are first counted per distinct combination of values. A class is cut in time, easting or
northing as long as both sides keep k rows. Classes with very many combinations are cut by
joins, one round for all of them; once a class is small enough, one task cuts it to the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.session import ensure_local_checkpoint_dir

# Combinations of values that one task cuts by itself.
COMBINATIONS_PER_TASK = 200_000

# Stands for the place of rows without one: west and south of all others.
NOWHERE = -(10 ** 12)

DIMENSIONS = ["time", "easting", "northing"]


def cut_classes(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Number of each row's final class. ``values`` has a column for each dimension; ``weights`` counts each row.

    A class is cut where its relative extent is largest, as near its middle row as possible. All
    classes are cut at once, round by round, so the time hardly depends on their number.
    """
    label = np.zeros(len(values), np.int64)
    extent = np.maximum(np.ptp(values, axis=0), 1) if len(values) else 1
    rows, group, done = np.arange(len(values)), np.zeros(len(values), np.int64), 0
    while len(rows):
        n = group[-1] + 1  # rows lie group by group
        starts = np.searchsorted(group, np.arange(n))
        total = np.add.reduceat(weights[rows], starts)
        mine = values[rows]
        order_of = np.argsort(-(np.maximum.reduceat(mine, starts) - np.minimum.reduceat(mine, starts)) / extent, axis=1, kind="stable")
        place = np.full(n, mine.shape[1])  # of the dimension that is cut in the group's order of dimensions
        upper = np.zeros(len(rows), bool)
        for d in range(mine.shape[1]):
            order = np.lexsort([mine[:, d], group])
            v, w = mine[order, d], np.cumsum(weights[rows[order]])
            below = w - (w[starts] - weights[rows[order[starts]]])[group]
            able = np.append((v[1:] != v[:-1]) & (group[1:] == group[:-1]), False) & (below >= k) & (total[group] - below >= k)
            off = np.where(able, np.abs(2 * below - total[group]), np.iinfo(np.int64).max)
            least = np.minimum.reduceat(off, starts)
            best = np.flatnonzero(able & (off == least[group]))
            cut, first = np.unique(group[best], return_index=True)
            mine_first = np.argmax(order_of[cut] == d, axis=1)
            better = mine_first < place[cut]
            cut, at = cut[better], v[best[first[better]]]
            place[cut] = mine_first[better]
            bound = np.full(n, np.iinfo(np.int64).max)
            bound[cut] = at
            chosen = np.isin(group, cut)
            upper[chosen] = mine[chosen, d] > bound[group[chosen]]
        final = place[group] == mine.shape[1]
        if final.any():
            ended, numbers = np.unique(group[final], return_inverse=True)
            label[rows[final]] = done + numbers
            done += len(ended)
        rows, halves = rows[~final], (2 * group + upper)[~final]
        order = np.argsort(halves, kind="stable")
        rows, group = rows[order], np.unique(halves[order], return_inverse=True)[1]
    return label


def _numbered(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Set ``group`` to the smallest ``uid`` among the rows that share the keys."""
    first = cells.groupBy(*keys).agg(F.min("uid").alias("__group"))
    return cells.join(first, keys).drop(*keys).withColumnRenamed("__group", "group")


def _cut_large(cells: DataFrame, k: int, most: int) -> DataFrame:
    """Cut every group with more than ``most`` combinations once; the table as it is if there is none."""
    large = cells.groupBy("group").count().where(F.col("count") > most).select("group").checkpoint()
    if large.isEmpty():
        return cells
    large = broadcast_counted(large)
    values = cells.join(large, "group", "left_semi").select("group", "weight", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])))
    counts = values.groupBy("group", "dimension", "value").agg(F.sum("weight").alias("n"))
    line = Window.partitionBy("group", "dimension")
    sides = counts.withColumns({"below": F.sum("n").over(line.orderBy("value")), "all": F.sum("n").over(line)})
    smaller = F.least("below", F.col("all") - F.col("below"))
    cuts = sides.where(smaller >= k).groupBy("group").agg(F.max_by(F.struct("dimension", "value"), F.struct(smaller, "dimension", "value")).alias("cut"))
    at = F.coalesce(*(F.when(F.col("cut.dimension") == d, F.col(d)) for d in DIMENSIONS))
    cut = cells.join(broadcast_counted(cuts.checkpoint()), "group", "left").withColumn("upper", F.coalesce(at > F.col("cut.value"), F.lit(False)))
    return _cut_large(_numbered(cut.drop("cut"), ["group", "upper"]).checkpoint(), k, most)


def with_classes(rows: DataFrame, k: int, most: int = COMBINATIONS_PER_TASK) -> DataFrame:
    """The rows with ``class_id`` and the least and greatest time, easting and northing of their class.

    ``rows`` has ``kind`` (never shared between classes), ``time``, ``easting`` and ``northing`` as
    whole numbers, the last two null without a place, and at least k rows of each kind. Rows of a
    kind with and without a place are kept apart if both number k or more. Each class has at
    least k rows and can't be cut further. Its place is null if any row has none.
    """
    ensure_local_checkpoint_dir(rows.sparkSession)
    columns = rows.columns
    rows = rows.withColumns({"__none": F.col("kind").isNull(), "__kind": F.coalesce("kind", F.lit("")), **{
        f"__{d}": F.coalesce(d, F.lit(NOWHERE)).cast("long") for d in DIMENSIONS}}).checkpoint()
    keys = ["__none", "__kind", *(f"__{d}" for d in DIMENSIONS)]
    cells = rows.groupBy(*keys).agg(F.count("*").alias("weight")).withColumn("uid", F.monotonically_increasing_id()).checkpoint()
    nowhere = F.col("__easting") == NOWHERE
    sides = cells.groupBy("__none", "__kind").agg(F.least(F.coalesce(F.sum(F.when(nowhere, F.col("weight"))), F.lit(0)), F.coalesce(
        F.sum(F.when(~nowhere, F.col("weight"))), F.lit(0))).alias("smaller"))
    parted = cells.join(sides, ["__none", "__kind"]).withColumn("apart", (F.col("smaller") >= k) & nowhere).select(
        "uid", "weight", *(F.col(f"__{d}").alias(d) for d in DIMENSIONS), "__none", "__kind", "apart")
    groups = _cut_large(_numbered(parted, ["__none", "__kind", "apart"]).checkpoint(), k, most)

    def cut(table: pd.DataFrame) -> pd.DataFrame:
        values = table[DIMENSIONS].to_numpy()
        placed = values[:, 1] != NOWHERE
        near = values.copy()
        if placed.any():
            near[~placed, 1:] = values[placed, 1:].min(0) - 1
        classes = pd.Series(cut_classes(near, table["weight"].to_numpy(), k), table.index)
        by_class = table.groupby(classes)
        out = pd.DataFrame({"uid": table["uid"], "class_id": by_class["uid"].transform("min")})
        whole = pd.Series(placed, table.index).groupby(classes).transform("all")
        for d in DIMENSIONS:
            for end, least in (("from", "min"), ("to", "max")):
                bound = by_class[d].transform(least).astype("Int64")
                out[f"{d}_{end}"] = bound if d == "time" else bound.where(whole)
        return out

    bounds = [f"{d}_{end}" for d in DIMENSIONS for end in ("from", "to")]
    classes = groups.groupBy("group").applyInPandas(cut, ", ".join(f"{c} long" for c in ("uid", "class_id", *bounds)))
    return rows.join(cells.join(classes, "uid"), keys).select(*columns, "class_id", *bounds)
