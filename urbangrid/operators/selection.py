"""Exact quantiles of very large groups, by narrowing the range of values that holds each rank.

A round cuts the range of every wanted rank into equal parts, adds up the rows in each part
and goes on with the part that holds the rank, until it holds one value. Rows are added up
where they are read, so no task sees a whole group, however many distinct values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_if_small
from urbangrid.session import ensure_local_checkpoint_dir


def exact_quantiles(values: DataFrame, group: str, value: str, quantiles: dict[str, float], parts: int = 10_000) -> DataFrame:
    """``group``, ``n`` and a column for each name in ``quantiles``, interpolated at (n - 1) p of the sorted values.

    Null and NaN values are left out, a group without others too; null is a group. Values
    are compared as doubles and must be finite.
    """
    ensure_local_checkpoint_dir(values.sparkSession)
    rows = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v is not null and not isnan(v)")
    rows = rows.groupBy("g", "v").agg(F.count("*").alias("w")).checkpoint()
    totals = rows.groupBy("g").agg(F.sum("w").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).checkpoint()
    at = lambda p: (F.col("n") - 1) * F.lit(float(p))
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(at(p)), F.ceil(at(p))) for p in quantiles.values()))))
    open_ = totals.select("g", F.explode(ranks).alias("rank"), F.lit(0).cast("long").alias("below"), "low", "high")

    found = []
    while True:
        open_ = open_.checkpoint()
        found.append(open_.where("low = high").select("g", "rank", F.col("low").alias("v")))
        open_ = open_.where("low < high")
        left = open_.count()  # a few rows for each group
        if not left:
            break
        # Ranks in the same range have the same number of rows below it, and look at its rows once.
        ranges = broadcast_if_small(open_.select(F.col("g").alias("of"), "below", "low", "high").distinct(), 60 * left)
        met = rows.join(ranges, F.col("g").eqNullSafe(F.col("of")) & F.col("v").between(F.col("low"), F.col("high")))
        # Halves first, so that the width of a range never overflows.
        share = (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = F.when(F.col("v") == F.col("high"), parts).otherwise(F.floor(share * parts)).cast("int")
        sums = met.groupBy("of", "below", part.alias("part")).agg(F.sum("w").alias("w"), F.min("v").alias("low"), F.max("v").alias("high"))
        upto = F.col("below") + F.sum("w").over(Window.partitionBy("of", "below").orderBy("part"))  # at most parts + 1 rows
        sums = sums.withColumn("upto", upto).select("of", F.col("below").alias("from"), (F.col("upto") - F.col("w")).alias("first"), "upto", "low", "high")
        open_ = open_.select("g", "rank", F.col("below").alias("start")).join(
            sums, F.col("g").eqNullSafe(F.col("of")) & (F.col("start") == F.col("from"))
            & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("upto"))).select(
            "g", "rank", F.col("first").alias("below"), "low", "high")

    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    by_rank = all_found.groupBy(F.col("g").alias("found")).agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))
    both = totals.join(by_rank, F.col("g").eqNullSafe(F.col("found")))

    def interpolated(p: float):
        low, high = F.col("at")[F.floor(at(p))], F.col("at")[F.ceil(at(p))]
        return low + (high - low) * (at(p) - F.floor(at(p)))

    return both.select(F.col("g").alias(group), "n", *(interpolated(p).alias(name) for name, p in quantiles.items()))
