"""Per-area and per-category summaries: counts, dominant category, box statistics, quantiles.

Every summary first reduces the rows to counts per (group, value) with map-side partial
aggregation, so windows and percentiles run over small tables whatever the skew of the
groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dominant(counts: DataFrame, group: str, cat: str, n: str = "n") -> DataFrame:
    """Top category per group by count; ties to the first category ascending, null last."""
    w = Window.partitionBy(group).orderBy(F.desc(n), F.asc_nulls_last(cat))
    return counts.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1).drop("__rk")


def group_totals(counts: DataFrame, group: str, n: str = "n", out: str = "total") -> DataFrame:
    """Add the group's total on every row (whole-partition window over the count table)."""
    return counts.withColumn(out, F.sum(n).over(Window.partitionBy(group)))


def count_bin(total: Column, breaks=(0, 20, 100, 500, 2000, 4000)) -> Column:
    """1-based bin of a count: left-closed bins, the last one closed; NULL outside the range."""
    b = None
    for i in range(len(breaks) - 1):
        lo, hi = breaks[i], breaks[i + 1]
        last = i == len(breaks) - 2
        cond = (total >= lo) & ((total <= hi) if last else (total < hi))
        b = F.when(cond, F.lit(i + 1)) if b is None else b.when(cond, F.lit(i + 1))
    return b.cast("int")


def box_stats(values: DataFrame, label: str, value: str, weight: str) -> DataFrame:
    """Box-plot statistics per label from (label, value, weight) rows, value = log duration.

    Rows with a null value are counted as dropped. Quartiles interpolate linearly at
    (n - 1) p over the weighted sorted values; whiskers are the most extreme kept values
    within 1.5 IQR of the quartiles; outliers are the kept values beyond them.

    The input is read once: staged windows over the label partitioning compute the
    quartiles, then the whiskers, then the outlier count, and a final aggregate on the
    same partitioning keeps one row per label. Callers pass rows already reduced to
    (label, value) counts, so a label holding a third of the table is one row per
    distinct value, not per request.
    """
    wl = Window.partitionBy(label)
    v, w = F.col(value), F.col(weight)
    kept = v.isNotNull()
    s1 = values.select(label, value, weight).withColumns({
        "__n": F.sum(w).over(wl),
        "__drop": F.sum(F.when(~kept, w).otherwise(0)).over(wl),
        "__q": F.percentile(F.when(kept, v), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                            F.when(kept, w).otherwise(F.lit(1))).over(wl),
    })
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    iqr = q3 - q1
    s2 = s1.withColumns({
        "__lw": F.min(F.when(kept & (v >= q1 - iqr * 1.5), v)).over(wl),
        "__uw": F.max(F.when(kept & (v <= q3 + iqr * 1.5), v)).over(wl),
    })
    beyond = kept & ((v < F.col("__lw")) | (v > F.col("__uw")))
    s3 = s2.withColumn("__out", F.sum(F.when(beyond, w).otherwise(0)).over(wl))
    res = s3.groupBy(label).agg(
        F.max("__n").cast("long").alias("n_rows"), F.max("__drop").cast("long").alias("n_dropped"),
        F.max(q1).alias("q1"), F.max(F.col("__q")[1]).alias("median"), F.max(q3).alias("q3"),
        F.max("__lw").alias("lower_whisker"), F.max("__uw").alias("upper_whisker"),
        F.max("__out").alias("__out"))
    has = F.col("q1").isNotNull()
    return res.select(label, "n_rows", "n_dropped", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.when(has, F.col("__out")).cast("long").alias("n_outliers"))
