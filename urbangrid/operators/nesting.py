"""Nest the rows of each key into one ordered array, and unnest them again.

For keys whose groups are small by nature, such as the versions of one request. A key that
can hold a share of the whole table belongs in a sorted table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_ordered(df: DataFrame, key: str, items: list[str], out: str = "items", count_col: str = "item_count") -> DataFrame:
    """One row per key: ``count_col`` and ``out``, an array of structs of ``items`` sorted by them, nulls first."""
    return df.groupBy(key).agg(F.count("*").alias(count_col),
                               F.array_sort(F.collect_list(F.struct(*items)), _compare(items)).alias(out))


def _compare(items: list[str]):
    """Order of two structs by their fields, with nulls first."""

    def order(a, b):
        out = F.lit(0)
        for c in reversed(items):
            x, y = a[c], b[c]
            out = (F.when(x.eqNullSafe(y), out).when(x.isNull(), -1).when(y.isNull(), 1)
                   .when(x < y, -1).otherwise(1))
        return out

    return order


def unnest(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """One row per array element: the kept columns plus the element's fields."""
    return df.select(*keep, F.inline(col))
