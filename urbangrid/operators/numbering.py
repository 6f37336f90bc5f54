"""Row numbers without gaps over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.session import ensure_local_checkpoint_dir


def with_row_numbers(df: DataFrame, order: list[str], out: str = "row_number") -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in ascending order of the given columns; equal rows follow in any order.

    The table is sorted in ranges, and every row gets its place in its range plus the number of
    rows in the ranges before. Rows that are equal in the order may be cut apart, so ranges stay
    even, and no task sees the whole table.
    """
    ensure_local_checkpoint_dir(df.sparkSession)
    keys = [*(F.col(c) for c in order), F.col("__tie")]
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumns({"__range": F.spark_partition_id(),
                            "__place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}).checkpoint())
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranged.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    number = F.col("__start") + F.col("__place") + 1
    return ranged.join(F.broadcast(starts), "__range").select(number.alias(out), *(ranged[c] for c in df.columns))
