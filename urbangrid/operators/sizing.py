"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated in-memory size of a side that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, estimated_bytes: int,
                       limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the measured size estimate is under ``limit``.

    Above the limit the join is left to Catalyst, which shuffles both sides on the key
    and lets adaptive execution split skewed partitions.
    """
    return F.broadcast(df) if estimated_bytes <= limit else df


def broadcast_counted(df: DataFrame, row_bytes: int = 200, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Count the rows of a side that is cheap to read, and broadcast it if they fit under ``limit``."""
    return broadcast_if_small(df, df.count() * row_bytes, limit)


def measure(df: DataFrame, *exprs) -> list:
    """Run one small aggregate and return its single row as a list."""
    row = df.agg(*exprs).collect()[0]
    return list(row)
