"""Embeddings as integer vectors, and searches that show every query every row, segment by segment.

The rows of a table are dealt into segments of a bounded size by a hash of their id, the queries
into blocks. One task searches one segment for one block, and only the best rows of each query
leave it, so memory depends on neither the number of rows nor that of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_SEGMENT = 32_768
#: Smaller tables are dealt into more segments than they need, down to this size, to use all cores.
ROWS_AT_LEAST = 4_096
QUERIES_IN_BLOCK = 16_384


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str | None = None, scale: int = 256) -> DataFrame:
    """``vec_id``, ``v`` (each component x as floor(scale * x)) and, if asked for, ``label``.

    Rows are left out if their id, vector or label is null or a component is null or not finite.
    Of rows that share an id, the one with the smallest label and vector stays.
    """
    x = F.col(vector_col).cast("array<double>")
    given = table.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"),
                         *([F.col(label_col).cast("long").alias("label")] if label_col else []))
    given = given.where(F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))).dropna()
    kept = F.struct(*(["label"] if label_col else []), F.transform("x", lambda c: F.floor(c * scale)).alias("v"))
    return given.groupBy("vec_id").agg(F.min(kept).alias("row")).select("vec_id", "row.*")


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of integers as the rows of matrices of one width and a type that holds their products exactly.

    Missing components count as 0. Products beyond 64 bits raise an error.
    """
    lists = [c.combine_chunks() for c in columns]
    sizes = [np.diff(x.offsets.to_numpy()) if len(x) else np.zeros(0, np.int64) for x in lists]
    width = max(int(s.max(initial=0)) for s in sizes)
    out = []
    for x, size in zip(lists, sizes):
        out.append(np.zeros((len(x), width), np.int64))
        out[-1][np.arange(width) < size[:, None]] = x.flatten().to_numpy()
    most = [np.abs(m.astype(np.float64)) for m in out]
    bound = min(a.max(initial=0) * b.sum(1).max(initial=0) for a, b in (most, most[::-1]))
    for kind, limit in ((np.float32, 2.0 ** 24), (np.float64, 2.0 ** 53), (np.int64, 2.0 ** 62)):
        if bound < limit:
            return [m.astype(kind) for m in out]
    raise ValueError("vector components are too large: their inner products need more than 64 bits")


def search_segments(rows: DataFrame, queries: DataFrame, count: int, most_queries: int, best: int,
                    search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The ``best`` rows that ``search`` finds for each query over all segments, numbered by ``rank``.

    ``rows`` and ``queries`` come from :func:`integer_vectors`; all columns of ``queries`` but the
    vector and the label name the query and are returned with ``rank``, ``vec_id`` and ``score``.
    ``search`` gets a segment and a block and returns places in the block, ids and scores. Higher
    scores come first, then smaller ids. ``count`` and ``most_queries`` size segments and blocks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    segments = max(1, -(-count // ROWS_IN_SEGMENT), min(2 * cores, count // ROWS_AT_LEAST))
    blocks = max(1, -(-most_queries // QUERIES_IN_BLOCK))
    names = [c for c in queries.columns if c not in ("v", "label")]

    def dealt(column: str, parts: int):
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def run(segment: pa.Table, block: pa.Table) -> pa.Table:
        at, ids, scores = search(segment, block) if len(segment) and len(block) else np.zeros((3, 0), np.int64)
        found = {n: block[n].take(pa.array(at)) for n in names}
        return pa.table(found | {"vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores.astype(np.int64))})

    left = rows.withColumn("segment", dealt("vec_id", segments)).withColumn("block", every(blocks))
    right = queries.withColumn("block", dealt(names[0], blocks)).withColumn("segment", every(segments))
    found = left.groupBy("segment", "block").cogroup(right.groupBy("segment", "block")).applyInArrow(
        run, ", ".join(f"{n} long" for n in [*names, "vec_id", "score"]))
    order = Window.partitionBy(*names).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
