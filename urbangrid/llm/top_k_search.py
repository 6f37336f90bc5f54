"""Exact search for the rows with the highest inner product, from sorted lists.

Method: aggregation without random access. Each segment of the table keeps one sorted list per
dimension. A query reads all of them in step, from the end where its weight gives most. What
has been read of a row bounds its score from both sides: what is still unread gives at best as
much as the last entry read from that list, at worst as much as the list's far end. Reading
stops as soon as few rows can still be among the best; only their scores are then resolved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm.vectors import integer_vectors, matrices, search_segments

#: Queries whose bounds on all rows of a segment are held at a time.
QUERIES_AT_ONCE = 256


def best_rows(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, k: int):
    """Yield the place of a query, and ids and scores of its k best rows, equal scores by smaller id.

    Each turn reads half of what is left of every list. A query is done when at most one row in
    sixteen (or k rows) can still belong to its best, at the latest when the lists end.
    """
    n = len(rows)
    order = np.argsort(rows, axis=0)
    lists = np.take_along_axis(rows, order, 0)
    # Weights above 0 read a list from its highest value down, those below 0 from its lowest up.
    order, lists = np.hstack([order[::-1], order]), np.hstack([lists[::-1], lists])
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    known = np.tile(lists[-1], (n, 1))
    read = np.zeros(known.shape, bool)
    waiting, begin = np.arange(len(queries)), 0
    while len(waiting):
        end = begin + max(1, -(-(n - begin) // 2)) if n - begin > n // 16 else n
        np.put_along_axis(known, order[begin:end], lists[begin:end], 0)
        np.put_along_axis(read, order[begin:end], True, 0)
        hoped = np.where(read, known, lists[end - 1])
        left = []
        for some in np.split(waiting, range(QUERIES_AT_ONCE, len(waiting), QUERIES_AT_ONCE)):
            least, most = weights[some] @ known.T, weights[some] @ hoped.T
            bar = np.partition(least, n - k, axis=1)[:, n - k] if k < n else np.full(len(some), least.min())
            able = most >= bar[:, None]
            done = (able.sum(1) <= max(k, n // 16)) | (end == n)
            left.append(some[~done])
            for q, able_rows in zip(some[done], able[done]):
                at = np.flatnonzero(able_rows)
                scores = rows[at] @ queries[q]
                first = np.lexsort((ids[at], -scores))[:k]
                yield q, ids[at[first]], scores[first]
        waiting, begin = np.concatenate(left), end


def _search(k: int):
    def search(segment: pa.Table, block: pa.Table):
        rows, queries = matrices(segment["v"], block["v"])
        own = block["query_id"].to_numpy()
        at, ids, scores = [], [], []
        for q, near, score in best_rows(segment["vec_id"].to_numpy(), rows, queries, k + 1):  # one may be the query
            others = np.flatnonzero(near != own[q])[:k]
            at.append(np.full(len(others), q))
            ids.append(near[others])
            scores.append(score[others])
        return np.concatenate(at), np.concatenate(ids), np.concatenate(scores)

    return search


def top_k(table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best rows, or all if fewer.

    Both tables have an id and a vector; a row with the query's own id is no candidate. Scores are
    inner products of the vectors floor(scale * x). Rows with a null id or vector, or with a null
    or non-finite component, take no part; of rows that share an id, the smallest vector counts.
    A shorter vector ends in zeros. Empty tables give no rows, and other columns are left out.
    """
    rows = integer_vectors(table, id_col, vector_col, scale=scale)
    asked = integer_vectors(queries, id_col, vector_col, scale=scale).withColumnRenamed("vec_id", "query_id")
    found = search_segments(rows, asked, table.count(), queries.count(), k, _search(k))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other rows for every fiftieth embedding."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(table, table.where(F.col("vec_id") % 50 == 0), 5)
