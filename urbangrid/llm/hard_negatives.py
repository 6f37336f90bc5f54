"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Method: a multiway hyperplane tree. Each node holds a few split rows, far from each other; every
row goes to the nearest of them. A split row keeps the range of its distances to the rows of each
sibling subtree. A query wants scores within a window, that is, rows in a ring around it, and a
subtree is left out when the range of any split row misses the distances that the ring allows.
Leaves are compared row by row, so the result is exact.

Inner products become distances by one more component that gives all rows the same length and is
0 in the queries: the squared distance is then a constant less twice the inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.vectors import integer_vectors, matrices, search_segments

#: Split rows of a node, and rows compared at a time in a leaf.
FAN, LEAF_ROWS = 8, 512


@dataclass
class Node:
    """Split rows, the subtree nearest to each, and the least and largest distance from split row i to subtree j."""

    splits: np.ndarray
    parts: list
    least: np.ndarray
    most: np.ndarray


class HyperplaneTree:
    """The rows of one segment: ``build`` splits them, ``search`` finds each query's best rows within its window."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.ids, self.rows, self.labels = ids, rows, labels
        squares = np.einsum("ij,ij->i", rows, rows, dtype=np.float64)
        self.length = squares.max(initial=0)
        self.lifted = np.hstack([rows, np.sqrt(self.length - squares)[:, None]]).astype(np.float64)
        self.compared = 0
        self.root = self.build(np.arange(len(rows)))

    def _distances(self, points: np.ndarray, squares, splits: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, squares + self.length - 2 * points @ self.lifted[splits].T))

    def build(self, at: np.ndarray) -> Node | np.ndarray:
        """The tree over these rows; an array of rows is a leaf. Rows that hardly split, such as copies, stay together."""
        if len(at) <= LEAF_ROWS:
            return at
        drawn = at[np.linspace(0, len(at) - 1, 3 * FAN).astype(int)]
        apart = self._distances(self.lifted[drawn], self.length, drawn)
        chosen = [0]
        while len(chosen) < FAN:
            chosen.append(int(apart[chosen].min(0).argmax()))
        splits = drawn[np.unique(chosen)]
        distances = self._distances(self.lifted[at], self.length, splits)
        nearest = distances.argmin(1)
        sizes = np.bincount(nearest, minlength=len(splits))
        if sizes.max() > 0.9 * len(at):
            return at
        groups = [np.flatnonzero(nearest == j) for j in np.flatnonzero(sizes)]
        return Node(splits, [self.build(at[g]) for g in groups],
                    np.stack([distances[g].min(0) for g in groups], 1), np.stack([distances[g].max(0) for g in groups], 1))

    def search(self, queries: np.ndarray, labels: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries, ids and scores of the k best rows with scores from low to high and the same, or another, label."""
        bar = low.astype(np.float64)  # rises to the k-th best score once there are k
        high = high.astype(np.float64)
        found = np.zeros((3, 0), np.int64)
        squares = np.einsum("ij,ij->i", queries, queries, dtype=np.float64)
        slack = 1e-9 * (squares + self.length) + 1e-6
        lifted = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float64)
        todo = [(self.root, np.arange(len(queries)), None)]
        while todo:
            node, asked, distances = todo.pop()
            if distances is not None:  # the ranges of this subtree, seen from the split rows of its parent
                least, most, to_splits = distances
                constant = squares[asked] + self.length + slack[asked]
                outer = np.sqrt(np.maximum(0, constant - 2 * bar[asked]))[:, None]
                inner = np.sqrt(np.maximum(0, constant - 2 * slack[asked] - 2 * high[asked]))[:, None]
                meets = (least <= to_splits + outer) & (most >= np.maximum(to_splits - outer, inner - to_splits))
                asked = asked[meets.all(1)]
            if not len(asked):
                continue
            if isinstance(node, Node):
                to_splits = self._distances(lifted[asked], squares[asked][:, None], node.splits)
                todo += [(part, asked, (node.least[:, j], node.most[:, j], to_splits)) for j, part in enumerate(node.parts)]
                continue
            for at in np.split(node, range(LEAF_ROWS, len(node), LEAF_ROWS)):
                self.compared += len(at) * len(asked)
                scores = queries[asked] @ self.rows[at].T
                fits = (scores >= bar[asked][:, None]) & (scores <= high[asked][:, None])
                fits &= (labels[asked][:, None] == self.labels[at]) == same_label
                fits &= own[asked][:, None] != self.ids[at]
                q, r = np.nonzero(fits)
                if len(q):
                    found = np.hstack([found, np.stack([asked[q], self.ids[at[r]], scores[q, r].astype(np.int64)])])
                    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
                    rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
                    found = found[:, rank < k]
                    full = found[:, rank[rank < k] == k - 1]
                    bar[full[0]] = full[2]
        return found[0], found[1], found[2]


def _search(k: int, same_label: bool, windows: tuple[int, int] | None):
    def search(segment: pa.Table, block: pa.Table):
        rows, queries = matrices(segment["v"], block["v"])
        if windows:
            positive = block["positive_score"].to_numpy()
            low, high = -(-windows[0] * positive // 100), windows[1] * positive // 100
        else:
            low, high = np.full((2, len(queries)), [[-np.inf], [np.inf]])
        tree = HyperplaneTree(segment["vec_id"].to_numpy(), rows, segment["label"].to_numpy())
        return tree.search(queries, block["label"].to_numpy(), block["anchor_id"].to_numpy(), low, high, same_label, k)

    return search


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on the column ``vec_id`` that picks the anchors. An anchor's
    positives are its best-scoring other rows of the same label; the negatives of each are the best
    rows of other labels that score between the two percentages of the positive's score (none if
    that is negative). Scores are inner products of floor(scale * x); ties go to smaller ids.
    Fewer rows are returned where there are fewer. Rows with a null id, label or vector, or a null
    or non-finite component, take no part; of rows that share an id, the smallest label and vector
    counts. Empty tables give no rows, and other columns are left out.
    """
    rows = integer_vectors(table, id_col, vector_col, label_col, scale)
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    count = table.count()
    asked = table.select(F.col(id_col).cast("long").alias("vec_id")).where(is_anchor).count()
    near = search_segments(rows, anchors, count, asked, positives, _search(positives, True, None))
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = search_segments(rows, pairs.where("positive_score >= 0").join(anchors, "anchor_id"), count, asked * positives,
                            negatives, _search(negatives, False, (least_percent, most_percent)))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
