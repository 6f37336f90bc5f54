"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.session import ensure_local_checkpoint_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node next to each node: the larger ones, or the others and the node itself."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = both.join(least, "a")
    if larger:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edge columns ``a`` and ``b``.

    Runs until a round changes nothing, usually a handful of rounds; each is checkpointed.
    Self-links and nulls are ignored, and a node without any other link is left out.
    """
    ensure_local_checkpoint_dir(edges.sparkSession)
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = edges.where("a != b").select("a", "b").distinct().checkpoint()
    before = edges.agg(*mark).first()
    while before[0]:
        edges = _stars(_stars(edges, True), False).checkpoint()
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
