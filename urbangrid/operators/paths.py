"""Bounded shortest travel times over a directed edge table, as iterated DataFrame joins.

Multi-source Bellman-Ford with pruning: rows (source, node, cost) are expanded along
outgoing edges only for rows that improved in the previous round, candidates above the
limit are dropped, and the best cost per (source, node) is kept. A round follows several
edges in a row before it compares with what is known. Costs are integers and
every edge costs at least one unit, so the number of rounds is at most limit + 1. Each
round's state is cut from its lineage with a reliable checkpoint in the session's shared
checkpoint folder, so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.session import require_checkpoint_dir

# Edges followed in a row in one round.
HOPS_PER_ROUND = 4


def bounded_travel_times(sources: DataFrame, edges: DataFrame, limit: int,
                         nodes: DataFrame | None = None) -> DataFrame:
    """Least cost from each source to every node within ``limit``.

    sources: (source, node) start rows, cost 0. edges: (src, dst, cost) with cost >= 1.
    nodes: optional (node) table; edges whose ends are missing from it are ignored.
    Returns (source, node, cost) for cost <= limit; unreachable nodes are absent.
    """
    spark = sources.sparkSession
    require_checkpoint_dir(spark)
    e = edges.select(F.col("src"), F.col("dst"), F.col("cost").cast("long").alias("w")).where(
        F.col("w") <= limit)
    if nodes is not None:
        ids = nodes.select(F.col("node").alias("__n"))
        e = (e.join(ids.withColumnRenamed("__n", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("__n", "dst"), "dst", "left_semi"))
    # Parallel segments: only the cheapest matters.
    e = e.groupBy("src", "dst").agg(F.min("w").alias("w")).checkpoint(eager=True)
    e = broadcast_counted(e, 40)
    start = sources.select("source", "node", F.lit(0).cast("long").alias("cost")).distinct()
    if nodes is not None:
        start = start.join(nodes.select("node"), "node", "left_semi").select("source", "node", "cost")
    start = start.checkpoint(eager=True)
    # The state is the union of checkpointed pieces (each round's improvements); the best
    # cost per (source, node) is their minimum, so no round rewrites the whole state.
    pieces = [start]
    frontier = start

    def follow(from_nodes: DataFrame) -> DataFrame:
        return (from_nodes.join(e, F.col("node") == F.col("src"))
                .select("source", F.col("dst").alias("node"), (F.col("cost") + F.col("w")).alias("cost"))
                .where(F.col("cost") <= limit)
                .groupBy("source", "node").agg(F.min("cost").alias("cost")))

    while True:  # ends when nothing improves
        steps = [follow(frontier)]
        while len(steps) < HOPS_PER_ROUND:
            steps.append(follow(steps[-1]))
        cand = _union(steps).groupBy("source", "node").agg(F.min("cost").alias("cost"))
        known = _union(pieces).groupBy("source", "node").agg(F.min("cost").alias("old"))
        improved = (cand.join(known, ["source", "node"], "left")
                    .where(F.col("old").isNull() | (F.col("cost") < F.col("old")))
                    .select("source", "node", "cost")).checkpoint(eager=True)
        if improved.isEmpty():
            break
        pieces.append(improved)
        frontier = improved
    return _union(pieces).groupBy("source", "node").agg(F.min("cost").alias("cost"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
