"""Road graph quality profile, run before catchment searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.sources import tables

# Reference SQL (DuckDB) of the same profile over tables named road_nodes and road_edges.
ROAD_GRAPH_PROFILE_SQL = """
with pairs as (select src_node, dst_node, count(*) as n from road_edges group by all)
select
  (select count(*) from road_nodes) as nodes,
  (select count(*) from road_edges) as edges,
  (select count(*) from road_edges e
    where e.src_node not in (select node_id from road_nodes)
       or e.dst_node not in (select node_id from road_nodes)) as dangling_edges,
  (select count(*) from road_edges where src_node = dst_node) as self_loops,
  (select count(*) from pairs where n >= 2) as parallel_pairs,
  (select count(*) from pairs p
    where not exists (select 1 from pairs q where q.src_node = p.dst_node and q.dst_node = p.src_node))
    as one_way_pairs,
  (select count(*) from road_nodes n
    where n.node_id not in (select src_node from road_edges)
      and n.node_id not in (select dst_node from road_edges)) as isolated_nodes
"""


def graph_profile(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: nodes, edges, dangling_edges, self_loops, parallel_pairs, one_way_pairs, isolated_nodes."""
    ids = nodes.select(F.col("node_id").alias("__id")).distinct()
    e = edges.select("src_node", "dst_node")
    src_ok = e.join(ids, e["src_node"] == ids["__id"], "left_semi")
    both_ok = src_ok.join(ids, src_ok["dst_node"] == ids["__id"], "left_semi")
    pairs = e.groupBy("src_node", "dst_node").agg(F.count("*").alias("n"))
    rev = pairs.select(F.col("dst_node").alias("src_node"), F.col("src_node").alias("dst_node"))
    one_way = pairs.join(rev, ["src_node", "dst_node"], "left_anti")
    ends = e.select(F.col("src_node").alias("__id")).union(e.select(F.col("dst_node").alias("__id"))).distinct()
    isolated = nodes.join(ends, nodes["node_id"] == ends["__id"], "left_anti")
    counts = [
        nodes.agg(F.count("*").alias("nodes")),
        edges.agg(F.count("*").alias("edges"), F.count_if(F.col("src_node") == F.col("dst_node")).cast(
            "long").alias("self_loops")),
        both_ok.agg(F.count("*").alias("__ok")),
        pairs.agg(F.count_if(F.col("n") >= 2).cast("long").alias("parallel_pairs")),
        one_way.agg(F.count("*").alias("one_way_pairs")),
        isolated.agg(F.count("*").alias("isolated_nodes")),
    ]
    row = counts[0]
    for c in counts[1:]:
        row = row.join(c)
    return row.select("nodes", "edges", (F.col("edges") - F.col("__ok")).alias("dangling_edges"), "self_loops",
                      "parallel_pairs", "one_way_pairs", "isolated_nodes")


def road_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_profile(tables.road_nodes(spark, data_dir), tables.road_edges(spark, data_dir))
