"""The hexagon cell layer: extract one resolution, reconcile layers, summarise."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions import polygon as poly
from urbangrid.functions.h3 import h3_parent
from urbangrid.schemas import HEX_FEATURES
from urbangrid.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) of the layer summary over a table named hex_features.
HEX_LAYER_SUMMARY_SQL = """
select properties.resolution as resolution, count(*) as features,
  count(distinct properties.index) as distinct_indexes,
  min(list_min(list_transform(flatten(geometry.coordinates), lambda p: p[1]))) as min_lon,
  max(list_max(list_transform(flatten(geometry.coordinates), lambda p: p[1]))) as max_lon,
  min(list_min(list_transform(flatten(geometry.coordinates), lambda p: p[2]))) as min_lat,
  max(list_max(list_transform(flatten(geometry.coordinates), lambda p: p[2]))) as max_lat
from hex_features group by properties.resolution
"""


def flatten_features(features: DataFrame) -> DataFrame:
    """feature_id, index, centroid_lat, centroid_lon, resolution, geometry (rings of pairs)."""
    return features.select(
        "feature_id",
        F.col("properties.index").alias("index"),
        F.col("properties.centroid_lat").alias("centroid_lat"),
        F.col("properties.centroid_lon").alias("centroid_lon"),
        F.col("properties.resolution").alias("resolution"),
        F.col("geometry.coordinates").alias("geometry"),
    )


def resolution_cells(features: DataFrame, resolution: int = 8) -> DataFrame:
    """One row per distinct index of one resolution; the copy with the smallest feature_id wins.

    Columns: index, centroid_lat, centroid_lon, geometry (rings of [lon, lat] pairs).
    The filter on the nested resolution field reaches the Parquet scan.
    """
    flat = flatten_features(features.where(F.col("properties.resolution") == resolution))
    first = flat.groupBy("index").agg(F.min("feature_id").alias("feature_id"))
    return flat.join(first, ["index", "feature_id"], "left_semi").select(
        "index", "centroid_lat", "centroid_lon", "geometry")


def cell_shapes(cells: DataFrame) -> DataFrame:
    """Cells as (id, bbox, shape) for the grid index; shape = edges of every ring (even-odd)."""
    rings = poly.pairs_rings_to_part(F.col("geometry"))
    return cells.select(
        F.col("index").alias("id"),
        poly.rings_bbox(rings).alias("bbox"),
        F.flatten(F.transform(rings, poly.ring_edges)).alias("shape"),
    )


def extract_hex_layer(spark: SparkSession, data_dir: str, resolution: int = 8) -> DataFrame:
    """Resolution-8 cells of the multi-resolution layer as flat features."""
    return resolution_cells(tables.hex_features(spark, data_dir), resolution)


def features_to_geojson_lines(cells: DataFrame) -> DataFrame:
    """One GeoJSON Feature per row as a single ``value`` text column."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("index", "centroid_lat", "centroid_lon").alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
    )
    return cells.select(F.to_json(feature).alias("value"))


def run_extract_hex_layer(spark: SparkSession, input_path: str, output_path: str,
                          resolution: int = 8) -> int:
    """Job: read the layer, keep one resolution, write line-delimited GeoJSON; returns the count."""
    start = time.time()
    feats = spark.read.schema(HEX_FEATURES).parquet(input_path)
    cells = resolution_cells(feats, resolution)
    obs = Observation("extract")
    lines = features_to_geojson_lines(cells).observe(obs, F.count(F.lit(1)).alias("n"))
    lines.write.mode("overwrite").text(output_path)
    n = obs.get["n"]
    log_reconciliation(reconcile_features(feats))
    log.info("extracted %d features at resolution %d in %.3f s", n, resolution, time.time() - start)
    return n


def reconcile_keys(left: DataFrame, right: DataFrame, key: str = "key") -> DataFrame:
    """Two-way reconciliation of two key sets: unmatched counts on each side and a match flag.

    Keys are deduplicated on each side, then one full outer join on the key.
    Null keys are one key (null-safe).
    """
    a = left.select(F.col(key).alias("k")).distinct().withColumn("in_a", F.lit(True))
    b = right.select(F.col(key).alias("k")).distinct().withColumn("in_b", F.lit(True))
    j = a.join(b, a["k"].eqNullSafe(b["k"]), "full")
    return j.agg(
        F.count_if(F.col("in_a") & F.col("in_b").isNull()).cast("long").alias("left_only"),
        F.count_if(F.col("in_b") & F.col("in_a").isNull()).cast("long").alias("right_only"),
        F.count_if(F.col("in_a") & F.col("in_b")).cast("long").alias("matched"),
    ).withColumn("exact_match", (F.col("left_only") == 0) & (F.col("right_only") == 0))


def reconcile_hex_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_features(tables.hex_features(spark, data_dir))


def reconcile_features(feats: DataFrame) -> DataFrame:
    """Resolution-8 indexes against the parents of the resolution-9 indexes."""
    res8 = feats.where(F.col("properties.resolution") == 8).select(F.col("properties.index").alias("key"))
    parents = feats.where(F.col("properties.resolution") == 9).select(
        h3_parent(F.col("properties.index"), 8).alias("key"))
    rep = reconcile_keys(res8, parents)
    return rep.select(
        F.col("left_only").alias("res8_not_in_parents"),
        F.col("right_only").alias("parents_not_in_res8"),
        "matched", "exact_match",
    )


def log_reconciliation(report: DataFrame) -> dict:
    row = report.collect()[0].asDict()
    log.info("resolution-8 cells without children: %d; parents without a cell: %d",
             row["res8_not_in_parents"], row["parents_not_in_res8"])
    return row


def hex_layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolution: feature rows, distinct indexes and the bounding box of every vertex."""
    feats = tables.hex_features(spark, data_dir)
    verts = F.flatten(F.col("geometry.coordinates"))
    per = feats.select(
        F.col("properties.resolution").alias("resolution"),
        F.col("properties.index").alias("index"),
        F.array_min(F.transform(verts, lambda p: p[0])).alias("lo0"),
        F.array_max(F.transform(verts, lambda p: p[0])).alias("lo1"),
        F.array_min(F.transform(verts, lambda p: p[1])).alias("la0"),
        F.array_max(F.transform(verts, lambda p: p[1])).alias("la1"),
    )
    return per.groupBy("resolution").agg(
        F.count("*").alias("features"),
        F.count_distinct("index").alias("distinct_indexes"),
        F.min("lo0").alias("min_lon"), F.max("lo1").alias("max_lon"),
        F.min("la0").alias("min_lat"), F.max("la1").alias("max_lat"),
    )


def hex_jsonl_roundtrip(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Write every feature as line-delimited GeoJSON into a scratch folder and scan it back."""
    from urbangrid.session import scratch_path
    from urbangrid.sources.geojson import read_features_jsonl, write_features_jsonl

    out = scratch_path(spark, "hex-jsonl")
    write_features_jsonl(tables.hex_features(spark, data_dir), out, files)
    return read_features_jsonl(spark, out)
