"""GeoJSON hexagon features: FeatureCollection documents and line-delimited files.

A FeatureCollection is one JSON document, but many tasks can read it: the text that opens a
feature never stands inside a JSON string, where its quotes would be escaped, so it serves as the
separator of Spark's text reader. Both formats are read with a declared schema; doubles are
written with the shortest text that reads back to the same value, so a round trip is exact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbangrid.schemas import GEOJSON_COLLECTION, GEOJSON_FEATURE

FLAT_COLUMNS = ["feature_id", "index", "centroid_lat", "centroid_lon", "resolution", "geometry"]


def _flat(features: DataFrame) -> DataFrame:
    return features.select(
        F.col("id").alias("feature_id"), F.col("properties.index").alias("index"),
        F.col("properties.centroid_lat").alias("centroid_lat"), F.col("properties.centroid_lon").alias("centroid_lon"),
        F.col("properties.resolution").alias("resolution"), F.col("geometry.coordinates").alias("geometry"))


# How features open, and pieces of a document (up to a closing brace) in which the first one is looked for.
FEATURE_OPENS = r'\{\s*"type"\s*:\s*"Feature"'
FIRST_PIECES = 100


def _feature_opening(spark: SparkSession, path: str) -> str | None:
    """The text with which the first feature opens, white space included; None if it has another form."""
    pieces = spark.read.text(path, lineSep="}").limit(FIRST_PIECES).collect()
    found = re.search(FEATURE_OPENS, "}".join(r.value for r in pieces))
    return found and found[0]


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of FeatureCollection documents: flat attributes plus polygon rings.

    Documents whose features begin with their type, as most programs write them, are split over
    many tasks; all documents of a folder must then be spaced alike, or the read fails. Others
    are read whole, one task each.
    """
    opening = _feature_opening(spark, path)
    if opening is None:
        doc = spark.read.schema(GEOJSON_COLLECTION).option("multiLine", True).json(path)
        return _flat(doc.select(F.inline("features")))
    rest = F.col("value")
    pieces = spark.read.text(path, lineSep=opening).where(~F.ltrim(rest).startswith("{") & ~rest.startswith("\ufeff") | rest.rlike(FEATURE_OPENS))
    text = F.when(rest.rlike(FEATURE_OPENS), F.raise_error(F.lit(f"a feature does not begin with {opening} like the first one")).cast("string")
                  ).otherwise(F.concat(F.lit(opening), rest))
    return _flat(pieces.select(F.from_json(text, GEOJSON_FEATURE, {"mode": "FAILFAST"}).alias("f")).select("f.*"))


def read_features_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited GeoJSON (a file or a folder of files) to flat attributes plus rings."""
    return _flat(spark.read.schema(GEOJSON_FEATURE).json(path))


def feature_struct(features: DataFrame):
    """GeoJSON Feature struct (type, id, properties, geometry) of hex_features rows."""
    return F.struct(F.lit("Feature").alias("type"), F.col("feature_id").alias("id"), F.col("properties"),
                    F.struct(F.col("geometry.type").alias("type"),
                             F.col("geometry.coordinates").alias("coordinates")).alias("geometry"))


def write_features_jsonl(features: DataFrame, path: str, files: int | None = None) -> None:
    """Write hex_features rows as one GeoJSON Feature per line into a folder of text files."""
    lines = features.select(F.to_json(feature_struct(features)).alias("value"))
    if files:
        lines = lines.repartition(files)
    lines.write.mode("overwrite").text(path)


def read_mixed_features(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Features whose geometry may be Polygon or MultiPolygon, as one region column.

    Coordinates are declared as text, so the scan keeps each geometry's raw JSON; it is
    then parsed by geometry type into parts of rings of [x, y] pairs (a Polygon is one part).
    Other geometry types give a NULL region. Columns: id, properties (as JSON text), region.
    """
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("properties", T.StringType()),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                T.StructField("coordinates", T.StringType())])),
    ])
    if multi_line:
        doc = spark.read.schema(T.StructType([T.StructField("features", T.ArrayType(schema))])).option(
            "multiLine", True).json(path)
        feats = doc.select(F.inline("features"))
    else:
        feats = spark.read.schema(schema).json(path)
    rings = "array<array<array<double>>>"
    gtype, coords = F.col("geometry.type"), F.col("geometry.coordinates")
    region = (F.when(gtype == "Polygon", F.array(F.from_json(coords, rings)))
              .when(gtype == "MultiPolygon", F.from_json(coords, f"array<{rings}>")))
    return feats.select("id", "properties", region.alias("region"))
