"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema (columns cast to it)."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table_ordered(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its stored row order as two columns: source file and row index.

    Parquet's hidden ``_metadata`` column gives the file and the row's position in it,
    so the stored order is a total order that does not depend on partitioning.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLES[name]
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "service_requests")


def hex_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hex_features")


def suburbs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "suburbs")


def wind_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wind_sheets")


def road_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "road_nodes")


def road_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "road_edges")
