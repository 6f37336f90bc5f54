"""Cell assignment of service requests: layer join, H3 fallback, failure gate, quarantine."""

from __future__ import annotations

import argparse
import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbangrid.functions import polygon as poly
from urbangrid.functions.geo import coord_missing, is_located
from urbangrid.functions.h3 import with_h3_cell
from urbangrid.operators import spatial_join as sj
from urbangrid.operators.numbering import with_row_numbers
from urbangrid.operators.relational import natural_left_join
from urbangrid.plans.hexlayer import cell_shapes, resolution_cells
from urbangrid.schemas import REQUEST_COLUMNS, REQUESTS
from urbangrid.session import ensure_local_checkpoint_dir, scratch_path
from urbangrid.sources import tables
from urbangrid.sources.csv_exact import read_exports, write_exports

log = logging.getLogger(__name__)

# Reference SQL (DuckDB): brute-force ray crossing of every located request against every
# edge of every resolution-8 cell (one geometry per index, smallest feature_id).
POINT_IN_CELL_PAIRS_SQL = """
with cells as (
  select properties.index as idx, arg_min(geometry.coordinates, feature_id) as rings
  from hex_features where properties.resolution = 8 group by 1),
rings as (select idx, unnest(rings) as ring from cells),
edges as (
  select idx, ring[i] as p1, ring[(i % len(ring)) + 1] as p2
  from (select idx, ring, unnest(range(1, len(ring) + 1)) as i from rings)),
pts as (
  select row_number() over () as rid, notification_number, latitude, longitude from service_requests
  where latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)),
hits as (
  select rid, idx, count(*) as n from pts join edges
    on (edges.p1[2] > pts.latitude) <> (edges.p2[2] > pts.latitude)
   and pts.longitude < (edges.p2[1] - edges.p1[1]) * (pts.latitude - edges.p1[2]) / (edges.p2[2] - edges.p1[2])
                       + edges.p1[1]
  group by rid, idx)
select pts.notification_number, pts.latitude, pts.longitude, hits.idx as index
from hits join pts using (rid) where hits.n % 2 = 1
"""

QUARANTINE_UNJOINED_REQUESTS_SQL = f"""
with pairs as ({POINT_IN_CELL_PAIRS_SQL.replace("select pts.notification_number, pts.latitude, pts.longitude, hits.idx as index", "select distinct hits.rid")}),
pts as (
  select row_number() over () as rid, notification_number, latitude, longitude from service_requests
  where latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude))
select notification_number, latitude, longitude from pts where rid not in (select rid from pairs)
"""

# Grid cells per median cell width of the point-in-cell index.
CELL_GRID_PER_WIDTH = 2.0

# Largest accepted share of located requests that fall in no layer cell.
FAILURE_THRESHOLD = 0.001


def _edge_count(shape: Column) -> Column:
    return F.size(shape)


def locate_in_cells(points: DataFrame, cells: DataFrame, out: str = "cells_found",
                    lat: str = "latitude", lon: str = "longitude",
                    grid: float | None = None) -> DataFrame:
    """Add ``out``: sorted indexes of the cells whose polygon contains (lon, lat), planar even-odd."""
    shapes = cell_shapes(cells)
    size, nbytes, levels = sj.plan_index(shapes, _edge_count, cell=grid, per_width=CELL_GRID_PER_WIDTH)
    index = sj.level_indexes(shapes, size, levels, sj.clip_edges)
    located = is_located(lat, lon)
    return sj.locate(points, index, F.when(located, F.col(lon)), F.when(located, F.col(lat)),
                     size, lambda shape, px, py: poly.inside_edges(shape, px, py), out,
                     broadcast_bytes=nbytes)


def assign_cells(requests: DataFrame, cells: DataFrame, out: str = "h3_level8_index",
                 res: int = 8, grid: float | None = None) -> DataFrame:
    """Every request row plus its cell: '0' when both coordinates are missing, NULL when one
    is, else the smallest containing layer cell, else the computed H3 cell.

    Row count is preserved; no row's result depends on another row.
    """
    found = "__cells_found"
    df = locate_in_cells(requests, cells, found, grid=grid)
    first = F.array_min(F.col(found))
    lat_m, lon_m = coord_missing("latitude"), coord_missing("longitude")
    df = df.withColumn("__layer_cell", first).drop(found)
    df = df.withColumn("__need", F.col("__layer_cell").isNull() & ~lat_m & ~lon_m)
    df = with_h3_cell(df, "latitude", "longitude", "__computed", res, only_when=F.col("__need"))
    cell = (F.when(lat_m & lon_m, F.lit("0"))
            .when(lat_m | lon_m, F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col("__layer_cell"), F.col("__computed"))))
    cols = [c for c in requests.columns]
    return df.select(*cols, cell.alias(out))


def index_new_export(requests: DataFrame, earlier: DataFrame, cells: DataFrame, out: str = "h3_level8_index") -> DataFrame:
    """Every request row with its cell and ``carried_over``: whether an indexed row had it already.

    A row takes over the cell of an earlier row with the same number and coordinates (nulls
    equal nulls). Only the other rows go through the spatial join.
    """
    keys = ["notification_number", "latitude", "longitude"]
    known = earlier.groupBy(*keys).agg(F.max(out).alias("__cell")).withColumn("__known", F.lit(True))
    df = natural_left_join(requests, known).select(*requests.columns, "__cell", F.col("__known").isNotNull().alias("carried_over"))
    df = df.withColumns({f"__{k}": F.col(k) for k in keys[1:]})
    df = df.withColumns({k: F.when(~F.col("carried_over"), F.col(k)) for k in keys[1:]})
    found = assign_cells(df, cells, "__new").withColumns({k: F.col(f"__{k}") for k in keys[1:]})
    cell = F.when(F.col("carried_over"), F.col("__cell")).otherwise(F.col("__new"))
    return found.select(*requests.columns, cell.alias(out), "carried_over")


def run_index_new_export(requests: DataFrame, earlier: DataFrame, cells: DataFrame, output_path: str) -> dict:
    """Job: write the indexed table of a new export and log how many rows kept their cell."""
    seen = Observation("indexed")
    (index_new_export(requests, earlier, cells)
     .observe(seen, F.count_if("carried_over").alias("carried_over"), F.count_if(~F.col("carried_over")).alias("indexed"))
     .write.parquet(output_path))
    counts = {k: int(v) for k, v in seen.get.items()}
    log.info("%(carried_over)d rows carried over, %(indexed)d newly indexed", counts)
    return counts


def unjoined_flag(df: DataFrame, found: str) -> Column:
    return is_located() & (F.size(F.col(found)) == 0)


def join_failure_report(requests: DataFrame, cells: DataFrame, threshold: float = FAILURE_THRESHOLD,
                        grid: float | None = None) -> DataFrame:
    """One row: located_rows, unjoined_rows, failure_rate, passed (rate <= threshold)."""
    df = locate_in_cells(requests.select("latitude", "longitude"), cells, "__found", grid=grid)
    rep = df.agg(
        F.count_if(is_located()).cast("long").alias("located_rows"),
        F.count_if(unjoined_flag(df, "__found")).cast("long").alias("unjoined_rows"),
    )
    rate = F.when(F.col("located_rows") > 0, F.col("unjoined_rows") / F.col("located_rows"))
    return rep.select(
        "located_rows", "unjoined_rows", rate.alias("failure_rate"),
        F.coalesce(rate <= F.lit(threshold), F.lit(True)).alias("passed"),
    )


def unjoined_requests(requests: DataFrame, cells: DataFrame, grid: float | None = None) -> DataFrame:
    """Located request rows in no layer cell: notification_number, latitude, longitude."""
    df = locate_in_cells(requests.select("notification_number", "latitude", "longitude"), cells,
                         "__found", grid=grid)
    return df.where(unjoined_flag(df, "__found")).select("notification_number", "latitude", "longitude")


def cell_pairs(requests: DataFrame, cells: DataFrame, grid: float | None = None) -> DataFrame:
    """One row per (located request row, containing cell)."""
    pts = requests.where(is_located()).select("notification_number", "latitude", "longitude")
    df = locate_in_cells(pts, cells, "__found", grid=grid)
    return df.select("notification_number", "latitude", "longitude", F.explode("__found").alias("index"))


class JoinGateError(RuntimeError):
    """Raised when too many located requests fall in no layer cell."""


def run_assign_request_cells(spark: SparkSession, input_path: str, cells_path: str, output_path: str,
                             quarantine_path: str, threshold: float = FAILURE_THRESHOLD,
                             resolution: int = 8) -> dict:
    """Job: read requests with the declared schema, assign cells, quarantine unjoined rows,
    enforce the failure gate, then write the indexed table.

    The quarantine is written before the gate is checked so a failed run leaves the rows
    to inspect. Counts come from observed metrics of the writes, not extra passes.
    """
    start = time.time()
    reqs = spark.read.schema(REQUESTS).parquet(input_path).select(*REQUEST_COLUMNS)
    feats = spark.read.parquet(cells_path)
    cells = resolution_cells(feats, resolution)
    found = locate_in_cells(reqs, cells, "__found")
    obs = Observation("gate")
    measured = found.observe(
        obs,
        F.count_if(is_located()).alias("located"),
        F.count_if(unjoined_flag(found, "__found")).alias("unjoined"),
    )
    (measured.where(unjoined_flag(measured, "__found"))
     .select("notification_number", "latitude", "longitude")
     .write.mode("overwrite").parquet(quarantine_path))
    m = obs.get
    located, unjoined = int(m["located"]), int(m["unjoined"])
    log.info("unjoined %d of %d located requests in %.3f s", unjoined, located, time.time() - start)
    if located and unjoined / located > threshold:
        raise JoinGateError(f"{unjoined} of {located} located requests fall in no cell "
                            f"(threshold {threshold:.4%}); rows written to {quarantine_path}")
    assign_cells(reqs, cells, res=resolution).write.mode("overwrite").parquet(output_path)
    log.info("indexed table written in %.3f s", time.time() - start)
    return {"located": located, "unjoined": unjoined}


# Query functions over a data folder.

def _inputs(spark: SparkSession, data_dir: str):
    return tables.requests(spark, data_dir), resolution_cells(tables.hex_features(spark, data_dir), 8)


def assign_request_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cells = _inputs(spark, data_dir)
    return assign_cells(reqs, cells)


def cell_join_failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cells = _inputs(spark, data_dir)
    return join_failure_report(reqs, cells)


def quarantine_unjoined_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cells = _inputs(spark, data_dir)
    return unjoined_requests(reqs, cells)


def point_in_cell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cells = _inputs(spark, data_dir)
    return cell_pairs(reqs, cells)


def multi_resolution_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containing layer cell at resolutions 8, 9 and 10, each found independently."""
    feats = tables.hex_features(spark, data_dir)
    df = tables.requests(spark, data_dir).where(is_located()).select(
        "notification_number", "latitude", "longitude")
    for res in (8, 9, 10):
        df = locate_in_cells(df, resolution_cells(feats, res), f"__f{res}")
        df = df.withColumn(f"cell_res{res}", F.array_min(f"__f{res}")).drop(f"__f{res}")
    return df


def compute_h3_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.requests(spark, data_dir).where(is_located()).select(
        "notification_number", "latitude", "longitude")
    return with_h3_cell(df, "latitude", "longitude", "h3_res8", 8)


def fallback_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computed cell of the rows no layer cell contained: row count and layer membership."""
    reqs, cells = _inputs(spark, data_dir)
    df = locate_in_cells(reqs.select("latitude", "longitude"), cells, "__found")
    df = df.where(unjoined_flag(df, "__found"))
    df = with_h3_cell(df, "latitude", "longitude", "h3_level8_index", 8)
    counts = df.groupBy("h3_level8_index").agg(F.count("*").alias("requests"))
    layer = cells.select(F.col("index").alias("__idx")).distinct().withColumn("in_layer", F.lit(True))
    out = counts.join(layer, counts["h3_level8_index"] == layer["__idx"], "left")
    return out.select("h3_level8_index", "requests", F.coalesce("in_layer", F.lit(False)).alias("in_layer"))


EXPORTS = 10


def run_export_indexed(indexed: DataFrame, output_path: str, exports: int = EXPORTS) -> None:
    """Job: write equally large gzipped CSV exports of the indexed requests, with a row counter over all of them."""
    numbered = with_row_numbers(indexed, ["creation_timestamp", "notification_number"])
    write_exports(numbered.withColumn("part", (F.col("row_number") % exports).cast("int")), output_path, "row_number", "part")


def export_indexed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed requests as ten exports that can be loaded one by one, read back from their files."""
    ensure_local_checkpoint_dir(spark)
    indexed, out = assign_request_cells(spark, data_dir), scratch_path(spark, "indexed-exports")
    run_export_indexed(indexed, out)
    return read_exports(spark, out, T.StructType([T.StructField("row_number", T.LongType()), *indexed.schema.fields]), "part")


def cell_requests_with_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per cell, with those without a cell shared out as the located ones of their suburb lie.

    What can't be shared out is counted in a row without a cell.
    """
    cell, suburb = F.col("h3_level8_index"), F.col("official_suburb")
    counts = assign_request_cells(spark, data_dir).groupBy(
        suburb, F.when(cell != "0", cell).alias("h3_level8_index")).agg(F.count("*").alias("n")).checkpoint()
    in_suburb = counts.where(suburb.isNotNull()).groupBy("official_suburb").agg(
        F.sum(F.when(cell.isNotNull(), F.col("n"))).alias("placed"), F.sum(F.when(cell.isNull(), F.col("n"))).alias("open"))
    shared = counts.join(in_suburb, "official_suburb", "left").withColumn(
        "share", F.when(cell.isNotNull(), F.coalesce(F.col("n") * F.col("open") / F.col("placed"), F.lit(0.0)))
        .when(F.col("placed").isNull(), F.col("n").cast("double")))
    found = shared.where(F.col("share").isNotNull()).groupBy("h3_level8_index").agg(
        F.sum(F.when(cell.isNotNull(), F.col("n")).otherwise(0)).alias("located"), F.sum("share").alias("unlocated"))
    return found.select("h3_level8_index", "located", "unlocated", (F.col("located") + F.col("unlocated")).alias("requests"))


def main(argv: list[str] | None = None) -> None:
    from urbangrid.session import build_session

    ap = argparse.ArgumentParser(description="Assign resolution-8 cells to service requests.")
    ap.add_argument("--input", required=True)
    ap.add_argument("--cells", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--quarantine", required=True)
    ap.add_argument("--threshold", type=float, default=FAILURE_THRESHOLD)
    ap.add_argument("--resolution", type=int, default=8)
    a = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    run_assign_request_cells(spark, a.input, a.cells, a.output, a.quarantine, a.threshold, a.resolution)


if __name__ == "__main__":
    main()
