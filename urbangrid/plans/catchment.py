"""Travel-time catchments over the road graph around suburb centroids.

The origin of a named area is the area-weighted centroid of its cleaned boundary
records, snapped to the nearest road node; least travel times come from the bounded
multi-source search in :mod:`urbangrid.operators.paths`; a request is in the catchment
when its own nearest road node is reached within the limit.
"""

from __future__ import annotations

import argparse
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.functions import geo
from urbangrid.functions import polygon as poly
from urbangrid.operators import spatial_join as sj
from urbangrid.operators.nearest import nearest
from urbangrid.operators.paths import bounded_travel_times
from urbangrid.operators.sizing import measure
from urbangrid.operators.polygons import clean_region
from urbangrid.plans.suburbs import region_moments
from urbangrid.schemas import REQUEST_COLUMNS
from urbangrid.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB): nearest road node of every located request by brute force.
NEAREST_ROAD_NODE_SQL = """
with pts as (
  select row_number() over () as rid, notification_number,
    radians(longitude) * 6378137 as x, ln(tan(pi() / 4 + radians(latitude) / 2)) * 6378137 as y
  from service_requests
  where latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)),
nodes as (
  select node_id, radians(lon) * 6378137 as x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137 as y from road_nodes),
d as (select rid, notification_number, node_id, (pts.x - nodes.x) ^ 2 + (pts.y - nodes.y) ^ 2 as d2
      from pts cross join nodes)
select notification_number, arg_min(node_id, (d2, node_id)) as node_id, sqrt(min(d2)) as distance_m
from d group by rid, notification_number
"""

# Area whose catchment the enrichment jobs use, and the travel-time limit in seconds.
DEFAULT_SUBURB = "RIVERLEA SOUTH"
DEFAULT_LIMIT_SECONDS = 60
# Band breaks in minutes for the banded catchment.
DEFAULT_BREAKS_MINUTES = (1, 2, 5)


def node_points(nodes: DataFrame) -> DataFrame:
    """Road nodes as (id, x, y) in spherical Web Mercator metres."""
    return nodes.select(F.col("node_id").alias("id"), geo.mercator_x("lon").alias("x"),
                        geo.mercator_y("lat").alias("y"))


def region_origins(subs: DataFrame, name: str | None = None) -> DataFrame:
    """One row per suburb name: source (the name), ox, oy (Mercator centroid; null at zero area)."""
    if name is not None:
        subs = subs.where(F.col("suburb_name") == name)
    cleaned = clean_region(subs.select("suburb_name", "geometry"), "geometry")
    m = cleaned.select("suburb_name", region_moments(F.col("geometry")).alias("m"))
    g = m.groupBy("suburb_name").agg(F.sum("m.area").alias("a"), F.sum("m.mx").alias("mx"),
                                     F.sum("m.my").alias("my"))
    ok = F.col("a") != 0
    return g.select(F.col("suburb_name").alias("source"), F.when(ok, F.col("mx") / F.col("a")).alias("ox"),
                    F.when(ok, F.col("my") / F.col("a")).alias("oy"))


def origin_nodes(subs: DataFrame, nodes: DataFrame, name: str | None = None) -> DataFrame:
    """source, origin_node: the road node nearest each area's centroid (ties to smallest id)."""
    o = region_origins(subs, name)
    o = nearest(o, node_points(nodes), F.col("ox"), F.col("oy"), "origin_node", "__d")
    return o.select("source", "origin_node")


def travel_times(subs: DataFrame, nodes: DataFrame, edges: DataFrame, limit: int,
                 name: str | None = None) -> DataFrame:
    """source, node, cost: least travel seconds from each area's origin node, cost <= limit."""
    starts = origin_nodes(subs, nodes, name).where(F.col("origin_node").isNotNull()).select(
        "source", F.col("origin_node").alias("node"))
    e = edges.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"),
                     F.col("travel_seconds").alias("cost"))
    return bounded_travel_times(starts, e, limit, nodes.select(F.col("node_id").alias("node")))


def with_nearest_node(reqs: DataFrame, nodes: DataFrame, out: str = "node_id",
                      dist: str = "distance_m") -> DataFrame:
    """Add the nearest road node of every located request (nulls when unlocated)."""
    located = geo.is_located()
    x = F.when(located, geo.mercator_x("longitude"))
    y = F.when(located, geo.mercator_y("latitude"))
    return nearest(reqs, node_points(nodes), x, y, out, dist)


def catchment_requests(reqs: DataFrame, subs: DataFrame, nodes: DataFrame, edges: DataFrame,
                       name: str = DEFAULT_SUBURB, limit: int = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    """Request rows (columns unchanged, repeats kept) whose nearest node is reached within limit."""
    reached = travel_times(subs, nodes, edges, limit, name).select(F.col("node").alias("__node"))
    reached = broadcast_counted(reached.checkpoint())
    cols = reqs.columns
    df = with_nearest_node(reqs.where(geo.is_located()), nodes, "__node", "__dist")
    return df.join(reached, "__node", "left_semi").select(*cols)


# Query functions.

def _graph(spark, data_dir):
    return (tables.suburbs(spark, data_dir), tables.road_nodes(spark, data_dir),
            tables.road_edges(spark, data_dir))


def catchment_nodes(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                    limit: int = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    subs, nodes, edges = _graph(spark, data_dir)
    tt = travel_times(subs, nodes, edges, limit, name)
    return tt.join(nodes, tt["node"] == nodes["node_id"]).select(
        "node_id", "lon", "lat", F.col("cost").alias("travel_seconds"))


def catchment_bands(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                    breaks=DEFAULT_BREAKS_MINUTES) -> DataFrame:
    subs, nodes, edges = _graph(spark, data_dir)
    tt = travel_times(subs, nodes, edges, int(breaks[-1] * 60), name)
    t = F.col("cost")
    lo, hi = None, None
    prev = 0
    for b in breaks:
        cond = t <= b * 60
        lo = F.when(cond, F.lit(prev)) if lo is None else lo.when(cond, F.lit(prev))
        hi = F.when(cond, F.lit(b)) if hi is None else hi.when(cond, F.lit(b))
        prev = b
    return tt.select(F.col("node").alias("node_id"), t.alias("travel_seconds"),
                     lo.cast("int").alias("isomin"), hi.cast("int").alias("isomax"))


def catchment_subsample(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                        limit: int = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    subs, nodes, edges = _graph(spark, data_dir)
    return catchment_requests(tables.requests(spark, data_dir), subs, nodes, edges, name, limit)


def nearest_road_node(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir).where(geo.is_located()).select(
        "notification_number", "latitude", "longitude")
    df = with_nearest_node(reqs, tables.road_nodes(spark, data_dir))
    return df.select("notification_number", "node_id", "distance_m")


def requests_in_touched_suburbs(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                                limit: int = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    """Every request recorded in a suburb that has at least one request in the catchment."""
    reqs = tables.requests(spark, data_dir)
    sub = catchment_subsample(spark, data_dir, name, limit)
    touched = sub.where(F.col("official_suburb").isNotNull()).select(
        F.col("official_suburb").alias("__s")).distinct()
    touched = broadcast_counted(touched.checkpoint())
    return reqs.join(touched, reqs["official_suburb"] == touched["__s"], "left_semi").select(*REQUEST_COLUMNS)


def all_suburb_catchment_counts(spark: SparkSession, data_dir: str,
                                limit: int = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    """Per suburb name: origin node, nodes reached within the limit, located requests reached.

    Requests are reduced to counts per nearest node before meeting the (source, node)
    reach table, so the large side is aggregated map-side and never multiplied.
    """
    subs, nodes, edges = _graph(spark, data_dir)
    origins = origin_nodes(subs, nodes)
    tt = travel_times(subs, nodes, edges, limit)
    reached = tt.groupBy("source").agg(F.count("*").alias("reached_nodes"))
    reqs = tables.requests(spark, data_dir).where(geo.is_located()).select("latitude", "longitude")
    per_node = with_nearest_node(reqs, nodes, "node", "__d").groupBy("node").agg(F.count("*").alias("n"))
    hits = tt.join(per_node, "node").groupBy("source").agg(F.sum("n").alias("requests"))
    out = origins.join(reached, "source", "left").join(hits, "source", "left")
    return out.select(F.col("source").alias("suburb_name"), "origin_node",
                      F.coalesce("reached_nodes", F.lit(0)).cast("long").alias("reached_nodes"),
                      F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))


def catchment_isochrone_region(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                               limit: int = DEFAULT_LIMIT_SECONDS, square: float = 100.0) -> DataFrame:
    """The catchment as one multi-part polygon: id, isomin, isomax, geometry (lon/lat squares).

    Squares of ``square`` Mercator metres over the reached nodes' extent are labelled by the
    road node nearest their centre; those whose node is reached within the limit form the
    region, one part each.
    """
    subs, nodes, edges = _graph(spark, data_dir)
    tt = travel_times(subs, nodes, edges, limit, name)
    pts = node_points(nodes)
    reached = tt.join(pts, tt["node"] == pts["id"]).select("id", "x", "y")
    x0v, x1v, y0v, y1v = measure(reached, F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    if x0v is None:
        empty = F.array().cast("array<array<array<struct<x:double,y:double>>>>")
        return spark.range(1).select(F.lit(1).alias("id"), F.lit(0).alias("isomin"),
                                     F.lit(limit // 60).alias("isomax"), empty.alias("geometry"))
    i0, i1, j0, j1 = (int(v // square) for v in (x0v, x1v, y0v, y1v))
    across = i1 - i0 + 1
    grid = spark.range(across * (j1 - j0 + 1)).select(
        (F.lit(i0) + F.col("id") % across).alias("i"), (F.lit(j0) + F.floor(F.col("id") / across)).alias("j"))
    grid = grid.select("*", ((F.col("i") + 0.5) * square).alias("cx"), ((F.col("j") + 0.5) * square).alias("cy"))
    lab = nearest(grid, pts, F.col("cx"), F.col("cy"), "node", "__d")
    inside = lab.join(tt.select("node"), "node", "left_semi")

    def v(x, y):
        return F.struct(geo.mercator_lon(x).alias("x"), geo.mercator_lat(y).alias("y"))

    x0, y0, x1, y1 = F.col("i") * square, F.col("j") * square, (F.col("i") + 1) * square, (F.col("j") + 1) * square
    outline = F.array(F.array(v(x0, y0), v(x1, y0), v(x1, y1), v(x0, y1), v(x0, y0)))
    parts = inside.agg(F.collect_list(outline).alias("geometry"))
    return parts.select(F.lit(1).alias("id"), F.lit(0).alias("isomin"), F.lit(limit // 60).alias("isomax"),
                        "geometry")


def requests_in_region(reqs: DataFrame, region: DataFrame) -> DataFrame:
    """Located requests inside a region given as rows of multi-part polygons in degrees; holes are outside."""
    parts = region.select(F.explode("geometry").alias("part")).select(
        F.monotonically_increasing_id().alias("id"), poly.rings_bbox(F.col("part")).alias("bbox"),
        F.flatten(F.transform("part", poly.ring_edges)).alias("shape")).checkpoint()
    if parts.isEmpty():
        return reqs.limit(0)
    size, nbytes, levels = sj.plan_index(parts, F.size)
    index = sj.level_indexes(parts, size, levels)
    return sj.within(reqs.where(geo.is_located()), index, F.col("longitude"), F.col("latitude"), size, poly.inside_edges, nbytes)


def requests_in_isochrone_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests inside the travel region's polygon, wherever their records place them."""
    return requests_in_region(tables.requests(spark, data_dir), catchment_isochrone_region(spark, data_dir))


def run_catchment_subsample(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            name: str = DEFAULT_SUBURB, minutes: float = 1.0) -> DataFrame:
    """Job: select the catchment's requests, log the kept count and time, optionally write them."""
    start = time.time()
    df = catchment_subsample(spark, data_dir, name, int(round(minutes * 60)))
    if output_path:
        df.write.mode("overwrite").parquet(output_path)
        n = spark.read.parquet(output_path).count()
    else:
        n = df.count()
    log.info("kept %d requests within %.1f min of %s in %.3f s", n, minutes, name, time.time() - start)
    return df


def main(argv: list[str] | None = None) -> None:
    from urbangrid.session import build_session, ensure_local_checkpoint_dir

    ap = argparse.ArgumentParser(description="Select requests within a travel time of a suburb centroid.")
    ap.add_argument("--data", required=True)
    ap.add_argument("--output")
    ap.add_argument("--suburb", default=DEFAULT_SUBURB)
    ap.add_argument("--minutes", type=float, default=1.0)
    a = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    ensure_local_checkpoint_dir(spark)
    run_catchment_subsample(spark, a.data, a.output, a.suburb, a.minutes)


if __name__ == "__main__":
    main()
