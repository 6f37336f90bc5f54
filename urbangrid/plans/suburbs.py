"""Suburb boundaries: centroids, cleaning, reprojection, containment of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions import geo
from urbangrid.functions import polygon as poly
from urbangrid.operators import spatial_join as sj
from urbangrid.operators.overlay import shared_areas
from urbangrid.operators.polygons import clean_region, self_crossing_rings
from urbangrid.plans.hexlayer import resolution_cells
from urbangrid.sources import tables


def _rings_with_role(region: Column) -> Column:
    """array<struct<ring, outer>> over every ring of every part."""
    return F.flatten(F.transform(region, lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1))),
        lambda k: F.struct(F.get(p, k - 1).alias("ring"), (k == 1).alias("outer")))))


def region_moments(region: Column) -> Column:
    """struct<area, mx, my>: planar area (outer rings minus holes, orientation ignored) and its
    first moments. Zero-area rings add nothing; rings are closed implicitly."""

    def add(acc, rr):
        m = poly.ring_centroid_moments(rr["ring"])
        a2 = m["a2"]
        x0, y0 = rr["ring"][0]["x"], rr["ring"][0]["y"]
        area = F.abs(a2) / 2
        sign = F.when(rr["outer"], F.lit(1.0)).otherwise(F.lit(-1.0))
        ok = F.coalesce(a2 != 0, F.lit(False))
        cx = x0 + m["cx"] / (a2 * 3)
        cy = y0 + m["cy"] / (a2 * 3)
        return F.when(ok, F.struct(
            (acc["area"] + sign * area).alias("area"),
            (acc["mx"] + sign * area * cx).alias("mx"),
            (acc["my"] + sign * area * cy).alias("my"),
        )).otherwise(acc)

    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(F.filter(_rings_with_role(region), lambda rr: F.size(rr["ring"]) > 0), zero, add)


def centroid_columns(area: Column, mx: Column, my: Column) -> list[Column]:
    ok = area != 0
    x = F.when(ok, mx / area)
    y = F.when(ok, my / area)
    return [geo.mercator_lon(x).alias("centroid_lon"), geo.mercator_lat(y).alias("centroid_lat")]


def centroids(subs: DataFrame) -> DataFrame:
    """Area-weighted planar centroid per suburb record, in Web Mercator, returned in degrees."""
    m = subs.select("suburb_id", "suburb_name", region_moments(F.col("geometry")).alias("m"))
    return m.select("suburb_id", "suburb_name", F.col("m.area").alias("area_m2"),
                    *centroid_columns(F.col("m.area"), F.col("m.mx"), F.col("m.my")))



def suburb_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids(tables.suburbs(spark, data_dir))


def region_to_lonlat(region: Column) -> Column:
    return F.transform(region, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(geo.mercator_lon(v["x"]).alias("x"), geo.mercator_lat(v["y"]).alias("y")))))


def suburbs_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = tables.suburbs(spark, data_dir)
    return subs.select("suburb_id", "suburb_name", region_to_lonlat(F.col("geometry")).alias("geometry"))


def suburb_layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = tables.suburbs(spark, data_dir)
    verts = F.flatten(F.flatten(F.col("geometry")))
    per = subs.select(
        "suburb_name", F.size(verts).alias("n"),
        F.array_min(F.transform(verts, lambda v: v["x"])).alias("x0"),
        F.array_max(F.transform(verts, lambda v: v["x"])).alias("x1"),
        F.array_min(F.transform(verts, lambda v: v["y"])).alias("y0"),
        F.array_max(F.transform(verts, lambda v: v["y"])).alias("y1"),
    )
    agg = per.agg(F.count("*").alias("records"), F.count_distinct("suburb_name").alias("distinct_names"),
                  F.sum("n").cast("long").alias("vertices"), F.min("x0").alias("x0"), F.max("x1").alias("x1"),
                  F.min("y0").alias("y0"), F.max("y1").alias("y1"))
    return agg.select("records", "distinct_names", "vertices",
                      geo.mercator_lon(F.col("x0")).alias("min_lon"), geo.mercator_lon(F.col("x1")).alias("max_lon"),
                      geo.mercator_lat(F.col("y0")).alias("min_lat"), geo.mercator_lat(F.col("y1")).alias("max_lat"))


def clean_suburb_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed, de-duplicated rings without degenerate ones, with counts and a self-crossing flag."""
    subs = tables.suburbs(spark, data_dir)
    cleaned = clean_region(subs, "geometry")
    flags = self_crossing_rings(cleaned.select("suburb_id", "geometry"), "suburb_id", "geometry")
    out = cleaned.join(flags, "suburb_id", "left")
    return out.select("suburb_id", "suburb_name", "geometry", "rings_dropped", "vertices_dropped",
                      F.coalesce("self_crossing", F.lit(False)).alias("self_crossing"))


def suburb_shapes(subs: DataFrame) -> DataFrame:
    """Suburbs as (id, bbox, shape, suburb_name) for the grid index; shape = part edge sets."""
    return subs.select(
        F.struct("suburb_id", "suburb_name").alias("id"),
        poly.region_bbox(F.col("geometry")).alias("bbox"),
        poly.region_part_edge_sets(F.col("geometry")).alias("shape"),
    )


def _shape_size(shape: Column) -> Column:
    return F.aggregate(shape, F.lit(0), lambda acc, es: acc + F.size(es["outer"]) + F.aggregate(
        es["holes"], F.lit(0), lambda a2, h: a2 + F.size(h)))


# Grid cells per median suburb width: boundaries are large, so a finer grid keeps the
# clipped edge lists that each point tests short.
SUBURB_GRID_PER_WIDTH = 4.0


def _clip_parts(shape: Column, x0: Column, y0: Column, y1: Column) -> Column:
    return F.transform(shape, lambda es: F.struct(
        sj.clip_edges(es["outer"], x0, y0, y1).alias("outer"),
        F.transform(es["holes"], lambda h: sj.clip_edges(h, x0, y0, y1)).alias("holes")))


def locate_in_suburbs(points: DataFrame, subs: DataFrame, out: str,
                      lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``out``: array of struct<suburb_id, suburb_name> of the records containing the point,
    sorted by suburb_id. Points are tested in spherical Web Mercator metres."""
    shapes = suburb_shapes(subs)
    size, nbytes, levels = sj.plan_index(shapes, _shape_size, per_width=SUBURB_GRID_PER_WIDTH)
    index = sj.level_indexes(shapes, size, levels, _clip_parts)
    located = geo.is_located(lat, lon)
    x = F.when(located, geo.mercator_x(lon))
    y = F.when(located, geo.mercator_y(lat))
    return sj.locate(points, index, x, y, size, poly.in_region, out, broadcast_bytes=nbytes)


def requests_in_suburb_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir).where(geo.is_located()).select(
        "notification_number", "official_suburb", "latitude", "longitude")
    df = locate_in_suburbs(reqs, tables.suburbs(spark, data_dir), "__in")
    first = F.get(F.col("__in"), 0)
    name = first["suburb_name"]
    match = F.when(F.col("official_suburb").isNotNull() & name.isNotNull(), F.col("official_suburb") == name)
    return df.select("notification_number", "official_suburb", first["suburb_id"].alias("suburb_id"),
                     name.alias("suburb_name"), match.alias("matches_official"))


def suburb_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir).where(geo.is_located()).select(
        "official_suburb", "latitude", "longitude")
    df = locate_in_suburbs(reqs, tables.suburbs(spark, data_dir), "__in")
    inside = F.exists(F.col("__in"), lambda s: s["suburb_name"] == F.col("official_suburb"))
    agg = df.groupBy("official_suburb").agg(
        F.count("*").alias("located_rows"),
        F.count_if(F.coalesce(inside, F.lit(False))).cast("long").alias("inside_named"))
    return agg.select("official_suburb", "located_rows", "inside_named",
                      (F.col("located_rows") - F.col("inside_named")).alias("outside_named"),
                      ((F.col("located_rows") - F.col("inside_named")) / F.col("located_rows")).alias(
                          "mismatch_rate"))


# Smallest shared area, in square metres, that makes a cell and a suburb overlap.
LEAST_OVERLAP_M2 = 1.0


def cell_suburb_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area that each resolution-8 cell shares with each suburb boundary, and its share of the cell.

    With it, figures per cell can be carried over to suburbs. Areas are planar Web Mercator ones.
    """
    cells = resolution_cells(tables.hex_features(spark, data_dir), 8)
    corner = lambda v: F.struct(geo.mercator_x(v[0]).alias("x"), geo.mercator_y(v[1]).alias("y"))
    hexagons = cells.select(F.col("index").alias("id"), F.array(F.transform("geometry", lambda ring: F.transform(ring, corner))).alias("region"))
    subs = tables.suburbs(spark, data_dir)
    met = shared_areas(hexagons, subs.select(F.col("suburb_id").alias("id"), F.col("geometry").alias("region")))
    met = met.where(F.col("shared") >= LEAST_OVERLAP_M2)
    return met.join(subs, met["b_id"] == subs["suburb_id"]).select(
        F.col("a_id").alias("index"), "suburb_id", "suburb_name", F.col("shared").alias("overlap_m2"),
        (F.col("shared") / F.col("a_area")).alias("cell_share"))
