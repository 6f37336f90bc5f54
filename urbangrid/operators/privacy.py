"""Anonymisation of request rows: pseudonym, coarse time, coarse place, rounded duration,
bucket-level wind, and an allow-list of columns. Plus equivalence-class sizes to measure
what remains identifiable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.functions import geo
from urbangrid.functions.pseudonym import pseudonym
from urbangrid.functions.timeparts import duration_seconds, floor_hours, hours_half_even

# Columns of the anonymised table, in order.
ANONYMISED_COLUMNS = [
    "hash_id", "creation_timestamp_6h", "duration_to_completion_hours", "official_suburb", "directorate",
    "department", "branch", "section", "code_group", "code", "cause_code", "wind_speed_m_sec", "wind_dir_deg",
    "geometry",
]
# Quasi-identifier of the class-size check.
QUASI_IDENTIFIER = ["creation_timestamp_6h", "geometry", "official_suburb", "code"]


def with_snapped_point(df: DataFrame, out: str, lat: str = "latitude", lon: str = "longitude",
                       grid_m: float = 500.0, zone: int = 34, south: bool = True) -> DataFrame:
    """Add ``out`` = struct<x = lon, y = lat> of the nearest node of a ``grid_m`` grid in UTM.

    NULL unless both coordinates are present and not NaN.
    """
    t = "__snap"
    df = geo.with_utm(df, lon, lat, f"{t}_e", f"{t}_n", zone, south)
    df = df.withColumns({f"{t}_e": geo.snap_to_grid(f"{t}_e", grid_m), f"{t}_n": geo.snap_to_grid(f"{t}_n", grid_m)})
    df = geo.with_utm_inverse(df, f"{t}_e", f"{t}_n", f"{t}_lon", f"{t}_lat", zone, south)
    pt = F.when(geo.is_located(lat, lon), F.struct(F.col(f"{t}_lon").alias("x"), F.col(f"{t}_lat").alias("y")))
    return df.withColumn(out, pt).drop(f"{t}_e", f"{t}_n", f"{t}_lon", f"{t}_lat")


def anonymise(events: DataFrame, bucket_wind: DataFrame | None, bucket_hours: int = 6,
              grid_m: float = 500.0) -> DataFrame:
    """One anonymised row per input row.

    ``bucket_wind`` has bucket_start, wind_dir_deg, wind_speed_m_sec (one row per bucket).
    No raw id, reference number, exact time, completion time, coordinates, cell index or
    hourly wind survives.
    """
    e = with_snapped_point(events, "geometry", grid_m=grid_m).select(
        pseudonym("notification_number").alias("hash_id"),
        floor_hours("creation_timestamp", bucket_hours).alias("creation_timestamp_6h"),
        hours_half_even(duration_seconds("creation_timestamp", "completion_timestamp")).alias(
            "duration_to_completion_hours"),
        "official_suburb", "directorate", "department", "branch", "section", "code_group", "code", "cause_code",
        "geometry",
    )
    if bucket_wind is None:
        e = e.withColumns({"wind_speed_m_sec": F.lit(None).cast("double"), "wind_dir_deg": F.lit(None).cast("double")})
    else:
        w = broadcast_counted(bucket_wind.select(F.col("bucket_start").alias("__b"), "wind_dir_deg", "wind_speed_m_sec"))
        e = e.join(w, e["creation_timestamp_6h"] == w["__b"], "left")
    return e.select(*ANONYMISED_COLUMNS)


def small_classes(anon: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Quasi-identifier values held by fewer than ``k`` rows, with their class size."""
    keys = keys or QUASI_IDENTIFIER
    return anon.groupBy(*keys).agg(F.count("*").alias("class_size")).where(F.col("class_size") < k)


def suppress_rare(df: DataFrame, columns: list[str], id_col: str = "hash_id", other: str = "Other") -> DataFrame:
    """Replace every value that only one request has, column by column, so that none identifies it.

    Repeated rows of a request count once, and so do all rows without an id. Nulls stay null.
    """
    df = df.checkpoint()
    values = df.select(F.coalesce(id_col, F.lit("")).alias("who"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))).where("value is not null")
    rare = values.groupBy("column", "value").agg(F.min("who").alias("a"), F.max("who").alias("b")).where("a = b").checkpoint()
    for c in columns:
        single = broadcast_counted(rare.where(F.col("column") == c).select(F.col("value").alias("__rare")))
        df = df.join(single, df[c] == single["__rare"], "left").withColumn(
            c, F.when(F.col("__rare").isNotNull(), F.lit(other)).otherwise(F.col(c))).drop("__rare")
    return df
