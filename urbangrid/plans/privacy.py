"""Anonymised request tables and re-identification checks."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions import geo
from urbangrid.functions.pseudonym import pseudonym
from urbangrid.functions.timeparts import duration_seconds, floor_hours, hours_half_even
from urbangrid.operators import privacy, wind
from urbangrid.operators.anonymity import with_classes
from urbangrid.operators.sizing import broadcast_counted
from urbangrid.plans.catchment import DEFAULT_LIMIT_SECONDS, DEFAULT_SUBURB
from urbangrid.plans.requests import latest_request_state
from urbangrid.plans.wind import DEFAULT_STATION, catchment_hourly_wind, station_wind_series
from urbangrid.session import ensure_local_checkpoint_dir, scratch_path
from urbangrid.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) over a table named service_requests.
COMPLETION_HOURS_SQL = """
select notification_number,
  (epoch(completion_timestamp) - epoch(creation_timestamp))::bigint as duration_seconds,
  round_even((epoch(completion_timestamp) - epoch(creation_timestamp)) / 3600.0, 0)::bigint as duration_hours
from service_requests
"""

REQUEST_TIME_BUCKETS_SQL = """
select notification_number, creation_timestamp,
  to_timestamp(floor(epoch(creation_timestamp) / 3600) * 3600) as creation_hour,
  to_timestamp(floor(epoch(creation_timestamp) / 21600) * 21600) as creation_6h
from service_requests
"""


def station_bucket_wind(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION,
                        hours: int = 6) -> DataFrame:
    return wind.six_hour_means(station_wind_series(spark, data_dir, station), [], hours)


def anonymise_all_requests(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    return privacy.anonymise(reqs, station_bucket_wind(spark, data_dir, station))


def anonymise_catchment_requests(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                                 limit: int = DEFAULT_LIMIT_SECONDS, station: str = DEFAULT_STATION,
                                 bucket_hours: int = 6, grid_m: float = 500.0) -> DataFrame:
    """Anonymised rows of the wind-enriched catchment (one per enriched row)."""
    rows = catchment_hourly_wind(spark, data_dir, name, limit, station)
    return privacy.anonymise(rows, station_bucket_wind(spark, data_dir, station, bucket_hours),
                             bucket_hours, grid_m)


def anonymity_class_sizes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return privacy.small_classes(anonymise_all_requests(spark, data_dir), k)


def pseudonymise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    return reqs.select("notification_number", pseudonym("notification_number").alias("hash_id"))


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonyms shared by two or more distinct numbers, with how many and their rows."""
    p = pseudonymise_requests(spark, data_dir)
    num = F.when(F.col("notification_number").rlike("^[0-9]+$"), F.col("notification_number").cast("decimal(38,0)"))
    g = p.groupBy("hash_id").agg(F.count_distinct(num).alias("distinct_ids"), F.count("*").alias("rows"))
    return g.where(F.col("distinct_ids") >= 2)


def completion_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    s = duration_seconds("creation_timestamp", "completion_timestamp")
    return reqs.select("notification_number", s.alias("duration_seconds"), hours_half_even(s).alias("duration_hours"))


def request_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    return reqs.select("notification_number", "creation_timestamp",
                       floor_hours("creation_timestamp", 1).alias("creation_hour"),
                       floor_hours("creation_timestamp", 6).alias("creation_6h"))


def requests_to_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir).where(geo.is_located())
    df = geo.with_utm(reqs.select("notification_number", "latitude", "longitude"), "longitude", "latitude",
                      "utm_x", "utm_y", 34, True)
    return df


def snap_requests_500m(spark: SparkSession, data_dir: str, grid_m: float = 500.0) -> DataFrame:
    reqs = tables.requests(spark, data_dir).where(geo.is_located())
    df = privacy.with_snapped_point(reqs, "__p", grid_m=grid_m)
    return df.select("notification_number", F.col("__p.x").alias("snapped_lon"), F.col("__p.y").alias("snapped_lat"))


def run_anonymise_catchment(spark: SparkSession, data_dir: str, output_path: str, name: str = DEFAULT_SUBURB,
                            station: str = DEFAULT_STATION, bucket_hours: int = 6, grid_m: float = 500.0,
                            minutes: float = 1.0) -> None:
    """Job: write the anonymised catchment table."""
    df = anonymise_catchment_requests(spark, data_dir, name, int(round(minutes * 60)), station, bucket_hours, grid_m)
    df.write.mode("overwrite").parquet(output_path)
    log.info("anonymised catchment written to %s", output_path)


#: Columns whose rare values could point to a single request.
CATEGORIES = ["directorate", "department", "branch", "section", "code_group", "code", "cause_code"]


def run_publish_catchment(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Job: write the anonymised catchment requests without category values of a single request."""
    privacy.suppress_rare(anonymise_catchment_requests(spark, data_dir), CATEGORIES).write.parquet(output_path)
    log.info("published catchment written to %s", output_path)


def suppress_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anonymised catchment requests as published: no category value points to a single request."""
    ensure_local_checkpoint_dir(spark)
    out = scratch_path(spark, "published-catchment")
    run_publish_catchment(spark, data_dir, out)
    return spark.read.parquet(out)


class SmallClassError(RuntimeError):
    """Raised when a table to be published has a class of fewer than k requests."""


def k_anonymous_requests(state: DataFrame, k: int = 5, grid_m: float = 500.0) -> DataFrame:
    """Code and duration of the requests, with time and place only as fine as k requests share.

    Codes with fewer than k requests become Other; if that still has fewer, they are left out.
    """
    located = geo.is_located()
    df = geo.with_utm(state, "longitude", "latitude", "_e", "_n", 34, True).select(
        "code", F.unix_seconds(floor_hours("creation_timestamp", 6)).alias("time"),
        *(F.when(located, geo.snap_to_grid(c, grid_m)).cast("long").alias(name) for c, name in (("_e", "easting"), ("_n", "northing"))),
        hours_half_even(duration_seconds("creation_timestamp", "completion_timestamp")).alias("duration_to_completion_hours"))
    df = df.checkpoint()
    code = F.col("code")
    for last in (False, True):  # first rename rare codes, then leave out what is rare even so
        sizes = df.groupBy("code").count().select(code.alias("_code"), (F.col("count") >= k).alias("_many"))
        df = df.join(broadcast_counted(sizes), code.eqNullSafe(F.col("_code"))).drop("_code")
        df = df.where("_many").drop("_many") if last else df.withColumn("code", F.when(F.col("_many"), code).otherwise("Other")).drop("_many")
    found = with_classes(df.withColumnRenamed("code", "kind"), k)
    ranges = [f"{d}_{end}" for d in ("easting", "northing") for end in ("from", "to")]
    return found.select("class_id", F.col("kind").alias("code"), F.col("duration_to_completion_hours").cast("long"),
                        *(F.timestamp_seconds(c).alias(c) for c in ("time_from", "time_to")), *ranges)


def run_publish_k_anonymous(state: DataFrame, output_path: str, k: int = 5) -> None:
    """Job: write the published requests, unless a class is too small."""
    published = k_anonymous_requests(state, k).checkpoint()
    small = published.groupBy("class_id").count().where(F.col("count") < k).count()
    if small:
        raise SmallClassError(f"{small} classes have fewer than {k} requests; nothing was published")
    published.write.parquet(output_path)
    log.info("requests in classes of %d or more written to %s", k, output_path)


def publish_k_anonymous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current requests as published: at least five share each combination of code, time and place."""
    ensure_local_checkpoint_dir(spark)
    out = scratch_path(spark, "published-requests")
    run_publish_k_anonymous(latest_request_state(spark, data_dir), out)
    return spark.read.parquet(out)


def run_anonymise_all(spark: SparkSession, data_dir: str, output_path: str, station: str = DEFAULT_STATION) -> None:
    """Job: write the anonymised whole request table."""
    anonymise_all_requests(spark, data_dir, station).write.mode("overwrite").parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    from urbangrid.session import build_session

    ap = argparse.ArgumentParser(description="Anonymise the wind-enriched catchment requests.")
    ap.add_argument("--data", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--suburb", default=DEFAULT_SUBURB)
    ap.add_argument("--station", default=DEFAULT_STATION)
    ap.add_argument("--bucket-hours", type=int, default=6)
    ap.add_argument("--grid-m", type=float, default=500.0)
    ap.add_argument("--minutes", type=float, default=1.0)
    ap.add_argument("--all", action="store_true", help="anonymise the whole table instead of the catchment")
    a = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if a.all:
        run_anonymise_all(spark, a.data, a.output, a.station)
    else:
        ensure_local_checkpoint_dir(spark)
        run_anonymise_catchment(spark, a.data, a.output, a.suburb, a.station, a.bucket_hours, a.grid_m, a.minutes)


if __name__ == "__main__":
    main()
