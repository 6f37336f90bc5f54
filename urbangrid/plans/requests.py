"""Request table jobs: validated ingest, de-duplication, current state, reports, shards."""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions import geo
from urbangrid.operators import requests as rq
from urbangrid.operators.open_reports import count_open_reports
from urbangrid.schemas import REQUEST_COLUMNS, REQUESTS
from urbangrid.session import path_exists
from urbangrid.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) over a table named service_requests, one constant per query.
REQUEST_QUALITY_PROFILE_SQL = """
select directorate,
  count(*) as "rows",
  count(*) filter (where latitude is not null and not isnan(latitude)
                     and longitude is not null and not isnan(longitude)) as located,
  count(*) filter (where (latitude is null or isnan(latitude))
                     and (longitude is null or isnan(longitude))) as unlocated,
  count(*) filter (where ((latitude is null or isnan(latitude)) <> (longitude is null or isnan(longitude))))
    as half_located,
  count(*) filter (where completion_timestamp is null) as open_requests,
  count(*) filter (where completion_timestamp < creation_timestamp) as negative_durations,
  count(*) filter (where official_suburb is null or trim(official_suburb) = '') as null_suburb
from service_requests group by directorate
"""

DEDUPE_REQUEST_ROWS_SQL = "select distinct * from service_requests"

REQUEST_DUPLICATE_REPORT_SQL = """
with v as (select *, count(*) as c from service_requests group by all)
select notification_number, sum(c)::bigint as copies, count(*) as distinct_versions,
  bool_or(completion_timestamp is null) as has_open, bool_or(completion_timestamp is not null) as has_closed
from v group by notification_number having sum(c) >= 2
"""

SHARD_REQUESTS_SQL = """
select notification_number,
  case when regexp_full_match(notification_number, '[0-9]+')
       then cast(right(notification_number, 1) as integer) end as shard
from service_requests
"""

INGEST_SERVICE_REQUESTS_SQL = """
select notification_number, reference_number, creation_timestamp, completion_timestamp, directorate,
  department, branch, section, code_group, code, cause_code_group, cause_code, official_suburb,
  case when isnan(latitude) then null else latitude end as latitude,
  case when isnan(longitude) then null else longitude end as longitude
from service_requests
where regexp_full_match(notification_number, '[0-9]{12}') and creation_timestamp is not null
"""

# Cut-off instant of the open-requests report (UTC).
DEFAULT_AS_OF = dt.datetime(2021, 1, 1, 0, 0, 0)

# Reference SQL (DuckDB): current state per number (closed first, then latest completion,
# then later stored row), then the requests open at the cut-off, per directorate.
OPEN_REQUESTS_BY_DIRECTORATE_SQL = """
with s as (select *, row_number() over () as pos from service_requests),
latest as (
  select * from s
  qualify row_number() over (partition by notification_number
    order by completion_timestamp is null, completion_timestamp desc, pos desc) = 1),
o as (
  select * from latest
  where creation_timestamp < timestamptz '2021-01-01 00:00:00+00'
    and (completion_timestamp is null or completion_timestamp > timestamptz '2021-01-01 00:00:00+00'))
select directorate, count(*)::bigint as open_requests, min(creation_timestamp) as oldest_open,
  avg((epoch(timestamptz '2021-01-01 00:00:00+00') - epoch(creation_timestamp)) / 3600.0) as mean_age_hours
from o group by directorate
"""


def ingest_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.valid_rows(tables.requests(spark, data_dir))


def run_ingest(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> dict:
    """Job: read with the declared schema; write invalid rows with a reason to the quarantine and
    valid rows partitioned by creation month. Both writes replace earlier output, so a re-run on
    the same input leaves both tables unchanged."""
    raw = spark.read.schema(REQUESTS).parquet(input_path).select(*REQUEST_COLUMNS)
    bad_obs, ok_obs = Observation("quarantined"), Observation("valid")
    (rq.invalid_rows(raw).observe(bad_obs, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(quarantine_path))
    good = rq.valid_rows(raw).withColumn("creation_month", F.date_format(
        F.from_utc_timestamp("creation_timestamp", "UTC"), "yyyy-MM"))
    (good.observe(ok_obs, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").partitionBy("creation_month").parquet(output_path))
    counts = {"valid": int(ok_obs.get["n"]), "quarantined": int(bad_obs.get["n"])}
    log.info("ingested %(valid)d valid rows, quarantined %(quarantined)d", counts)
    return counts


def dedupe_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.distinct_rows(tables.requests(spark, data_dir))


def latest_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.read_table_ordered(spark, data_dir, "service_requests")
    return rq.latest_per_key(df, order=[F.col("_src_file"), F.col("_src_row")])


def flag_repeat_reports(spark: SparkSession, data_dir: str, radius_m: float = 50.0) -> DataFrame:
    """Per request: how many reports of the same fault nearby were open when it came in, and the first of them.

    Lets a dispatcher attach a new report to the job that is under way instead of sending a second crew.
    """
    state = latest_request_state(spark, data_dir)
    placed = geo.with_utm(state, "longitude", "latitude", "utm_x", "utm_y", 34, True)
    at = lambda c: F.when(geo.is_located(), F.col(c))
    reports = placed.select(F.col("notification_number").alias("id"), F.col("code").alias("kind"), at("utm_x").alias("x"), at("utm_y").alias("y"),
                            F.col("creation_timestamp").alias("opened"), F.col("completion_timestamp").alias("completed"))
    return count_open_reports(reports, radius_m).withColumnRenamed("id", "notification_number")


#: What decides between two versions that are both open or both closed: arrival.
STATE_ORDER = ["_batch", "_src_file", "_src_row"]


def read_current_state(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The current record of every key over all batches of :func:`upsert_state`, or None before the first."""
    if not path_exists(spark, target_root):
        return None
    winners = spark.read.parquet(target_root).withColumn("_batch", F.col("batch").cast("long")).drop("batch")
    return rq.merge_latest(winners.limit(0), winners, STATE_ORDER)


def upsert_state(spark: SparkSession, batch: DataFrame, target_root: str, batch_id: int) -> int:
    """Add a batch of request versions to the keyed state table.

    ``batch`` has the request columns plus its stored position (_src_file, _src_row). Only the
    batch's best version of each key is written, to a folder of the batch's own, and the
    batches are merged when the state is read: a closed version is never replaced by an open
    one, and otherwise the later batch and position wins. A replayed batch replaces its
    folder, so it changes nothing; every new batch needs a new ``batch_id``.
    """
    versions = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
    rq.merge_latest(versions.limit(0), versions, STATE_ORDER).drop("_batch").write.mode("overwrite").parquet(
        f"{target_root}/batch={batch_id}")
    return batch_id


def run_latest_state_upsert(spark: SparkSession, data_dir: str, target_root: str, batch_id: int) -> None:
    """Job: upsert the table's rows into the keyed current-state table."""
    df = tables.read_table_ordered(spark, data_dir, "service_requests")
    upsert_state(spark, df, target_root, batch_id)


def request_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.duplicate_report(tables.requests(spark, data_dir))


def request_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.quality_profile(tables.requests(spark, data_dir))


def open_requests_by_directorate(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    state = latest_request_state(spark, data_dir)
    cut = F.make_timestamp(F.lit(as_of.year), F.lit(as_of.month), F.lit(as_of.day), F.lit(as_of.hour),
                           F.lit(as_of.minute), F.lit(as_of.second), F.lit("UTC"))
    return rq.open_at(state, cut)


def directorate_daily_backlog(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """How each directorate's open work grew and shrank day by day."""
    return rq.daily_backlog(latest_request_state(spark, data_dir), year)


def shard_requests(spark: SparkSession, data_dir: str, shards: int = 10) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    return reqs.select("notification_number", rq.shard_of("notification_number", shards).alias("shard"))


def main(argv: list[str] | None = None) -> None:
    from urbangrid.session import build_session

    ap = argparse.ArgumentParser(description="Validate and ingest service requests.")
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--quarantine", required=True)
    a = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    run_ingest(build_session(), a.input, a.output, a.quarantine)


if __name__ == "__main__":
    main()
