"""Per-cell, per-suburb and per-directorate summaries of the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbangrid.functions.text import CHART_LABEL_REPLACEMENTS, MAP_LABEL_REPLACEMENTS, replace_all
from urbangrid.functions.timeparts import duration_seconds, floor_hours, hours_half_even
from urbangrid.operators.nesting import nest_ordered
from urbangrid.operators.selection import exact_quantiles
from urbangrid.operators.sizing import broadcast_counted
from urbangrid.operators import summary
from urbangrid.operators import wind as wind_ops
from urbangrid.plans.cells import assign_cells
from urbangrid.plans.hexlayer import resolution_cells
from urbangrid.plans.wind import DEFAULT_STATION, station_wind_series
from urbangrid.session import ensure_local_checkpoint_dir
from urbangrid.sources import tables

# Reference SQL (DuckDB) over a table named service_requests.
SUBURB_DOMINANT_DIRECTORATE_SQL = """
with c as (select official_suburb, directorate, count(*) as n from service_requests group by all),
r as (select *, sum(n) over (partition by official_suburb) as total,
        row_number() over (partition by official_suburb order by n desc, directorate asc nulls last) as rk from c)
select official_suburb, total::bigint as total_requests, directorate as dominant_directorate, n as dominant_count
from r where rk = 1
"""

# Reference SQL (DuckDB): box statistics of ln(whole completion hours) per chart label,
# quartiles interpolated at (n - 1) p, whiskers and outliers from every row.
_DURATION_VALUES_SQL = """
with base as (
  select notification_number,
    replace(replace(directorate, 'COMMUNITY SERVICES AND HEALTH', 'COMM SERV & HEALTH'), 'MANAGEMENT', 'MAN')
      as directorate,
    round_even((epoch(completion_timestamp) - epoch(creation_timestamp)) / 3600.0, 0)::bigint as duration_hours
  from service_requests),
v as (select *, case when duration_hours > 0 then ln(duration_hours) end as v from base),
q as (select directorate, count(*)::bigint as n_rows, count(*) filter (where v is null)::bigint as n_dropped,
        quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q3
      from v group by directorate),
w as (select q.directorate,
        min(v.v) filter (where v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) as lower_whisker,
        max(v.v) filter (where v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) as upper_whisker
      from q join v on q.directorate is not distinct from v.directorate group by q.directorate)
"""

DURATION_BOXSTATS_ALL_REQUESTS_SQL = _DURATION_VALUES_SQL + """
select q.directorate, n_rows, n_dropped, q1, median, q3, lower_whisker, upper_whisker,
  case when q1 is not null then
    (select count(*) from v where v.directorate is not distinct from q.directorate
       and (v.v < w.lower_whisker or v.v > w.upper_whisker)) end::bigint as n_outliers
from q join w on q.directorate is not distinct from w.directorate
"""

DIRECTORATE_DURATION_OUTLIERS_SQL = _DURATION_VALUES_SQL + """
select v.notification_number, v.directorate, v.duration_hours, v.v as log_duration,
  case when v.v < w.lower_whisker then 'low' else 'high' end as side
from v join w on v.directorate is not distinct from w.directorate
where v.v < w.lower_whisker or v.v > w.upper_whisker
"""

# A dominant directorate winning fewer cells than this is shown as "Other".
RARE_WINNER_CELLS = 40
# Quantiles reported by the approximate summary, and its relative rank accuracy.
APPROX_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
APPROX_ACCURACY = 10000


def _indexed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = resolution_cells(tables.hex_features(spark, data_dir), 8)
    return assign_cells(tables.requests(spark, data_dir), cells), cells


def dominant_directorate_per_cell(indexed: DataFrame, cells: DataFrame, rare: int = RARE_WINNER_CELLS) -> DataFrame:
    counts = indexed.groupBy("h3_level8_index", "directorate").agg(F.count("*").alias("n"))
    counts = summary.group_totals(counts, "h3_level8_index", "n", "total_sr_poly")
    top = summary.dominant(counts, "h3_level8_index", "directorate", "n")
    # A window over the one-row-per-cell table, so the request side is read once (a
    # self-join would plan the scan and the cell assignment twice).
    top = top.withColumn("prevalence", F.count("*").over(Window.partitionBy("directorate")))
    label = replace_all(F.when(F.col("prevalence") < rare, F.lit("Other")).otherwise(F.col("directorate")),
                        MAP_LABEL_REPLACEMENTS)
    top = top.select("h3_level8_index", label.alias("directorate"), F.col("n").alias("sr_count"), "total_sr_poly",
                     "prevalence")
    out = cells.join(top, cells["index"] == top["h3_level8_index"], "left")
    return out.select("index", "centroid_lat", "centroid_lon", "directorate", "sr_count", "total_sr_poly",
                      "prevalence", summary.count_bin(F.col("total_sr_poly")).alias("count_bin"))


def cell_dominant_directorate(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed, cells = _indexed(spark, data_dir)
    return dominant_directorate_per_cell(indexed, cells)


def cell_directorate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed, _ = _indexed(spark, data_dir)
    counts = indexed.groupBy("h3_level8_index", "directorate").agg(F.count("*").alias("sr_count"))
    counts = summary.group_totals(counts, "h3_level8_index", "sr_count", "total_sr_poly")
    return counts.withColumn("share", F.col("sr_count") / F.col("total_sr_poly"))


def cell_six_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed, _ = _indexed(spark, data_dir)
    return indexed.groupBy("h3_level8_index", floor_hours("creation_timestamp", 6).alias("bucket_start")).agg(
        F.count("*").alias("requests"))


def cell_six_hour_wind_exposure(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Per cell value and 6-hour bucket: requests, and the station's readings and mean wind then.

    Relates wind to request surges at the anonymised time granularity. Every bucket with
    requests is kept; buckets without usable readings get NULL wind and 0 readings. The
    wind side has one row per bucket of the station's record, so the join is sized by
    time span, not by the requests, and Spark's runtime size check picks a broadcast.
    """
    counts = cell_six_hour_counts(spark, data_dir)
    w = wind_ops.six_hour_means(station_wind_series(spark, data_dir, station), [], 6)
    j = counts.join(w, "bucket_start", "left")
    return j.select("h3_level8_index", "bucket_start", "requests",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    "wind_dir_deg", "wind_speed_m_sec")


def suburb_dominant_directorate(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    counts = reqs.groupBy("official_suburb", "directorate").agg(F.count("*").alias("n"))
    counts = summary.group_totals(counts, "official_suburb", "n", "total_requests")
    top = summary.dominant(counts, "official_suburb", "directorate", "n")
    return top.select("official_suburb", "total_requests", F.col("directorate").alias("dominant_directorate"),
                      F.col("n").alias("dominant_count"))


def duration_boxstats(rows: DataFrame, hours_col: str) -> DataFrame:
    """Box statistics of ln(hours) per chart label from rows with a whole-hour duration."""
    label = replace_all(F.col("directorate"), CHART_LABEL_REPLACEMENTS).alias("directorate")
    per = rows.groupBy(label, F.col(hours_col).alias("h")).agg(F.count("*").alias("w"))
    per = per.withColumn("v", F.when(F.col("h") > 0, F.log(F.col("h").cast("double"))))
    return summary.box_stats(per, "directorate", "v", "w")


def duration_boxstats_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    h = hours_half_even(duration_seconds("creation_timestamp", "completion_timestamp"))
    return duration_boxstats(reqs.select("directorate", h.alias("duration_hours")), "duration_hours")


def directorate_duration_boxstats(spark: SparkSession, data_dir: str) -> DataFrame:
    from urbangrid.plans.privacy import anonymise_catchment_requests

    anon = anonymise_catchment_requests(spark, data_dir)
    return duration_boxstats(anon, "duration_to_completion_hours")


def directorate_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir)
    h = hours_half_even(duration_seconds("creation_timestamp", "completion_timestamp"))
    rows = reqs.select("notification_number", replace_all(F.col("directorate"), CHART_LABEL_REPLACEMENTS).alias(
        "directorate"), h.alias("duration_hours")).where(F.col("duration_hours") > 0)
    stats = duration_boxstats(reqs.select("directorate", h.alias("duration_hours")), "duration_hours")
    ensure_local_checkpoint_dir(spark)
    wh = broadcast_counted(stats.select(F.col("directorate").alias("__d"), "lower_whisker", "upper_whisker").checkpoint())
    rows = rows.withColumn("log_duration", F.log(F.col("duration_hours").cast("double")))
    j = rows.join(wh, rows["directorate"].eqNullSafe(wh["__d"]), "inner")
    side = F.when(F.col("log_duration") < F.col("lower_whisker"), F.lit("low")).when(
        F.col("log_duration") > F.col("upper_whisker"), F.lit("high"))
    return j.select("notification_number", "directorate", "duration_hours", "log_duration",
                    side.alias("side")).where(F.col("side").isNotNull())


def approx_directorate_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directorate: exact count and approximate duration quantiles (bounded memory per group)."""
    reqs = tables.requests(spark, data_dir)
    s = duration_seconds("creation_timestamp", "completion_timestamp")
    rows = reqs.select("directorate", s.alias("s")).where(F.col("s").isNotNull())
    q = F.percentile_approx("s", list(APPROX_QUANTILES), APPROX_ACCURACY)
    g = rows.groupBy("directorate").agg(F.count("*").alias("n"), q.alias("q"))
    names = ["q25", "q50", "q75", "q90", "q99"]
    return g.select("directorate", "n", *[F.col("q")[i].cast("long").alias(nm) for i, nm in enumerate(names)])


def directorate_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directorate: exact quartiles and 99th percentile of the seconds to completion, for service-level reports."""
    seconds = duration_seconds("creation_timestamp", "completion_timestamp")
    rows = tables.requests(spark, data_dir).select("directorate", seconds.alias("s"))
    return exact_quantiles(rows, "directorate", "s", {"q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99})


def nest_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notification number: its record count and the (creation, completion) pairs in order, the open version first."""
    return nest_ordered(tables.requests(spark, data_dir), "notification_number",
                        ["creation_timestamp", "completion_timestamp"], "versions", "version_count")
