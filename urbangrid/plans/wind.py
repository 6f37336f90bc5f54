"""Wind jobs: clean the workbook rows, one station's series, resampling, coverage, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.functions.timeparts import floor_hours
from urbangrid.operators import wind
from urbangrid.plans.catchment import DEFAULT_LIMIT_SECONDS, DEFAULT_SUBURB, catchment_subsample
from urbangrid.plans.requests import latest_request_state
from urbangrid.schemas import REQUEST_COLUMNS
from urbangrid.sources import tables

# Reference SQL (DuckDB) of the cleaned readings over a table named wind_sheets; the
# other wind queries below build on it.
CLEAN_WIND_READINGS_SQL = r"""
with hdr as (
  select workbook, sheet, cells from wind_sheets
  where row_number = 3 and starts_with(trim(cells[1]), 'Date & Time')),
cols as (select workbook, sheet, unnest(range(1, len(cells) + 1)) as pos, unnest(cells) as text from hdr),
st as (
  select workbook, sheet,
    trim(case when suffix(text, ' Wind Dir V') then text[1:len(text) - 11] else text[1:len(text) - 13] end) as station,
    case when suffix(text, ' Wind Dir V') then pos end as dpos,
    case when suffix(text, ' Wind Speed V') then pos end as spos
  from cols where suffix(text, ' Wind Dir V') or suffix(text, ' Wind Speed V')),
stations as (select workbook, sheet, station, min(dpos) as dpos, min(spos) as spos from st group by all),
data as (
  select w.workbook, w.sheet, w.row_number, w.cells, trim(w.cells[1]) as t
  from wind_sheets w where w.row_number > 3 and (w.workbook, w.sheet) in (select (workbook, sheet) from hdr)),
parsed as (
  select *, regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', ['d', 'mo', 'y', 'h', 'mi']) as p
  from data where regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')),
ts as (
  select workbook, sheet, row_number, cells,
    case when p.h::int = 24 and p.mi::int = 0
           then try(make_timestamp(p.y::bigint, p.mo::bigint, p.d::bigint, 0, 0, 0)) + interval 1 day
         when p.h::int < 24 and p.mi::int < 60
           then try(make_timestamp(p.y::bigint, p.mo::bigint, p.d::bigint, p.h::bigint, p.mi::bigint, 0)) end
      as date_time
  from parsed)
select ts.workbook, ts.sheet, ts.row_number, s.station, ts.date_time,
  case when regexp_full_match(trim(ts.cells[s.dpos]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       then trim(ts.cells[s.dpos])::double end as wind_dir_deg,
  case when regexp_full_match(trim(ts.cells[s.spos]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       then trim(ts.cells[s.spos])::double end as wind_speed_m_sec
from ts join stations s on ts.workbook = s.workbook and ts.sheet = s.sheet
where ts.date_time is not null
"""

STATION_WIND_SERIES_SQL = f"""
with r as ({CLEAN_WIND_READINGS_SQL})
select date_time, wind_dir_deg, wind_speed_m_sec from r where lower(trim(station)) = 'riverlea south'
"""

WIND_SIX_HOUR_MEANS_SQL = f"""
with r as ({CLEAN_WIND_READINGS_SQL})
select station, to_timestamp(floor(epoch(date_time) / 21600) * 21600)::timestamp as bucket_start,
  count(*) as readings, avg(wind_dir_deg) as wind_dir_deg, avg(wind_speed_m_sec) as wind_speed_m_sec
from r group by all
"""

WIND_SHEET_COVERAGE_SQL = f"""
with r as ({CLEAN_WIND_READINGS_SQL}),
h as (
  select workbook, station, date_time, count(*) as n,
    count(*) filter (where wind_dir_deg is null) as bad_dir,
    count(*) filter (where wind_speed_m_sec is null) as bad_speed,
    date_time >= timestamp '2020-01-01' and date_time < timestamp '2021-01-01' as inyear,
    epoch(date_time) % 3600 = 0 as whole
  from r group by workbook, station, date_time)
select workbook, station, sum(n)::bigint as data_rows,
  count(*) filter (where inyear) as distinct_hours,
  8784 - count(*) filter (where inyear and whole) as missing_hours,
  count(*) filter (where inyear and whole and n >= 2) as repeated_hours,
  coalesce(sum(bad_dir) filter (where inyear), 0)::bigint as invalid_dir,
  coalesce(sum(bad_speed) filter (where inyear), 0)::bigint as invalid_speed
from h group by workbook, station
"""

HOURLY_WIND_ALL_REQUESTS_SQL = f"""
with s as ({STATION_WIND_SERIES_SQL}),
q as (select notification_number, creation_timestamp,
        to_timestamp(floor(epoch(creation_timestamp) / 3600) * 3600) as creation_hour, latitude, longitude
      from service_requests)
select q.notification_number, q.creation_timestamp, q.creation_hour, q.latitude, q.longitude,
  s.wind_dir_deg, s.wind_speed_m_sec
from q left join s on q.creation_hour = s.date_time::timestamptz
"""

REQUESTS_WITHOUT_WIND_SQL = f"""
with s as ({STATION_WIND_SERIES_SQL}),
h as (select date_time::timestamptz as h,
        count(*) filter (where wind_dir_deg is not null or wind_speed_m_sec is not null) as usable
      from s group by 1),
q as (select notification_number, to_timestamp(floor(epoch(creation_timestamp) / 3600) * 3600) as creation_hour
      from service_requests)
select q.notification_number, q.creation_hour,
  case when h.h is null then 'no reading' else 'invalid reading' end as reason
from q left join h on q.creation_hour = h.h
where h.h is null or h.usable = 0
"""

# Station whose readings enrich the requests, and the year the coverage report checks.
DEFAULT_STATION = "Riverlea South"
COVERAGE_YEAR = 2020


def clean_wind_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.clean_readings(tables.wind_sheets(spark, data_dir))


def wind_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique snake_case name for every column of the wind workbooks, beside its header."""
    return wind.column_names(tables.wind_sheets(spark, data_dir))


def rate_by_wind(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Requests per hour for each code and wind band (speed rounded down to whole m/s).

    Every code meets every band that has an hour; hours without a speed are left out. Wind
    speeds are bounded, so the few bands go through the driver.
    """
    hours = series.where(F.col("wind_speed_m_sec").isNotNull()).groupBy(F.col("date_time").alias("hour")).agg(
        F.floor(F.max("wind_speed_m_sec")).cast("int").alias("wind_band"))
    bands = hours.groupBy("wind_band").count().collect()
    table = F.array(*[F.struct(F.lit(b["wind_band"]).alias("wind_band"), F.lit(b["count"]).cast("long").alias("hours"))
                      for b in bands]).cast("array<struct<wind_band:int,hours:bigint>>")
    created = requests.select("code", floor_hours("creation_timestamp", 1).alias("hour"))
    counts = created.join(broadcast_counted(hours), "hour").groupBy(F.col("code").alias("_code"), F.col("wind_band").alias("_band")).count()
    pairs = requests.select("code").distinct().select("code", F.inline(table))
    joined = pairs.join(counts, pairs["code"].eqNullSafe(counts["_code"]) & (pairs["wind_band"] == counts["_band"]), "left")
    n = F.coalesce("count", F.lit(0)).cast("long")
    return joined.select("code", "wind_band", "hours", n.alias("requests"), (n / F.col("hours")).alias("requests_per_hour"))


def request_rate_by_wind(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Which request types grow with the wind, from the current state of every request."""
    return rate_by_wind(latest_request_state(spark, data_dir), station_wind_series(spark, data_dir, station))


def station_wind_series(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    return wind.station_series(clean_wind_readings(spark, data_dir), station)


def wind_six_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.six_hour_means(clean_wind_readings(spark, data_dir), ["station"])


def wind_circular_six_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.circular_six_hour_means(clean_wind_readings(spark, data_dir), ["station"])


def wind_sheet_coverage(spark: SparkSession, data_dir: str, year: int = COVERAGE_YEAR) -> DataFrame:
    return wind.coverage(clean_wind_readings(spark, data_dir), year)


def hourly_wind_all_requests(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    reqs = tables.requests(spark, data_dir).select("notification_number", "creation_timestamp", "latitude",
                                                   "longitude")
    j = wind.hourly_join(reqs, station_wind_series(spark, data_dir, station))
    return j.select("notification_number", "creation_timestamp", "creation_hour", "latitude", "longitude",
                    "wind_dir_deg", "wind_speed_m_sec")


def requests_without_wind(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Request rows whose creation hour has no reading, or only readings with both values null."""
    series = station_wind_series(spark, data_dir, station)
    per_hour = series.groupBy(F.col("date_time").alias("__h")).agg(
        F.count_if(F.col("wind_dir_deg").isNotNull() | F.col("wind_speed_m_sec").isNotNull()).alias("usable"))
    per_hour = broadcast_counted(per_hour)
    reqs = tables.requests(spark, data_dir).select("notification_number", "creation_timestamp")
    e = reqs.withColumn("creation_hour", floor_hours("creation_timestamp", 1))
    j = e.join(per_hour, e["creation_hour"] == per_hour["__h"], "left")
    reason = F.when(F.col("__h").isNull(), F.lit("no reading")).when(F.col("usable") == 0, F.lit("invalid reading"))
    return j.select("notification_number", "creation_hour", reason.alias("reason")).where(F.col("reason").isNotNull())


def catchment_hourly_wind(spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBURB,
                          limit: int = DEFAULT_LIMIT_SECONDS, station: str = DEFAULT_STATION) -> DataFrame:
    sub = catchment_subsample(spark, data_dir, name, limit)
    j = wind.hourly_join(sub, station_wind_series(spark, data_dir, station))
    cols = list(REQUEST_COLUMNS)
    cols.insert(3, "creation_hour")
    return j.select(*cols, "wind_dir_deg", "wind_speed_m_sec")
