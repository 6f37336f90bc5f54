"""Station wind workbooks: from raw sheet rows to typed hourly readings and 6-hour means.

A data sheet is recognised by its header row; each header cell ending in the direction
or speed suffix names a station, and a station's two columns are paired by name.
Header positions are a table of a few rows per sheet joined to the data rows, so all
stations of all workbooks are read in one pass.
"""

from __future__ import annotations


from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators import relational
from urbangrid.operators.sizing import broadcast_counted
from urbangrid.functions.timeparts import floor_hours, parse_day_first, parse_decimal

# Header text of the first column of a data sheet, the header row, and the station suffixes.
TIME_HEADER = "Date & Time"
HEADER_ROW = 3
DIR_SUFFIX = " Wind Dir V"
SPEED_SUFFIX = " Wind Speed V"


def header_rows(rows: DataFrame) -> DataFrame:
    """The header row of every data sheet."""
    return rows.where((F.col("row_number") == HEADER_ROW) & F.trim(F.get(F.col("cells"), 0)).startswith(TIME_HEADER))


def column_names(rows: DataFrame) -> DataFrame:
    """workbook, sheet, position (from 1), header and column_name of every column of the data sheets.

    Names are unique within a sheet, so a sheet can be loaded as a table under them.
    """
    cloudpickle.register_pickle_by_value(relational)  # executors need not have the package
    named = F.udf(relational.snake_case_names, "array<string>")
    head = header_rows(rows).select("workbook", "sheet", "cells").distinct()
    pairs = head.select("workbook", "sheet", F.posexplode(F.arrays_zip(F.col("cells").alias("header"), named("cells").alias("name"))))
    return pairs.select("workbook", "sheet", (F.col("pos") + 1).alias("position"), F.col("col.header").alias("header"),
                        F.col("col.name").alias("column_name"))


def station_columns(rows: DataFrame) -> DataFrame:
    """workbook, sheet, station, dir_pos, speed_pos (1-based cell positions; null if absent)."""
    cells = header_rows(rows).select("workbook", "sheet", F.posexplode("cells").alias("pos", "text"))
    is_dir = F.col("text").endswith(DIR_SUFFIX)
    is_speed = F.col("text").endswith(SPEED_SUFFIX)
    name = F.when(is_dir, F.trim(F.expr(f"substring(text, 1, length(text) - {len(DIR_SUFFIX)})"))).when(
        is_speed, F.trim(F.expr(f"substring(text, 1, length(text) - {len(SPEED_SUFFIX)})")))
    tagged = cells.where(is_dir | is_speed).select(
        "workbook", "sheet", name.alias("station"),
        F.when(is_dir, F.col("pos") + 1).alias("dpos"), F.when(is_speed, F.col("pos") + 1).alias("spos"))
    return tagged.groupBy("workbook", "sheet", "station").agg(
        F.min("dpos").alias("dir_pos"), F.min("spos").alias("speed_pos"))


def clean_readings(rows: DataFrame) -> DataFrame:
    """One row per (workbook, sheet, row_number, station) of every data row.

    Columns: workbook, sheet, row_number, station, date_time, wind_dir_deg, wind_speed_m_sec.
    Rows after the header whose first cell is not a day-first time are dropped; values
    that are not decimal numbers (codes, empty, missing cells) are NULL.
    """
    stations = station_columns(rows)
    data = rows.where(F.col("row_number") > HEADER_ROW).select(
        "workbook", "sheet", "row_number", "cells",
        parse_day_first(F.get(F.col("cells"), 0)).alias("date_time"))
    data = data.where(F.col("date_time").isNotNull())
    # One row per station column pair of each sheet header. Its size grows with the number
    # of workbooks, so Spark's runtime size check picks the join: a broadcast while the
    # header table is small, else a shuffle on (workbook, sheet), one year of rows per sheet.
    j = data.join(stations, ["workbook", "sheet"])
    def val(pos: Column) -> Column:
        return parse_decimal(F.when(pos.isNotNull(), F.try_element_at(F.col("cells"), pos)))

    return j.select("workbook", "sheet", "row_number", "station", "date_time",
                    val(F.col("dir_pos")).alias("wind_dir_deg"), val(F.col("speed_pos")).alias("wind_speed_m_sec"))


def station_series(readings: DataFrame, station: str) -> DataFrame:
    """date_time, wind_dir_deg, wind_speed_m_sec of one station (case and outer spaces ignored)."""
    key = station.strip().lower()
    return readings.where(F.lower(F.trim(F.col("station"))) == key).select(
        "date_time", "wind_dir_deg", "wind_speed_m_sec")


def six_hour_means(readings: DataFrame, keys: list[str], hours: int = 6) -> DataFrame:
    """Per keys and bucket_start: readings, arithmetic means of non-null direction and speed."""
    b = floor_hours("date_time", hours).alias("bucket_start")
    return readings.groupBy(*keys, b).agg(
        F.count("*").alias("readings"),
        F.avg("wind_dir_deg").alias("wind_dir_deg"),
        F.avg("wind_speed_m_sec").alias("wind_speed_m_sec"))


def circular_six_hour_means(readings: DataFrame, keys: list[str], hours: int = 6) -> DataFrame:
    """Per keys and bucket_start: direction of the mean unit vector, mean speed."""
    b = floor_hours("date_time", hours).alias("bucket_start")
    rad = F.radians("wind_dir_deg")
    g = readings.groupBy(*keys, b).agg(
        F.avg(F.sin(rad)).alias("s"), F.avg(F.cos(rad)).alias("c"),
        F.avg("wind_speed_m_sec").alias("wind_speed_m_sec"))
    length = F.sqrt(F.col("s") * F.col("s") + F.col("c") * F.col("c"))
    deg = F.pmod(F.degrees(F.atan2(F.col("s"), F.col("c"))), F.lit(360.0))
    return g.select(*keys, "bucket_start",
                    F.when(F.col("s").isNotNull() & (length >= 1e-9), deg).alias("wind_dir_deg"),
                    "wind_speed_m_sec")


def coverage(readings: DataFrame, year: int) -> DataFrame:
    """Per workbook and station: data rows, distinct, missing and repeated hours, invalid values."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    hours_in_year = int(round((366 if (year % 4 == 0 and year % 100 != 0) or year % 400 == 0 else 365) * 24))
    inyear = (F.col("date_time") >= start) & (F.col("date_time") < end)
    whole_hour = F.pmod(F.unix_micros("date_time"), F.lit(3600 * 1000 * 1000)) == 0
    per_hour = readings.groupBy("workbook", "station", "date_time").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("wind_dir_deg").isNull()).alias("bad_dir"),
        F.count_if(F.col("wind_speed_m_sec").isNull()).alias("bad_speed"))
    agg = per_hour.groupBy("workbook", "station").agg(
        F.sum("n").cast("long").alias("data_rows"),
        F.count_if(inyear).cast("long").alias("distinct_hours"),
        F.count_if(inyear & whole_hour).cast("long").alias("__filled"),
        F.count_if(inyear & whole_hour & (F.col("n") >= 2)).cast("long").alias("repeated_hours"),
        F.sum(F.when(inyear, F.col("bad_dir")).otherwise(0)).cast("long").alias("invalid_dir"),
        F.sum(F.when(inyear, F.col("bad_speed")).otherwise(0)).cast("long").alias("invalid_speed"))
    return agg.select("workbook", "station", "data_rows", "distinct_hours",
                      (F.lit(hours_in_year) - F.col("__filled")).cast("long").alias("missing_hours"),
                      "repeated_hours", "invalid_dir", "invalid_speed")


def hourly_join(events: DataFrame, series: DataFrame, ts: str = "creation_timestamp",
                hour_col: str = "creation_hour") -> DataFrame:
    """Add the event's hour and every reading of exactly that hour (none: one row of NULLs).

    Not an as-of join: a missing hour never borrows a neighbour. The series is one row
    per station hour; it is counted and broadcast if small, so that the events are not shuffled.
    """
    s = broadcast_counted(series.select(F.col("date_time").alias("__h"), "wind_dir_deg", "wind_speed_m_sec"))
    e = events.withColumn(hour_col, floor_hours(ts, 1))
    return e.join(s, e[hour_col] == s["__h"], "left").drop("__h")


