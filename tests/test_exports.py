"""Exports and their changes, cells carried over, backlog, wind rates, rare values, header names, text in CSV."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from urbangrid.operators import requests
from urbangrid.operators import wind as wind_ops
from urbangrid.operators.privacy import suppress_rare
from urbangrid.operators.relational import snake_case_names
from urbangrid.operators.requests import daily_backlog, export_changes
from urbangrid.plans import catchment, cells, hexlayer, wind
from urbangrid.plans.requests import latest_request_state
from urbangrid.schemas import REQUEST_COLUMNS, REQUESTS
from urbangrid.sources import tables
from urbangrid.sources.csv_requests import read_requests_csv, write_requests_csv


def _requests(spark, rows):
    """Made-up requests with only some columns set."""
    return spark.createDataFrame([tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows], REQUESTS)


def _utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_export_changes(spark):
    nan = float("nan")
    old = _requests(spark, [{"notification_number": "1", "latitude": nan}, {"notification_number": "2", "code": "a"},
                            {"notification_number": "3"}, {"notification_number": None, "code": "x"}])
    new = _requests(spark, [{"notification_number": "1", "latitude": nan}, {"notification_number": "2", "code": "A", "latitude": 1.0},
                            {"notification_number": "4"}, {"notification_number": None, "code": "x"}])
    got = {(r[0], r[1], tuple(r[2])) for r in export_changes(old, new).collect()}
    assert got == {("2", "changed", ("code", "latitude")), ("3", "removed", ()), ("4", "added", ())}
    swapped = {(r[0], r[1]) for r in export_changes(new, old).collect()}
    assert swapped == {("2", "changed"), ("3", "added"), ("4", "removed")}
    assert export_changes(old, old).isEmpty()


def test_carried_over_cells_equal_a_full_assignment(spark, small_dir):
    reqs = tables.requests(spark, small_dir)
    layer = hexlayer.resolution_cells(tables.hex_features(spark, small_dir), 8)
    full = cells.assign_cells(reqs, layer)
    earlier = full.where(F.col("creation_timestamp") < F.lit(_utc(2020, 9, 1)))
    got = cells.index_new_export(reqs, earlier, layer)
    assert got.drop("carried_over").exceptAll(full).isEmpty() and got.count() == full.count()
    assert got.where("carried_over").count() >= earlier.count() > 0
    assert not got.where("not carried_over").isEmpty()


def test_daily_backlog_matches_a_plain_count(spark, small_dir):
    state = latest_request_state(spark, small_dir)
    got = defaultdict(dict)
    for r in daily_backlog(state, 2020).collect():
        got[r.directorate][r.day] = (r.opened, r.closed, r.backlog)
    rows = state.select("directorate", F.unix_micros("creation_timestamp"), F.unix_micros("completion_timestamp")).collect()
    assert set(got) == {r[0] for r in rows}
    for group, days in got.items():
        assert len(days) == 366
        spans = [(c, None if d is None else max(c, d)) for g, c, d in rows if g == group and c is not None]
        for day in (dt.date(2020, 1, 1), dt.date(2020, 6, 30), dt.date(2020, 12, 31)):
            a = (day - dt.date(1970, 1, 1)).days * 86400 * 10 ** 6
            b = a + 86400 * 10 ** 6
            assert days[day] == (sum(a <= c < b for c, _ in spans), sum(d is not None and a <= d < b for _, d in spans),
                                 sum(c < b and (d is None or d >= b) for c, d in spans))


def test_request_rate_by_wind(spark):
    reqs = _requests(spark, [{"code": c, "creation_timestamp": _utc(2020, 1, 1, h, 30)} for c, h in (("a", 1), ("a", 2), (None, 2), ("b", 5))])
    series = spark.createDataFrame([(_utc(2020, 1, 1, 1), 2.9), (_utc(2020, 1, 1, 2), 1.0), (_utc(2020, 1, 1, 2), 2.1), (_utc(2020, 1, 1, 3), 7.0),
                                    (_utc(2020, 1, 1, 5), None)], "date_time timestamp, wind_speed_m_sec double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in wind.rate_by_wind(reqs, series).collect()}
    assert got == {("a", 2): (2, 2, 1.0), ("a", 7): (1, 0, 0.0), ("b", 2): (2, 0, 0.0), ("b", 7): (1, 0, 0.0),
                   (None, 2): (2, 1, 0.5), (None, 7): (1, 0, 0.0)}
    assert wind.rate_by_wind(reqs, series.limit(0)).isEmpty()


def test_rare_values_are_suppressed(spark):
    df = spark.createDataFrame([("p", "x", "m"), ("p", "x", "n"), ("q", "y", "n"), (None, "y", None), (None, "z", "m")], "hash_id string, a string, b string")
    got = sorted(suppress_rare(df, ["a", "b"]).collect(), key=str)
    assert got == sorted([("p", "Other", "m"), ("p", "Other", "n"), ("q", "y", "n"), (None, "y", None), (None, "Other", "m")], key=str)


def test_header_names(spark, small_dir):
    names = snake_case_names(["Date & Time", "dateTime", "Café PM10", None, "", "2nd", "a", "a", "a_2", "a"])
    assert names == ["date_time", "date_time_2", "cafe_pm10", "x", "x_2", "x2nd", "a", "a_2", "a_2_2", "a_3"]
    assert snake_case_names(names) == names
    got = wind_ops.column_names(tables.wind_sheets(spark, small_dir))
    assert got.count() == got.select("workbook", "sheet", "column_name").distinct().count() > 0


def test_csv_keeps_odd_text(spark, tmp_path):
    texts = [' padded ', 'a "quoted", part', 'two\nlines', 'carriage\r\nreturn', '"', 'back\\slash', "\ttab", "back\\", None]
    df = _requests(spark, [{"notification_number": str(i), "branch": t} for i, t in enumerate(texts)])
    for i, token in enumerate(("NA", "")):
        out = str(tmp_path / f"odd{i}")
        write_requests_csv(df, out, null_token=token)
        assert {r.notification_number: r.branch for r in read_requests_csv(spark, out).collect()} == {str(k): t for k, t in enumerate(texts)}


def test_requests_in_a_region_with_a_hole(spark):
    ring = lambda a, b: [(a, a), (b, a), (b, b), (a, b), (a, a)]
    region = spark.createDataFrame([([[ring(0.0, 4.0), ring(1.0, 2.0)], [ring(6.0, 7.0)]],)], "geometry array<array<array<struct<x:double,y:double>>>>")
    spots = {"in": 3.0, "hole": 1.5, "between": 5.0, "second": 6.5, "none": None}
    reqs = _requests(spark, [{"notification_number": k, "latitude": v, "longitude": v} for k, v in spots.items()])
    assert {r.notification_number for r in catchment.requests_in_region(reqs, region).collect()} == {"in", "second"}
    assert catchment.requests_in_region(reqs, region.limit(0)).isEmpty()


def test_only_changed_requests_are_compared_by_column(spark, small_dir, monkeypatch):
    later = latest_request_state(spark, small_dir)
    number = F.col("notification_number")
    earlier = later.where(~number.endswith("1")).withColumn("code", F.when(number.endswith("22"), "other").otherwise(F.col("code")))
    sent = []
    real = requests.broadcast_counted
    monkeypatch.setattr(requests, "broadcast_counted", lambda df, **k: sent.append(df.count()) or real(df, **k))
    got = {r.notification_number: (r.change, r.changed_columns) for r in requests.export_changes(earlier, later).collect()}
    numbers = [r[0] for r in later.select(number).collect()]
    changed = {n: ("changed", ["code"]) for n in numbers if n.endswith("22")}
    assert got == changed | {n: ("added", []) for n in numbers if n.endswith("1")}
    assert sent == [len(changed)] and changed
