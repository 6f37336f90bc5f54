"""Scalar expressions against printed golden values and hand-worked edge cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbangrid.functions import geo
from urbangrid.functions import h3
from urbangrid.functions.h3 import h3_cell, h3_parent
from urbangrid.functions.pseudonym import pseudonym
from urbangrid.functions.text import CHART_LABEL_REPLACEMENTS, MAP_LABEL_REPLACEMENTS, replace_all
from urbangrid.functions.timeparts import duration_seconds, floor_hours, hours_half_even, parse_day_first, parse_decimal
from urbangrid.operators.privacy import with_snapped_point

GOLDEN_CELLS = [
    (-33.85943, 18.67784, "88ad361801fffff"), (-33.85570, 18.66877, "88ad361803fffff"),
    (-33.85526, 18.68596, "88ad361805fffff"), (-33.85153, 18.67688, "88ad361807fffff"),
    (-33.86732, 18.67881, "88ad361809fffff"), (-33.86359, 18.66973, "88ad36180bfffff"),
    (-33.86316, 18.68692, "88ad36180dfffff"), (-33.85613, 18.65158, "88ad361811fffff"),
    (-33.85239, 18.64250, "88ad361813fffff"), (-33.85196, 18.65969, "88ad361815fffff"),
    (-33.87284, 18.52249, "88ad360225fffff"), (-34.07892, 18.84894, "88ad36d5e1fffff"),
    (-33.91779, 18.63875, "88ad361127fffff"), (-33.91723, 18.63590, "88ad361ac9fffff"),
]


def test_h3_golden_cells(spark):
    rows = GOLDEN_CELLS + [(float("nan"), 18.5, None), (None, 18.5, None), (95.0, 18.5, None)]
    df = spark.createDataFrame(rows, "lat double, lon double, expected string")
    got = df.select("expected", h3_cell("lat", "lon", 8).alias("h")).collect()
    assert [r.h for r in got] == [r.expected for r in got]


@pytest.mark.parametrize("lat, lon, res, cell", [
    (37.3615593, -122.0553238, 5, "85283473fffffff"), (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.769377, -122.388903, 9, "89283082e73ffff"), (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (20.0, 123.0, 2, "824b9ffffffffff"), (0.0, 0.0, 0, "8075fffffffffff"), (0.0, 0.0, 15, "8f754e64992d6d8"),
])
def test_h3_published_example_cells_on_other_faces(lat, lon, res, cell):
    assert format(int(h3.cells_numpy(np.array([lat]), np.array([lon]), res)[0]), "015x") == cell


def _globe(n):
    v = np.random.default_rng(5).normal(size=(n, 3))
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def test_h3_covers_the_globe_with_the_standard_number_of_cells():
    p = _globe(100_000)
    lat, lon = np.degrees(np.arcsin(p[:, 2])), np.degrees(np.arctan2(p[:, 1], p[:, 0]))
    for res in (0, 1):
        assert len(np.unique(h3.cells_numpy(lat, lon, res))) == 2 + 120 * 7 ** res


def test_h3_cells_agree_where_two_faces_meet():
    """A point on the edge between two faces has one cell, whichever face it is seen from."""
    p, centres = _globe(50_000), h3._GRID.centre
    face = np.argsort(-(p @ centres.T), axis=1)
    across = centres[face[:, 0]] - centres[face[:, 1]]
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    p -= np.sum(p * across, axis=1, keepdims=True) * across
    p /= np.linalg.norm(p, axis=1, keepdims=True)
    # At even resolutions some sides of cells run along the edge, which leaves exact ties.
    for res in (1, 3, 7):
        assert np.array_equal(h3._face_cells(p, face[:, 0], res), h3._face_cells(p, face[:, 1], res))



def test_h3_parent(spark):
    df = spark.createDataFrame([("89ad361801bffff",), ("8aacc6000d5ffff",)], "c string")
    got = [r.p for r in df.select(h3_parent("c", 8).alias("p")).collect()]
    assert got == ["88ad361801fffff", "88acc6000dfffff"]


def test_pseudonym_golden(spark):
    df = spark.createDataFrame([("000400599738",), ("000400579973",), ("000400586906",), ("400599738",),
                                ("abc",), (None,)], "n string")
    got = [r.h for r in df.select(pseudonym("n").alias("h")).collect()]
    assert got == ["19256fa5", "8f7c410f", "3969ab67", "19256fa5", None, None]


def test_pseudonym_large_ids_use_exact_digits(spark):
    # 999999999999 squared is above 2^63; the double's exact value is printed in full.
    n = 999999999999
    exact = int(float(n) * float(n))
    from urbangrid.functions.pseudonym import whole_decimal
    df = spark.createDataFrame([(float(n),)], "d double")
    got = df.select(whole_decimal(F.col("d") * F.col("d")).alias("s")).collect()[0].s
    assert got == str(exact)


def test_utm_and_snap_golden(spark):
    df = spark.createDataFrame([(18.63875, -33.91779)], "lon double, lat double")
    u = geo.with_utm(df, "lon", "lat", "e", "n").collect()[0]
    assert abs(u.e - 281710.34) < 0.01 and abs(u.n - 6244448.48) < 0.01
    s = with_snapped_point(df, "p", "lat", "lon").collect()[0].p
    assert round(s.x, 5) == 18.63649 and round(s.y, 5) == -33.91728


def test_utm_round_trip_within_a_millimetre(spark):
    pts = [(18.4 + i * 0.013, -34.1 + i * 0.011) for i in range(20)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    df = geo.with_utm(df, "lon", "lat", "e", "n")
    df = geo.with_utm_inverse(df, "e", "n", "lon2", "lat2")
    df = geo.with_utm(df, "lon2", "lat2", "e2", "n2")
    for r in df.collect():
        assert abs(r.e - r.e2) < 1e-3 and abs(r.n - r.n2) < 1e-3


def test_mercator_round_trip(spark):
    df = spark.createDataFrame([(18.5, -34.0)], "lon double, lat double")
    r = df.select(geo.mercator_lon(geo.mercator_x("lon")).alias("lo"),
                  geo.mercator_lat(geo.mercator_y("lat")).alias("la")).collect()[0]
    assert math.isclose(r.lo, 18.5, abs_tol=1e-12) and math.isclose(r.la, -34.0, abs_tol=1e-12)


def test_time_buckets_and_durations(spark):
    rows = [(dt.datetime(2020, 12, 4, 7, 17, 13), dt.datetime(2021, 2, 22, 5, 54, 4)),
            (dt.datetime(2020, 9, 25, 12, 7, 32), dt.datetime(2021, 2, 4, 11, 40, 12)),
            (dt.datetime(2020, 1, 1, 6, 0, 0), dt.datetime(2020, 1, 1, 6, 30, 0)),
            (dt.datetime(2020, 1, 1, 0, 0, 0), dt.datetime(2020, 1, 1, 1, 30, 0)),
            (dt.datetime(2020, 1, 1, 0, 0, 0), dt.datetime(2020, 1, 1, 2, 30, 0)),
            (dt.datetime(2020, 1, 1, 0, 0, 36), dt.datetime(2020, 1, 1, 0, 0, 0)),
            (dt.datetime(2020, 1, 1, 0, 0, 0), None)]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = df.select(floor_hours("a", 1).alias("h"), floor_hours("a", 6).alias("h6"),
                    hours_half_even(duration_seconds("a", "b")).alias("d"),
                    duration_seconds("a", "b").alias("s")).collect()
    assert got[0].h == dt.datetime(2020, 12, 4, 7) and got[0].h6 == dt.datetime(2020, 12, 4, 6)
    assert [r.d for r in got] == [1919, 3168, 0, 2, 2, 0, None]
    assert got[2].h6 == dt.datetime(2020, 1, 1, 6)
    assert got[5].s == -36


def test_parse_day_first(spark):
    rows = [("01/01/2020 00:00",), ("1/2/2020 7:05",), (" 31/12/2020 24:00 ",), ("31/02/2020 10:00",),
            ("Minimum",), ("",), (None,), ("01/01/2020 24:30",), ("01/01/2020 25:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.d for r in df.select(parse_day_first("t").alias("d")).collect()]
    assert got == [dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1, 7, 5), dt.datetime(2021, 1, 1), None, None,
                   None, None, None, None]


def test_parse_decimal(spark):
    rows = [("72.5",), (" 4 ",), ("NoData",), ("<Samp",), ("",), (None,), ("-1.5",), (".5",), ("1e3",), ("NaN",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [72.5, 4.0, None, None, None, None, -1.5, 0.5, None, None]


def test_label_replacements(spark):
    df = spark.createDataFrame([("WATER AND SANITATION",), ("CORPORATE SERVICES AND MANAGEMENT",),
                                ("COMMUNITY SERVICES AND HEALTH",), (None,)], "d string")
    got = df.select(replace_all("d", MAP_LABEL_REPLACEMENTS).alias("m"),
                    replace_all("d", CHART_LABEL_REPLACEMENTS).alias("c")).collect()
    assert [r.m for r in got] == ["WATER & SANITATION", "CORPORATE SERVICES & MAN", "COMMUNITY SERVICES & HEALTH",
                                  None]
    assert [r.c for r in got] == ["WATER AND SANITATION", "CORPORATE SERVICES AND MAN", "COMM SERV & HEALTH", None]


def test_pseudonyms_of_numbers_that_are_too_long_fail(spark):
    df = spark.createDataFrame([("9" * 17,), ("9" * 30,)], "n string")
    assert len(df.where("length(n) = 17").select(pseudonym("n").alias("h")).first().h) == 8
    with pytest.raises(Exception, match="too long"):
        df.select(pseudonym("n")).collect()
