"""Operators against brute-force Python versions on small tables built here, odd rows included."""

import datetime as dt
import heapq
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbangrid.functions import polygon as poly
from urbangrid.operators import spatial_join as sj
from urbangrid.operators.nearest import nearest
from urbangrid.operators.paths import bounded_travel_times
from urbangrid.operators.polygons import clean_region, self_crossing_rings
from urbangrid.operators.summary import box_stats, count_bin, dominant
from urbangrid.operators.wind import clean_readings, coverage, six_hour_means, circular_six_hour_means
from urbangrid.plans.requests import dedupe_request_rows, latest_request_state


def _inside(px, py, ring):
    n, c = len(ring), False
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            c = not c
    return c


def _hexagon(cx, cy, r):
    return [[cx + r * math.cos(math.pi / 3 * k + 0.3), cy + r * math.sin(math.pi / 3 * k + 0.3)] for k in range(7)]


def test_point_in_polygon_matches_brute_force(spark):
    rnd = random.Random(7)
    polys = [(f"c{i:03d}", [_hexagon(rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0.3, 1.5))])
             for i in range(60)]
    # A concave polygon with a hole, to exercise even-odd over rings.
    polys.append(("zz", [[[2.0, 2.0], [8.0, 2.0], [8.0, 8.0], [5.0, 4.0], [2.0, 8.0], [2.0, 2.0]],
                         [[3.0, 3.0], [4.0, 3.0], [4.0, 3.5], [3.0, 3.0]]]))
    pts = [(i, rnd.uniform(-1, 11), rnd.uniform(-1, 11)) for i in range(3000)]
    pts += [(9000, None, 5.0), (9001, float("nan"), 5.0), (9002, 3.5, 3.2)]
    pdf = spark.createDataFrame(polys, "id string, rings array<array<array<double>>>")
    rings = poly.pairs_rings_to_part(F.col("rings"))
    shapes = pdf.select("id", poly.rings_bbox(rings).alias("bbox"),
                        F.flatten(F.transform(rings, poly.ring_edges)).alias("shape"))
    for cell in (0.25, 1.0, 3.0):
        index = sj.grid_index(shapes, "id", "shape", "bbox", cell)
        df = spark.createDataFrame(pts, "k long, x double, y double")
        got = sj.locate(df, index, F.col("x"), F.col("y"), cell, poly.inside_edges, "found").collect()
        assert len(got) == len(pts)
        for r in got:
            if r.x is None or r.y is None or math.isnan(r.x):
                assert r.found == []
                continue
            want = sorted(pid for pid, rr in polys
                          if sum(_inside(r.x, r.y, ring) for ring in rr) % 2 == 1)
            assert r.found == want, (r.k, r.x, r.y)


def test_point_in_polygon_plan_has_no_nested_loop(spark):
    pdf = spark.createDataFrame([("a", [_hexagon(1, 1, 1)])], "id string, rings array<array<array<double>>>")
    rings = poly.pairs_rings_to_part(F.col("rings"))
    shapes = pdf.select("id", poly.rings_bbox(rings).alias("bbox"),
                        F.flatten(F.transform(rings, poly.ring_edges)).alias("shape"))
    index = sj.grid_index(shapes, "id", "shape", "bbox", 1.0)
    df = spark.range(10).select(F.col("id").cast("double").alias("x"), F.lit(1.0).alias("y"))
    out = sj.locate(df, index, F.col("x"), F.col("y"), 1.0, poly.inside_edges, "f", broadcast_bytes=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("limit", [0, 1 << 28])
def test_nearest_matches_brute_force(spark, limit):
    """Also when nothing may be broadcast, with many points at one place far from every target."""
    rnd = random.Random(3)
    ref = [(100 + i, rnd.uniform(0, 1000), rnd.uniform(0, 1000)) for i in range(200)]
    ref.append((999, ref[0][1], ref[0][2]))  # an exact tie: the smaller id must win
    pts = [(i, rnd.uniform(-3000, 4000), rnd.uniform(-3000, 4000)) for i in range(1500)]
    pts += [(5000, None, 1.0), (5001, ref[5][1], ref[5][2])]
    pts += [(6000 + i, -90000.0, 70000.0) for i in range(800)]
    rdf = spark.createDataFrame(ref, "id long, x double, y double")
    pdf = spark.createDataFrame(pts, "k long, x double, y double")
    got = nearest(pdf, rdf, F.col("x"), F.col("y"), "nid", "dist", limit=limit).collect()
    assert len(got) == len(pts)
    for r in got:
        if r.x is None:
            assert r.nid is None
            continue
        best = min(((rx - r.x) ** 2 + (ry - r.y) ** 2, rid) for rid, rx, ry in ref)
        assert r.nid == best[1]
        assert math.isclose(r.dist, math.sqrt(best[0]), rel_tol=1e-12, abs_tol=1e-9)


def _dijkstra(adj, src, limit):
    dist = {src: 0}
    pq = [(0, src)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist.get(u, 1 << 60):
            continue
        for v, w in adj.get(u, []):
            nd = d + w
            if nd <= limit and nd < dist.get(v, 1 << 60):
                dist[v] = nd
                heapq.heappush(pq, (nd, v))
    return dist


def test_bounded_travel_times_match_dijkstra(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 81))
    edges = []
    for _ in range(260):
        a, b = rnd.choice(nodes), rnd.choice(nodes)
        edges.append((a, b, rnd.randint(1, 25)))
    edges.append((1, 2, 3))
    edges.append((1, 2, 9))  # parallel segment of another cost
    edges.append((1, 999, 1))  # end missing from the node table: ignored
    adj = {}
    for a, b, w in edges:
        if b in nodes and a in nodes:
            adj.setdefault(a, []).append((b, w))
    e = spark.createDataFrame(edges, "src long, dst long, cost int")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    sources = spark.createDataFrame([("s1", 1), ("s2", 40)], "source string, node long")
    got = bounded_travel_times(sources, e, 60, n).collect()
    have = {(r.source, r.node): r.cost for r in got}
    want = {}
    for s, origin in (("s1", 1), ("s2", 40)):
        for node, d in _dijkstra(adj, origin, 60).items():
            want[(s, node)] = d
    assert have == want


def test_box_stats_match_numpy(spark):
    rnd = random.Random(5)
    rows = []
    for lab in ("A", "B", None):
        for _ in range(rnd.randint(5, 60)):
            rows.append((lab, rnd.choice([None, -1, 0, 1, 2, 3, 5, 8, 13, 400, 9000])))
    rows.append(("C", None))
    df = spark.createDataFrame(rows, "lab string, h long")
    per = df.groupBy("lab", "h").agg(F.count("*").alias("w")).withColumn(
        "v", F.when(F.col("h") > 0, F.log(F.col("h").cast("double"))))
    got = {r.lab: r for r in box_stats(per, "lab", "v", "w").collect()}
    for lab in ("A", "B", None, "C"):
        hs = [h for lb, h in rows if lb == lab]
        v = np.array(sorted(math.log(h) for h in hs if h is not None and h > 0))
        r = got[lab]
        assert r.n_rows == len(hs) and r.n_dropped == len(hs) - len(v)
        if len(v) == 0:
            assert r.q1 is None and r.lower_whisker is None
            continue
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        assert math.isclose(r.q1, q1, abs_tol=1e-9) and math.isclose(r.median, med, abs_tol=1e-9)
        lo = v[v >= q1 - 1.5 * (q3 - q1)].min()
        hi = v[v <= q3 + 1.5 * (q3 - q1)].max()
        assert math.isclose(r.lower_whisker, lo) and math.isclose(r.upper_whisker, hi)
        assert r.n_outliers == int(((v < lo) | (v > hi)).sum())


def test_dominant_ties_and_null_category(spark):
    rows = [("g1", "B", 5), ("g1", "A", 5), ("g1", None, 5), ("g2", None, 7), ("g2", "Z", 3), (None, "Q", 1)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    got = {r.g: r.c for r in dominant(df, "g", "c", "n").collect()}
    assert got == {"g1": "A", "g2": None, None: "Q"}


def test_count_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0, 19, 20, 99, 100, 499, 500, 1999, 2000, 4000, 4001, None, -1)],
                               "n long")
    got = [r.b for r in df.select(count_bin(F.col("n")).alias("b")).collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, None, None, None]


def _sheet_rows():
    # Made-up workbook rows for the test: preamble, header, data with codes, a 24:00, a
    # repeated hour, a footer and a notes sheet.
    hdr = ["Date & Time", "Alpha Wind Dir V", "Alpha Wind Speed V", "Beta Wind Speed V", "Beta Wind Dir V"]
    rows = [("w.ods", "Wind", 1, ["Preamble", "", ""]), ("w.ods", "Wind", 2, ["Period", ""]),
            ("w.ods", "Wind", 3, hdr),
            ("w.ods", "Wind", 4, ["01/01/2020 00:00", "350", "2.5", "1.0", "10"]),
            ("w.ods", "Wind", 5, ["01/01/2020 01:00", "10", "NoData", "", "Calib"]),
            ("w.ods", "Wind", 6, ["1/1/2020 1:00", "20", "3.5", "2.0"]),
            ("w.ods", "Wind", 7, ["31/12/2019 24:00", "30", "1.5", "x", "5"]),
            ("w.ods", "Wind", 8, ["01/01/2020 06:00", "Down", "InVld", "<Samp", ""]),
            ("w.ods", "Wind", 9, ["Minimum", "see summary", "see summary"]),
            ("w.ods", "Notes", 3, ["Date & Time? no", "x"]),
            ("w.ods", "Notes", 4, ["01/01/2020 00:00", "1", "1"])]
    return rows


def test_clean_wind_readings(spark):
    df = spark.createDataFrame(_sheet_rows(), "workbook string, sheet string, row_number int, cells array<string>")
    got = {(r.row_number, r.station): (r.date_time, r.wind_dir_deg, r.wind_speed_m_sec)
           for r in clean_readings(df).collect()}
    assert len(got) == 10
    assert got[(4, "Alpha")] == (dt.datetime(2020, 1, 1, 0), 350.0, 2.5)
    assert got[(4, "Beta")] == (dt.datetime(2020, 1, 1, 0), 10.0, 1.0)
    assert got[(5, "Alpha")] == (dt.datetime(2020, 1, 1, 1), 10.0, None)
    assert got[(6, "Beta")] == (dt.datetime(2020, 1, 1, 1), None, 2.0)
    assert got[(7, "Alpha")][0] == dt.datetime(2020, 1, 1, 0)
    assert got[(8, "Alpha")] == (dt.datetime(2020, 1, 1, 6), None, None)


def test_six_hour_means_linear_and_circular(spark):
    df = spark.createDataFrame(_sheet_rows(), "workbook string, sheet string, row_number int, cells array<string>")
    r = clean_readings(df)
    lin = {(x.station, x.bucket_start): x for x in six_hour_means(r, ["station"]).collect()}
    a0 = lin[("Alpha", dt.datetime(2020, 1, 1, 0))]
    assert a0.readings == 4 and math.isclose(a0.wind_dir_deg, (350 + 10 + 20 + 30) / 4)
    assert math.isclose(a0.wind_speed_m_sec, (2.5 + 3.5 + 1.5) / 3)
    a6 = lin[("Alpha", dt.datetime(2020, 1, 1, 6))]
    assert a6.wind_dir_deg is None and a6.wind_speed_m_sec is None
    circ = {(x.station, x.bucket_start): x for x in circular_six_hour_means(r, ["station"]).collect()}
    beta = circ[("Beta", dt.datetime(2020, 1, 1, 0))]
    assert math.isclose(beta.wind_dir_deg, (10 + 5) / 2, abs_tol=1e-9)
    one = spark.createDataFrame([("s", dt.datetime(2020, 1, 1, 1), 350.0, 1.0), ("s", dt.datetime(2020, 1, 1, 2), 10.0, None)],
                                "station string, date_time timestamp, wind_dir_deg double, wind_speed_m_sec double")
    c = circular_six_hour_means(one, ["station"]).collect()[0]
    assert min(c.wind_dir_deg, 360 - c.wind_dir_deg) < 1e-9


def test_wind_coverage(spark):
    df = spark.createDataFrame(_sheet_rows(), "workbook string, sheet string, row_number int, cells array<string>")
    got = {x.station: x for x in coverage(clean_readings(df), 2020).collect()}
    a = got["Alpha"]
    assert a.data_rows == 5 and a.distinct_hours == 3 and a.missing_hours == 8784 - 3
    assert a.repeated_hours == 2 and a.invalid_dir == 1 and a.invalid_speed == 2


def test_clean_region_and_self_crossing(spark):
    sq = [(0.0, 0.0), (10.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]  # unclosed, one repeat
    bow = [(0.0, 0.0), (10.0, 10.0), (10.0, 0.0), (0.0, 6.0), (0.0, 0.0)]  # self-crossing, non-zero area
    flat = [(0.0, 0.0), (5.0, 0.0), (10.0, 0.0), (0.0, 0.0)]  # zero area
    geom = [[[{"x": x, "y": y} for x, y in sq], [{"x": x, "y": y} for x, y in flat]],
            [[{"x": x, "y": y} for x, y in flat]]]
    rows = [(1, geom), (2, [[[{"x": x, "y": y} for x, y in bow]]])]
    df = spark.createDataFrame(rows, "id long, g array<array<array<struct<x:double,y:double>>>>")
    c = {r.id: r for r in clean_region(df, "g").collect()}
    assert len(c[1].g) == 1 and len(c[1].g[0]) == 1
    assert [(v.x, v.y) for v in c[1].g[0][0]] == [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    assert c[1].rings_dropped == 2 and c[1].vertices_dropped == 1
    flags = {r.id: r.self_crossing for r in self_crossing_rings(clean_region(df, "g"), "id", "g").collect()}
    assert flags == {2: True}


def test_region_centroid_with_hole(spark):
    from urbangrid.plans.suburbs import centroids
    outer = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0)]  # clockwise, unclosed
    hole = [(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (0.0, 5.0), (0.0, 0.0)]
    geom = [[[{"x": x, "y": y} for x, y in outer], [{"x": x, "y": y} for x, y in hole]]]
    df = spark.createDataFrame([(1, "A", geom), (2, "Z", [[[{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 2.0}]]])],
                               "suburb_id long, suburb_name string, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {r.suburb_id: r for r in centroids(df).collect()}
    assert math.isclose(got[1].area_m2, 75.0)
    cx = (100 * 5 - 25 * 2.5) / 75
    assert math.isclose(got[1].centroid_lon, math.degrees(cx / 6378137.0), rel_tol=1e-9)
    assert got[2].area_m2 == 0 and got[2].centroid_lon is None


def test_relational_null_semantics(spark):
    from urbangrid.operators.relational import natural_left_join, snake_case_names
    a = spark.createDataFrame([(1, None, "x"), (2, "b", "y"), (3, "c", "z"), (3, "c", "z")], "k int, t string, v string")
    b = spark.createDataFrame([(None, 1, 10), ("b", 2, 20), ("b", 2, 21)], "t string, k int, w int")
    j = natural_left_join(a, b).collect()
    assert sorted((r.k, r.w) for r in j) == [(1, 10), (2, 20), (2, 21), (3, None), (3, None)]
    assert snake_case_names(["Date & Time", "Riverlea South Wind Dir V", "date_time", "2020 x", ""]) == [
        "date_time", "riverlea_south_wind_dir_v", "date_time_2", "x2020_x", "x"]


def test_within_region_filter(spark):
    pdf = spark.createDataFrame([("a", [_hexagon(1, 1, 1)]), ("b", [_hexagon(1.5, 1, 1)])],
                                "id string, rings array<array<array<double>>>")
    rings = poly.pairs_rings_to_part(F.col("rings"))
    shapes = pdf.select("id", poly.rings_bbox(rings).alias("bbox"),
                        F.flatten(F.transform(rings, poly.ring_edges)).alias("shape"))
    index = sj.grid_index(shapes, "id", "shape", "bbox", 0.5)
    pts = spark.createDataFrame([(1, 1.2, 1.0), (2, 5.0, 5.0), (3, None, 1.0), (1, 1.2, 1.0)], "k int, x double, y double")
    got = sj.within(pts, index, F.col("x"), F.col("y"), 0.5, poly.inside_edges).collect()
    assert sorted(r.k for r in got) == [1, 1] and got[0].__fields__ == ["k", "x", "y"]


def test_nest_ordered_keeps_every_row(spark):
    from urbangrid.operators.nesting import nest_ordered, unnest
    rnd = random.Random(2)
    start = dt.datetime(2020, 1, 1)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, start + dt.timedelta(minutes=rnd.randint(0, 9))]),
             f"n{rnd.randint(0, 5)}") for _ in range(90)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, nn string")
    nested = nest_ordered(df, "k", ["ts", "nn"], "items", "n")
    for r in nested.collect():
        want = sorted(((ts, nn) for k, ts, nn in rows if k == r.k), key=lambda x: (x[0] is not None, x[0] or start, x[1]))
        assert [(i.ts, i.nn) for i in r["items"]] == want and r.n == len(want)
    back = [tuple(r) for r in unnest(nested, "items", ["k"]).collect()]
    assert sorted(map(str, back)) == sorted(map(str, rows))


def test_numbers_with_a_line_break_are_no_digits(spark):
    from urbangrid.operators.requests import key_is_valid, shard_of
    df = spark.createDataFrame([("123456789012\n",), ("123456789012",), ("x1",), ("",), (None,)], "notification_number string")
    assert [tuple(r) for r in df.select(shard_of(), key_is_valid()).collect()] == [
        (None, False), (2, True), (None, False), (None, False), (None, False)]
    assert df.select(shard_of(shards=7)).first()[0] is None


def test_nearly_equal_tables_are_compared_by_range(spark):
    from urbangrid.operators.requests import differing_rows, row_differences
    rows = [(i, None if i % 5 else "a", None if i % 3 else "a", float("nan") if i % 7 == 0 else i / 2) for i in range(2000)]
    other = [(i, "b", b, x) if i in (4, 400) else (i, b, a, x) if i == 9 else (i, a, b, x) for i, a, b, x in rows if i != 77] + [rows[8]] * 2
    a, b = (spark.createDataFrame(r, "i int, a string, b string, x double") for r in (rows, other))
    got = {str(r) for r in differing_rows(a, b, ranges=50).collect()}
    assert got == {str(r) for r in row_differences(a, b).collect()} and {r.i for r in differing_rows(a, b, ranges=1).collect()} == {4, 8, 9, 77, 400}
    assert differing_rows(a, a).collect() == []


def test_only_rows_that_differ_are_compared(spark, monkeypatch):
    from urbangrid.operators import requests

    a = spark.range(5000).selectExpr("id i", "cast(id % 7 as string) t")
    b = a.withColumn("t", F.when(F.col("i") % 100 == 0, "other").otherwise(F.col("t")))
    compared = []
    real = requests.row_differences
    monkeypatch.setattr(requests, "row_differences", lambda x, y, c: compared.extend([x.count(), y.count()]) or real(x, y, c))
    assert requests.differing_rows(a, b).count() == 100
    assert compared == [50, 50]


def _gathers_after_dealing_out(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange ")
    return plan.count("Exchange ") == 1 and "Aggregate" in plan[:exchange] and "Aggregate" not in plan[exchange:]


def test_versions_are_dealt_out_by_number_before_they_are_compared(spark, small_dir):
    assert _gathers_after_dealing_out(latest_request_state(spark, small_dir))


def test_rows_are_dealt_out_before_copies_are_dropped(spark, small_dir):
    assert _gathers_after_dealing_out(dedupe_request_rows(spark, small_dir))
