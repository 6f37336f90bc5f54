"""Open reports nearby and exact quantiles against plain Python versions."""

import datetime as dt
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from urbangrid.operators.open_reports import count_open_reports
from urbangrid.operators.selection import exact_quantiles
from urbangrid.plans.requests import flag_repeat_reports
from urbangrid.plans.summaries import directorate_duration_percentiles

SCHEMA = "id string, kind string, x double, y double, opened timestamp, completed timestamp"
START = dt.datetime(2020, 1, 1)


def open_reports(rows, radius):
    out = []
    usable = lambda r: None not in r[1:5] and r[2] == r[2] and r[3] == r[3]
    for r in rows:
        near = [o for o in rows if usable(r) and usable(o) and o[1] == r[1] and o[4] < r[4] and (o[5] is None or o[5] > r[4])
                and (o[2] - r[2]) ** 2 + (o[3] - r[3]) ** 2 <= radius ** 2]
        out.append((r[0], len(near), min((o[4], o[0]) for o in near)[1] if near else None))
    return sorted(out)


def test_open_reports_like_plain_python(spark):
    r = random.Random(3)
    rows = []
    for i in range(500):  # a third at one position, many at the same moments, some completed before they were opened
        x, y = (0.0, 0.0) if i % 3 == 0 else (float(r.randint(-120, 120)), float(r.randint(-60, 60)))
        opened = START + dt.timedelta(hours=r.randint(0, 200))
        completed = None if r.random() < 0.2 else opened + dt.timedelta(hours=r.randint(-5, 60))
        rows.append((f"{r.randint(0, 10 ** 6):07d}-{i}", r.choice("ab"), x, y, opened, completed))
    rows += [("no kind", None, 0.0, 0.0, START, None), ("no place", "a", None, 0.0, START, None),
             ("not a number", "a", 0.0, float("nan"), START, None), ("no time", "a", 0.0, 0.0, None, None)]
    got = count_open_reports(spark.createDataFrame(rows, SCHEMA), 50.0).collect()
    assert sorted(map(tuple, got), key=lambda t: t[0]) == open_reports(rows, 50.0)
    assert count_open_reports(spark.createDataFrame([], SCHEMA), 50.0).collect() == []
    divided = count_open_reports(spark.createDataFrame(rows, SCHEMA), 50.0, most=20).collect()  # squares divided by time
    assert sorted(map(tuple, divided), key=lambda t: t[0]) == open_reports(rows, 50.0)


def test_reports_are_not_copied_to_every_place_nearby(spark):
    rows = [(str(i), "a", 200.0 + i % 20, 200.0 + i // 20, START + dt.timedelta(hours=i), None) for i in range(400)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = stored()
    found = count_open_reports(spark.createDataFrame(rows, SCHEMA), 50.0)
    assert {r.id: r.open_reports for r in found.collect()} == {str(i): i for i in range(400)}
    assert stored() - before < 10 ** 6  # 160,000 pairs of places would take several times as much


def test_every_request_is_flagged_once(spark, small_dir):
    rows = flag_repeat_reports(spark, small_dir)
    total, keys, odd = rows.agg(F.count("*"), F.countDistinct("notification_number"),
                                F.count_if((F.col("open_reports") > 0) != F.col("first_report").isNotNull())).first()
    assert total == keys > 0 and odd == 0


def test_quantiles_like_numpy(spark):
    r = np.random.default_rng(5)
    groups = {"even": r.random(3001), "far out": np.append(r.random(500), [1e300, -1e300]), "one": np.array([7.0]),
              "equal": np.full(40, 3.0), None: r.integers(0, 50, 1000).astype(float)}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("even", None), ("none", None), ("even", float("nan"))]
    wanted = {"q1": 0.25, "median": 0.5, "q3": 0.75, "last": 1.0}
    got = {x.g: x for x in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", wanted, parts=10).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g].n == len(vs)
        np.testing.assert_allclose([got[g][name] for name in wanted], np.quantile(vs, list(wanted.values())), rtol=1e-12)


def test_duration_percentiles(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/service_requests.parquet").select(
        "directorate", (F.unix_micros("completion_timestamp") - F.unix_micros("creation_timestamp")).alias("us")).dropna(subset=["us"]).toPandas()
    for row in directorate_duration_percentiles(spark, small_dir).collect():
        of = rows.us[rows.directorate.isna() if row.directorate is None else rows.directorate == row.directorate] // 10 ** 6
        assert row.n == len(of)
        np.testing.assert_allclose([row.q25, row.median, row.q75, row.q99], np.quantile(of, [0.25, 0.5, 0.75, 0.99]))
