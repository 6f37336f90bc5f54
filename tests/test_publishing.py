"""Published classes, numbered exports and shared-out requests against plain Python versions."""

import datetime as dt
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbangrid.operators.anonymity import cut_classes, with_classes
from urbangrid.operators.numbering import with_row_numbers
from urbangrid.plans import cells, privacy
from urbangrid.plans.requests import latest_request_state
from urbangrid.sources.csv_exact import read_exports, write_exports

DIMENSIONS = ("time", "easting", "northing")


def can_be_cut(rows, k):
    """Whether any value of any dimension leaves k rows on both sides; rows without a place lie lowest."""
    for d in DIMENSIONS:
        values = [float("-inf") if r[d] is None else r[d] for r in rows]
        for v in set(values):
            upper = sum(x > v for x in values)
            if upper >= k and len(rows) - upper >= k:
                return True
    return False


@pytest.mark.parametrize("most", [200_000, 60])
def test_classes_hold_k_rows_and_no_cut_is_left(spark, most):
    r = random.Random(5)
    rows = []
    for kind, n, none in (("a", 600, 0.2), ("b", 90, 0.03), (None, 40, 1.0), ("c", 300, 0.0), ("d", 5, 0.4)):
        for _ in range(n):
            place = None if r.random() < none else (r.choice((0, 500, 500, 500, r.randrange(20) * 500)), r.randrange(9) * 500)
            rows.append((len(rows), kind, r.randrange(0, 40), *(place or (None, None))))
    got = with_classes(spark.createDataFrame(rows, "id long, kind string, time long, easting long, northing long"), 5, most).collect()
    assert sorted(x.id for x in got) == list(range(len(rows)))
    classes = defaultdict(list)
    for x in got:
        classes[x.class_id].append(x)
    assert len(classes) > 60
    for members in classes.values():
        assert len(members) >= 5 and len({x.kind for x in members}) == 1 and not can_be_cut(members, 5)
        for d in DIMENSIONS:
            values = [x[d] for x in members]
            expected = (None, None) if None in values else (min(values), max(values))
            assert {(x[f"{d}_from"], x[f"{d}_to"]) for x in members} == {expected}
        x = members[0]
        if x.easting_from is not None:
            assert len(members) == sum(y.kind == x.kind and y.easting is not None and all(
                x[f"{d}_from"] <= y[d] <= x[f"{d}_to"] for d in DIMENSIONS) for y in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_requests(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = privacy.publish_k_anonymous_requests(spark, path).collect()
    codes = Counter(r.code for r in latest_request_state(spark, path).select("code").collect())
    rare = sum(n for c, n in codes.items() if n < 5 and c != "Other")
    expected = {c: n for c, n in codes.items() if n >= 5}
    if codes["Other"] + rare >= 5:
        expected["Other"] = codes["Other"] + rare
    assert Counter(r.code for r in rows) == expected
    assert min(Counter(r.class_id for r in rows).values()) >= 5


def test_row_numbers_have_no_gaps(spark):
    r = random.Random(1)
    df = spark.createDataFrame([(r.choice((None, 1, 2, 2, 2, 3)), f"k{r.randrange(30)}") for _ in range(3000)], "a int, b string")
    rows = sorted(with_row_numbers(df.repartition(5), ["a", "b"]).collect())
    assert [x.row_number for x in rows] == list(range(1, 3001))
    keys = [(x.a or 0, x.b) for x in rows]
    assert keys == sorted(keys) and with_row_numbers(df.limit(0), ["a"]).collect() == []


def test_exports_bring_every_value_back(spark, tmp_path):
    texts = [None, "", "NA", "\\N", "\\", '"', '\\"', "a,b", "x\ny", "x\r\ny", "\r", "  outer ", "007", "NaN", "é🙂", "null", "#"]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("t", T.TimestampType())])
    values = [None, 0.1, float("inf"), -0.0, 1e-300, 5e17]
    times = [None, dt.datetime(2020, 2, 29, 23, 59, 59, 999999), dt.datetime(1969, 12, 31, 1, 2, 3, 4)]
    rows = [(i, s, values[i % 6], times[i % 3]) for i, s in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    write_exports(df.withColumn("part", (F.col("n") % 2).cast("int")), str(tmp_path / "out"), "n", "part")
    back = read_exports(spark, str(tmp_path / "out"), schema, "part")
    assert back.columns == ["n", "part", "s", "x", "t"]
    assert sorted(back.drop("part").collect()) == sorted(df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_indexed_exports_and_shared_out_requests(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    indexed = cells.assign_request_cells(spark, path).cache()
    out = cells.export_indexed_requests(spark, path).cache()
    assert out.drop("row_number", "part").exceptAll(indexed).isEmpty() and indexed.exceptAll(out.drop("row_number", "part")).isEmpty()
    sizes = [r["count"] for r in out.groupBy("part").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    rows = indexed.select("official_suburb", "h3_level8_index").collect()
    placed, total = defaultdict(Counter), defaultdict(lambda: [0, 0.0])
    for s, c in rows:
        if c not in (None, "0"):
            placed[s][c] += 1
            total[c][0] += 1
    for s, c in rows:
        if c in (None, "0"):
            if s is None or not placed[s]:
                total[None][1] += 1
            for cell, n in placed[s].items() if s is not None else ():
                total[cell][1] += n / placed[s].total()
    got = {r.h3_level8_index: r for r in cells.cell_requests_with_unlocated(spark, path).collect()}
    assert got.keys() == total.keys()
    for c, (located, unlocated) in total.items():
        assert got[c].located == located and got[c].unlocated == pytest.approx(unlocated)
        assert got[c].requests == pytest.approx(located + unlocated)


def test_many_classes_are_cut_together():
    n = 100_000
    values = np.stack([np.arange(n) // 100, np.arange(n) % 100, np.zeros(n, int)], axis=1)
    began = time.process_time()
    assert len(np.unique(cut_classes(values, np.full(n, 5), 5))) == n
    assert time.process_time() - began < 20
