"""Per-cell summaries against pandas versions computed from the indexed requests.

The indexed rows (every request with its resolution-8 cell) are collected once and the
counts, dominant directorates, labels and bins are recomputed row by row in pandas.
"""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from urbangrid.plans import cells, hexlayer, summaries


def _v(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if isinstance(x, float):
        return round(x, 9)
    return x


def _rows(df_or_frame, cols):
    if isinstance(df_or_frame, pd.DataFrame):
        recs = df_or_frame[cols].astype(object).itertuples(index=False, name=None)
    else:
        recs = (tuple(r) for r in df_or_frame.select(*cols).collect())
    return sorted((tuple(_v(x) for x in r) for r in recs), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, data_root, request):
    d = os.path.join(data_root, request.param)
    idx = (cells.assign_request_cells(spark, d)
           .select("h3_level8_index", "directorate", F.col("creation_timestamp").cast("long").alias("ts"))
           .toPandas())
    layer = hexlayer.extract_hex_layer(spark, d).select("index", "centroid_lat", "centroid_lon").toPandas()
    return d, idx, layer


def _pair_counts(idx):
    c = idx.groupby(["h3_level8_index", "directorate"], dropna=False).size().rename("n").reset_index()
    c["total"] = c.groupby("h3_level8_index", dropna=False)["n"].transform("sum")
    return c


def test_cell_directorate_counts(spark, case):
    d, idx, _ = case
    c = _pair_counts(idx)
    c["share"] = c["n"] / c["total"]
    want = _rows(c, ["h3_level8_index", "directorate", "n", "total", "share"])
    got = _rows(summaries.cell_directorate_counts(spark, d),
                ["h3_level8_index", "directorate", "sr_count", "total_sr_poly", "share"])
    assert got == want


def _bin(total):
    if total is None or (isinstance(total, float) and math.isnan(total)):
        return None
    for i, (lo, hi) in enumerate([(0, 20), (20, 100), (100, 500), (500, 2000)]):
        if lo <= total < hi:
            return i + 1
    return 5 if 2000 <= total <= 4000 else None


def test_cell_dominant_directorate(spark, case):
    d, idx, layer = case
    c = _pair_counts(idx)
    c = c.sort_values(["n", "directorate"], ascending=[False, True], na_position="last", kind="mergesort")
    top = c.groupby("h3_level8_index", dropna=False, sort=False).head(1).copy()
    # Null directorate is a winner of its own; a sentinel keeps it apart from every text.
    tag = top["directorate"].fillna("\x00")
    top["prevalence"] = tag.map(tag.value_counts())

    def label(row):
        s = "Other" if row["prevalence"] < 40 else row["directorate"]
        if s is None or s != s:
            return None
        return s.replace("AND", "&").replace("MANAGEMENT", "MAN")

    top["label"] = top.apply(label, axis=1)
    by_index = {r["h3_level8_index"]: r for _, r in top.iterrows() if isinstance(r["h3_level8_index"], str)}
    want = []
    for _, cell in layer.iterrows():
        t = by_index.get(cell["index"])
        total = None if t is None else int(t["total"])
        want.append((cell["index"], _v(cell["centroid_lat"]), _v(cell["centroid_lon"]),
                     None if t is None else t["label"], None if t is None else int(t["n"]), total,
                     None if t is None else int(t["prevalence"]), _bin(total)))
    want = sorted(want, key=repr)
    got = _rows(summaries.cell_dominant_directorate(spark, d),
                ["index", "centroid_lat", "centroid_lon", "directorate", "sr_count", "total_sr_poly",
                 "prevalence", "count_bin"])
    assert got == want


def test_cell_six_hour_counts(spark, case):
    d, idx, _ = case
    b = idx.assign(bucket=(idx["ts"] // 21600) * 21600)
    c = b.groupby(["h3_level8_index", "bucket"], dropna=False).size().rename("n").reset_index()
    want = _rows(c, ["h3_level8_index", "bucket", "n"])
    q = summaries.cell_six_hour_counts(spark, d).select(
        "h3_level8_index", F.col("bucket_start").cast("long").alias("bucket"), "requests")
    assert _rows(q, ["h3_level8_index", "bucket", "requests"]) == want


def _request_scans(df):
    """Scans of the request table in the executed (final adaptive) plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return sum(1 for line in plan.splitlines() if "FileScan" in line and "service_requests" in line)


@pytest.mark.parametrize("query", [summaries.cell_dominant_directorate, summaries.cell_directorate_counts,
                                   summaries.duration_boxstats_all_requests])
def test_summaries_read_the_request_table_once(spark, data_root, query):
    assert _request_scans(query(spark, os.path.join(data_root, "sf0.001"))) == 1


def test_cell_six_hour_wind_exposure(spark, case):
    from urbangrid.plans.wind import station_wind_series

    d, idx, _ = case
    b = idx.assign(bucket=(idx["ts"] // 21600) * 21600)
    c = b.groupby(["h3_level8_index", "bucket"], dropna=False).size().rename("n").reset_index()
    wind = station_wind_series(spark, d).select(
        F.col("date_time").cast("long").alias("ts"), "wind_dir_deg", "wind_speed_m_sec").toPandas()
    wind["bucket"] = (wind["ts"] // 21600) * 21600
    g = wind.groupby("bucket").agg(readings=("ts", "size"), wind_dir_deg=("wind_dir_deg", "mean"),
                                   wind_speed_m_sec=("wind_speed_m_sec", "mean")).reset_index()
    m = c.merge(g, on="bucket", how="left")
    m["readings"] = m["readings"].fillna(0).astype("int64")
    cols = ["h3_level8_index", "bucket", "n", "readings", "wind_dir_deg", "wind_speed_m_sec"]
    q = summaries.cell_six_hour_wind_exposure(spark, d).select(
        "h3_level8_index", F.col("bucket_start").cast("long").alias("bucket"), F.col("requests").alias("n"),
        "readings", "wind_dir_deg", "wind_speed_m_sec")
    assert _rows(q, cols) == _rows(m, cols)
