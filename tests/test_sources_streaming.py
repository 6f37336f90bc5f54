"""Sources round-trip exactly; streaming jobs equal their batch versions under any batch split."""

import datetime as dt
import json
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from urbangrid.plans import cells, requests, wind
from urbangrid.schemas import REQUESTS
from urbangrid.sources import tables
from urbangrid.sources.csv_requests import read_requests_csv, write_requests_csv
from urbangrid.sources.geojson import read_features_jsonl, write_features_jsonl
from urbangrid.plans.hexlayer import flatten_features
from urbangrid.streaming import jobs


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _odd_requests(spark):
    # Made-up request rows for the test: leading zeros, the text None, NA-like text,
    # NaN and null coordinates, a repeated row, an open and a closed version of one key.
    t0 = dt.datetime(2020, 3, 1, 8, 0, 0)
    rows = [
        ("000000000001", None, t0, None, "A AND B", None, None, None, None, None, "None", "None", "X", float("nan"), 18.5),
        ("000000000001", 9100000001, t0, t0 + dt.timedelta(hours=2), "A AND B", "d", "b", "s", "g", "c", None, None,
         "X", -34.0, 18.5),
        ("000000000002", 9100000002, t0, t0 - dt.timedelta(seconds=36), None, "", "b", "s", "g", "c", "x", "y", None,
         None, None),
        ("000000000002", 9100000002, t0, t0 - dt.timedelta(seconds=36), None, "", "b", "s", "g", "c", "x", "y", None,
         None, None),
    ]
    return spark.createDataFrame(rows, REQUESTS)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_with_both_null_tokens(spark, tmp_path, small_dir):
    out = _fresh(tmp_path, "csv")
    reqs = tables.requests(spark, small_dir).unionByName(_odd_requests(spark).where(F.col("department") != ""))
    half = F.pmod(F.xxhash64("notification_number", "creation_timestamp"), F.lit(2)) == 0
    write_requests_csv(reqs.where(half), out, null_token="NA")
    write_requests_csv(reqs.where(~half), out, null_token="")
    back = read_requests_csv(spark, out)
    _same(back, reqs)
    files = os.listdir(out)
    assert any(f.endswith(".csv.gz") for f in files)


def test_jsonl_round_trip_exact_doubles(spark, tmp_path, small_dir):
    out = _fresh(tmp_path, "jsonl")
    feats = tables.hex_features(spark, small_dir)
    write_features_jsonl(feats, out, files=3)
    _same(read_features_jsonl(spark, out), flatten_features(feats))


def _split_table(spark, small_dir, tmp_path, parts=3):
    folder = _fresh(tmp_path, "arrivals")
    df = tables.read_table_ordered(spark, small_dir, "service_requests")
    n = df.count()
    step = n // parts + 1
    for k in range(parts):
        piece = df.where((F.col("_src_row") >= k * step) & (F.col("_src_row") < (k + 1) * step))
        piece.orderBy("_src_row").drop("_src_file", "_src_row").coalesce(1).write.parquet(f"{folder}/part{k}")
    return folder


def test_stream_ingest_equals_batch_after_restart(spark, tmp_path, small_dir):
    folder = _split_table(spark, small_dir, tmp_path)
    root = _fresh(tmp_path, "ingest")
    path = f"{folder}/*/*.parquet"
    jobs.ingest_stream(spark, path, f"{root}/valid", f"{root}/bad", f"{root}/_ck")
    # A restart with nothing new must neither lose nor repeat rows.
    jobs.ingest_stream(spark, path, f"{root}/valid", f"{root}/bad", f"{root}/_ck")
    got = jobs.read_batches(spark, f"{root}/valid", REQUESTS)
    _same(got, requests.ingest_service_requests(spark, small_dir))


def test_stream_late_arrivals_match_ordered_scan(spark, tmp_path, small_dir):
    got = jobs.stream_late_arrivals(spark, small_dir)
    rows = tables.read_table_ordered(spark, small_dir, "service_requests").orderBy("_src_row").select(
        "notification_number", "creation_timestamp").collect()
    want, best = [], None
    for r in rows:
        if best is not None and (best - r.creation_timestamp).total_seconds() > 24 * 3600:
            want.append((r.notification_number, r.creation_timestamp, int((best - r.creation_timestamp).total_seconds())))
        best = r.creation_timestamp if best is None else max(best, r.creation_timestamp)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_running_max_blocks_are_exact(spark):
    data = [(0, i, float((i * 7919) % 101)) for i in range(500)] + [(1, i, float(i % 13)) for i in range(50)]
    df = spark.createDataFrame(data, "f long, r long, v double")
    got = {(x.f, x.r): x.max_before for x in jobs.running_max_before(df, "v", ["f", "r"], block_rows=16).collect()}
    best = None
    for f, r, v in sorted(data):
        assert got[(f, r)] == best
        best = v if best is None else max(best, v)


def test_stream_hourly_counts_equal_batch(spark, small_dir):
    got = jobs.stream_hourly_cell_counts(spark, small_dir)
    idx = cells.assign_request_cells(spark, small_dir)
    want = idx.groupBy("h3_level8_index", jobs.floor_hours("creation_timestamp", 1).alias("window_start")).agg(
        F.count("*").alias("requests"))
    _same(got, want)


def test_stream_latest_state_equals_batch(spark, small_dir):
    _same(jobs.stream_latest_request_state(spark, small_dir), requests.latest_request_state(spark, small_dir))


def test_stream_wind_enrichment_equals_batch(spark, small_dir):
    _same(jobs.stream_wind_enrichment(spark, small_dir), wind.hourly_wind_all_requests(spark, small_dir))


def test_latest_state_prefers_closed_then_later(spark, tmp_path):
    folder = _fresh(tmp_path, "versions")
    _odd_requests(spark).coalesce(1).write.parquet(folder)
    raw = spark.read.parquet(folder).select("*", F.col("_metadata.file_path").alias("_src_file"),
                                            F.col("_metadata.row_index").alias("_src_row"))
    from urbangrid.operators.requests import latest_per_key
    got = {r.notification_number: r for r in latest_per_key(raw, order=[F.col("_src_file"), F.col("_src_row")]).collect()}
    assert got["000000000001"].completion_timestamp is not None
    assert got["000000000002"].latitude is None
    assert not math.isnan(got["000000000001"].latitude)


def test_mixed_polygon_and_multipolygon_collection(spark, tmp_path):
    from urbangrid.sources.geojson import read_mixed_features
    folder = _fresh(tmp_path, "mixed")
    os.makedirs(folder)
    # Made-up features for the test: one Polygon, one MultiPolygon, one Point.
    doc = ('{"type":"FeatureCollection","features":['
           '{"type":"Feature","id":1,"properties":{"a":1},"geometry":{"type":"Polygon",'
           '"coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}},'
           '{"type":"Feature","id":2,"properties":{"a":2},"geometry":{"type":"MultiPolygon",'
           '"coordinates":[[[[0,0],[2,0],[2,2],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}},'
           '{"type":"Feature","id":3,"properties":{},"geometry":{"type":"Point","coordinates":[1,2]}}]}')
    with open(os.path.join(folder, "layer.geojson"), "w") as fh:
        fh.write(doc)
    got = {r.id: r.region for r in read_mixed_features(spark, folder).collect()}
    assert len(got[1]) == 1 and got[1][0][0][1] == [1.0, 0.0]
    assert len(got[2]) == 2 and got[2][1][0][2] == [6.0, 6.0]
    assert got[3] is None


def _versions(spark, rows, file):
    """Made-up request versions (number, completion day or None) with their stored position."""
    import datetime as dt

    from urbangrid.schemas import REQUESTS
    day = lambda d: d and dt.datetime(2020, 1, d)
    values = [{f.name: None for f in REQUESTS} | {"notification_number": n, "creation_timestamp": day(1), "completion_timestamp": day(d)}
              for n, d in rows]
    df = spark.createDataFrame([tuple(v[f.name] for f in REQUESTS) for v in values], REQUESTS).coalesce(1)
    return df.selectExpr("*", f"'{file}' as _src_file", "monotonically_increasing_id() as _src_row")


def test_state_survives_replays_and_later_runs(spark, tmp_path):
    root = f"{tmp_path}/state"
    assert requests.read_current_state(spark, root) is None
    state = lambda: sorted((r.notification_number, r.completion_timestamp and r.completion_timestamp.day)
                           for r in requests.read_current_state(spark, root).collect())
    requests.upsert_state(spark, _versions(spark, [("a", 5), ("b", None)], "f0"), root, 0)
    losing = _versions(spark, [("a", None)], "f1")
    for _ in range(2):
        requests.upsert_state(spark, losing, root, 1)
        assert state() == [("a", 5), ("b", None)]
    requests.upsert_state(spark, _versions(spark, [("b", 9), ("c", None)], "f2"), root, 2)
    assert state() == [("a", 5), ("b", 9), ("c", None)]


def test_failed_state_read_is_not_taken_for_an_empty_table(spark, tmp_path):
    (tmp_path / "state" / "batch=0").mkdir(parents=True)
    (tmp_path / "state" / "batch=0" / "part-0.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Exception):
        requests.read_current_state(spark, f"{tmp_path}/state").collect()


@pytest.mark.parametrize("opening", ['{"type":"Feature",', '{ "type" : "Feature",\n ', '{"bbox":[0],"type":"Feature",'])
def test_one_large_collection_is_read_by_many_tasks(spark, tmp_path, opening):
    from urbangrid.sources.geojson import read_feature_collection
    # Names that look like the borders of features are made up for the test.
    odd = ['a', 'x"},{"type":"Feature",', '}]}', '{"type":"Feature"', 'line\nbreak', '\\"', 'é[']
    body = [opening + '"id":%d,"properties":{"index":%s,"resolution":8},"geometry":{"type":"Polygon","coordinates":[[[%d.5,1.0],[2.0,3.0]]]}}'
            % (i, json.dumps(odd[i % 7]), i) for i in range(4000)]
    for name, part in (("a", body[:3990]), ("b", body[3990:])):
        (tmp_path / f"{name}.json").write_text('{"type":"FeatureCollection", "features": [\n' + " ,\n".join(part) + "\n]}\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = read_feature_collection(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 5 or "bbox" in opening
        rows = sorted(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.feature_id, r["index"], r.geometry[0][0][0]) for r in rows] == [(i, odd[i % 7], i + 0.5) for i in range(4000)]


def test_csv_exports_are_divided_into_files(spark, small_dir, tmp_path):
    rows = tables.requests(spark, small_dir)
    write_requests_csv(rows.coalesce(1), str(tmp_path / "csv"), rows_per_file=500)
    assert len(list((tmp_path / "csv").glob("*.gz"))) == -(-rows.count() // 500)
    assert read_requests_csv(spark, str(tmp_path / "csv")).count() == rows.count()
