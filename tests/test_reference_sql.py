"""Queries against their DuckDB reference SQL on the given tables (sf0.01 and the odd copy)."""

import math
import os

import duckdb
import pytest

from urbangrid.plans import catchment, cells, hexlayer, privacy, requests, roads, summaries, wind

CASES = [
    (requests.request_quality_profile, requests.REQUEST_QUALITY_PROFILE_SQL),
    (requests.dedupe_request_rows, requests.DEDUPE_REQUEST_ROWS_SQL),
    (requests.request_duplicate_report, requests.REQUEST_DUPLICATE_REPORT_SQL),
    (requests.shard_requests, requests.SHARD_REQUESTS_SQL),
    (requests.ingest_service_requests, requests.INGEST_SERVICE_REQUESTS_SQL),
    (summaries.suburb_dominant_directorate, summaries.SUBURB_DOMINANT_DIRECTORATE_SQL),
    (privacy.completion_hours, privacy.COMPLETION_HOURS_SQL),
    (privacy.request_time_buckets, privacy.REQUEST_TIME_BUCKETS_SQL),
    (hexlayer.hex_layer_summary, hexlayer.HEX_LAYER_SUMMARY_SQL),
    (roads.road_graph_profile, roads.ROAD_GRAPH_PROFILE_SQL),
    (wind.clean_wind_readings, wind.CLEAN_WIND_READINGS_SQL),
    (wind.station_wind_series, wind.STATION_WIND_SERIES_SQL),
    (wind.wind_six_hour_means, wind.WIND_SIX_HOUR_MEANS_SQL),
    (wind.wind_sheet_coverage, wind.WIND_SHEET_COVERAGE_SQL),
    (wind.hourly_wind_all_requests, wind.HOURLY_WIND_ALL_REQUESTS_SQL),
    (wind.requests_without_wind, wind.REQUESTS_WITHOUT_WIND_SQL),
    (cells.point_in_cell_pairs, cells.POINT_IN_CELL_PAIRS_SQL),
    (cells.quarantine_unjoined_requests, cells.QUARANTINE_UNJOINED_REQUESTS_SQL),
    (catchment.nearest_road_node, catchment.NEAREST_ROAD_NODE_SQL),
    (summaries.duration_boxstats_all_requests, summaries.DURATION_BOXSTATS_ALL_REQUESTS_SQL),
    (summaries.directorate_duration_outliers, summaries.DIRECTORATE_DURATION_OUTLIERS_SQL),
    (requests.open_requests_by_directorate, requests.OPEN_REQUESTS_BY_DIRECTORATE_SQL),
]
TABLES = ["service_requests", "hex_features", "suburbs", "wind_sheets", "road_nodes", "road_edges"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in fn(spark, d).collect()), key=repr)
    want = sorted(_duck(d, sql), key=repr)
    assert got == want
