"""Results of whole queries against plain Python versions over the same tables."""

import hashlib
import math
import os
import struct
from collections import Counter, defaultdict

import pytest

from urbangrid.plans import cells, hexlayer, privacy, suburbs, summaries
from urbangrid.sources import tables

RADIUS = 6378137.0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _located(r):
    return not any(v is None or math.isnan(v) for v in (r.latitude, r.longitude))


def _lonlat(x, y):
    return math.degrees(x / RADIUS), math.degrees(math.atan(math.sinh(y / RADIUS)))


def _in_ring(x, y, ring):
    inside = False
    for a, b in zip(ring, [*ring[1:], ring[0]] if ring else []):
        if (a.y > y) != (b.y > y) and x < (b.x - a.x) * (y - a.y) / (b.y - a.y) + a.x:
            inside = not inside
    return inside


def _containing(subs, r):
    x = math.radians(r.longitude) * RADIUS
    y = math.log(math.tan(math.pi / 4 + math.radians(r.latitude) / 2)) * RADIUS
    return [s for s in subs if any(
        part and _in_ring(x, y, part[0]) and not any(_in_ring(x, y, hole) for hole in part[1:]) for part in s.geometry)]


def test_requests_meet_the_suburbs_that_contain_them(spark, folder):
    subs = sorted(tables.suburbs(spark, folder).collect(), key=lambda s: s.suburb_id)
    want, rates = Counter(), defaultdict(Counter)
    for r in filter(_located, tables.requests(spark, folder).collect()):
        inside = _containing(subs, r)
        sid, name = (inside[0].suburb_id, inside[0].suburb_name) if inside else (None, None)
        match = None if name is None or r.official_suburb is None else name == r.official_suburb
        want[r.notification_number, r.official_suburb, sid, name, match] += 1
        named = r.official_suburb is not None and any(s.suburb_name == r.official_suburb for s in inside)
        rates[r.official_suburb][named] += 1
    assert Counter(map(tuple, suburbs.requests_in_suburb_polygons(spark, folder).collect())) == want
    got = {r.official_suburb: r for r in suburbs.suburb_label_mismatch(spark, folder).collect()}
    assert {k: (r.inside_named, r.outside_named) for k, r in got.items()} == {k: (n[True], n[False]) for k, n in rates.items()}
    assert all(math.isclose(r.mismatch_rate, r.outside_named / r.located_rows) for r in got.values())


def test_suburb_layer_in_degrees(spark, folder):
    subs = tables.suburbs(spark, folder).collect()
    points = [_lonlat(v.x, v.y) for s in subs for part in s.geometry for ring in part for v in ring]
    (got,) = suburbs.suburb_layer_summary(spark, folder).collect()
    assert got[:3] == (len(subs), len({s.suburb_name for s in subs} - {None}), len(points))
    lon, lat = zip(*points)
    assert got[3:] == pytest.approx((min(lon), max(lon), min(lat), max(lat)), abs=1e-9)
    want = {s.suburb_id: [len(ring) for part in s.geometry for ring in part] for s in subs}
    moved = suburbs.suburbs_to_wgs84(spark, folder).collect()
    assert {s.suburb_id: [len(ring) for part in s.geometry for ring in part] for s in moved} == want
    vertices = [v for s in moved for part in s.geometry for ring in part for v in ring]
    assert sorted(v.x for v in vertices) == pytest.approx(sorted(lon), abs=1e-9)
    assert sorted(v.y for v in vertices) == pytest.approx(sorted(lat), abs=1e-9)


def test_layers_reconcile_by_parent_cell(spark, folder):
    index = defaultdict(set)
    for f in tables.hex_features(spark, folder).collect():
        index[f.properties.resolution].add(f.properties["index"])
    parents = {i and format(int(i, 16) & ~(0xF << 52) | 8 << 52 | 7 << 18, "015x") for i in index[9]}
    (got,) = hexlayer.reconcile_hex_layers(spark, folder).collect()
    assert tuple(got) == (len(index[8] - parents), len(parents - index[8]), len(index[8] & parents), index[8] == parents)


def test_gate_counts_the_quarantined_rows(spark, folder):
    located = sum(map(_located, tables.requests(spark, folder).collect()))
    unjoined = cells.quarantine_unjoined_requests(spark, folder).count()
    (got,) = cells.cell_join_failure_gate(spark, folder).collect()
    assert (got.located_rows, got.unjoined_rows) == (located, unjoined)
    assert got.passed == (unjoined <= located * cells.FAILURE_THRESHOLD)
    assert sum(r.requests for r in cells.fallback_cell_counts(spark, folder).collect()) == unjoined


def _pseudonym(number):
    if number is None or not number.isdigit():
        return None
    n = float(int(number))
    text = f"_*{int(n * n)}*_".encode()
    head = bytes.fromhex("000000100000000100040009") + struct.pack(">I", len(text))
    return hashlib.sha256(head + text).hexdigest()[:8]


def test_anonymised_rows_and_their_small_classes(spark, folder):
    def mean(v):
        return v if v is None else round(v, 6)

    wind = {r.bucket_start: (mean(r.wind_speed_m_sec), mean(r.wind_dir_deg))
            for r in privacy.station_bucket_wind(spark, folder).collect()}
    buckets = {(r.notification_number, r.creation_timestamp): r.creation_6h
               for r in privacy.request_time_buckets(spark, folder).collect()}
    want = Counter()
    for r in tables.requests(spark, folder).collect():
        hours = None
        if r.creation_timestamp and r.completion_timestamp:
            hours = round((r.completion_timestamp - r.creation_timestamp).total_seconds() / 3600)
        bucket = buckets[r.notification_number, r.creation_timestamp]
        want[(_pseudonym(r.notification_number), bucket, hours, r.official_suburb, r.directorate, r.department, r.branch,
              r.section, r.code_group, r.code, r.cause_code, *wind.get(bucket, (None, None)), _located(r))] += 1
    rows = privacy.anonymise_all_requests(spark, folder).collect()
    got = Counter((*r[:-3], mean(r.wind_speed_m_sec), mean(r.wind_dir_deg), r.geometry is not None) for r in rows)
    assert sorted((got - want).items(), key=repr)[:3] == sorted((want - got).items(), key=repr)[:3] == []
    sizes = Counter((r.creation_timestamp_6h, r.geometry, r.official_suburb, r.code) for r in rows)
    got = {tuple(r[:4]): r.class_size for r in privacy.anonymity_class_sizes(spark, folder).collect()}
    assert got == {k: n for k, n in sizes.items() if n < 5}


def test_pseudonyms_that_several_numbers_share(spark, folder):
    numbers = defaultdict(list)
    for r in tables.requests(spark, folder).collect():
        if (h := _pseudonym(r.notification_number)) is not None:
            numbers[h].append(int(r.notification_number))
    want = {(h, len(set(n)), len(n)) for h, n in numbers.items() if len(set(n)) > 1}
    assert set(map(tuple, privacy.pseudonym_collisions(spark, folder).collect())) == want


def test_approximate_quantiles_stay_within_their_rank_error(spark, folder):
    groups = defaultdict(list)
    for r in tables.requests(spark, folder).collect():
        if r.creation_timestamp and r.completion_timestamp:
            groups[r.directorate].append(int((r.completion_timestamp - r.creation_timestamp).total_seconds()))
    got = {r.directorate: r for r in summaries.approx_directorate_duration_quantiles(spark, folder).collect()}
    assert {k: r.n for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for k, values in groups.items():
        values.sort()
        n = len(values)
        slack = 0 if n <= 100 else 0.01 * n
        for p in (25, 50, 75, 90, 99):
            value, rank = got[k][f"q{p}"], -(-p * n // 100)
            first = values.index(value) + 1
            assert first - slack <= rank <= first + values.count(value) - 1 + slack
