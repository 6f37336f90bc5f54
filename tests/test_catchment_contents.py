"""Catchment, wind, anonymised and streamed tables against plain Python versions."""

import bisect
import heapq
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_brute_force_jobs import _merc, _moments, _pseudonym
from urbangrid.plans import catchment, cells, privacy, summaries, wind
from urbangrid.sources import tables
from urbangrid.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def city(request, spark, data_root):
    """The given tables as plain rows, with the nearest node of each request and travel times by Dijkstra's method."""

    class City:
        path = os.path.join(data_root, request.param)
        requests = tables.requests(spark, path).collect()
        nodes = {r.node_id: _merc(r.lon, r.lat) for r in tables.road_nodes(spark, path).collect()}
        edges = defaultdict(list)
        names = defaultdict(list)

        def nearest(self, x, y):
            d2 = (self.xy[:, 0] - x) ** 2 + (self.xy[:, 1] - y) ** 2
            return self.ids[d2.argmin()]

        def times(self, name, limit):
            area, mx, my = (sum(m) for m in zip(*(_moments(g) for g in self.names[name])))
            if not area:
                return None, {}
            origin = self.nearest(mx / area, my / area)
            best, todo = {origin: 0}, [(0, origin)]
            while todo:
                d, u = heapq.heappop(todo)
                for v, w in self.edges[u] if d == best[u] else ():
                    if d + w <= limit and d + w < best.get(v, limit + 1):
                        best[v] = d + w
                        heapq.heappush(todo, (d + w, v))
            return origin, best

    c = City()
    c.ids = sorted(c.nodes)
    c.xy = np.array([c.nodes[i] for i in c.ids])
    for r in tables.road_edges(spark, c.path).collect():
        if r.src_node in c.nodes and r.dst_node in c.nodes:
            c.edges[r.src_node].append((r.dst_node, r.travel_seconds))
    for r in tables.suburbs(spark, c.path).collect():
        c.names[r.suburb_name].append(r.geometry)
    located = lambda r: None not in (r.latitude, r.longitude) and not math.isnan(r.latitude + r.longitude)
    c.near = [c.nearest(*_merc(r.longitude, r.latitude)) if located(r) else None for r in c.requests]
    reached = c.times(catchment.DEFAULT_SUBURB, 60)[1]
    c.inside = [r for r, n in zip(c.requests, c.near) if n in reached]
    return c


def as_counts(rows):
    return Counter(map(str, map(tuple, rows)))


def test_bands_and_counts_of_all_suburbs(spark, city):
    bands = [(n, t, *((0, 1) if t <= 60 else (1, 2) if t <= 120 else (2, 5))) for n, t in city.times(catchment.DEFAULT_SUBURB, 300)[1].items()]
    assert as_counts(catchment.catchment_bands(spark, city.path).collect()) == as_counts(bands)
    expected = []
    for name in city.names:
        origin, reached = city.times(name, 60)
        expected.append((name, origin, len(reached), sum(n in reached for n in city.near if n is not None)))
    assert as_counts(catchment.all_suburb_catchment_counts(spark, city.path).collect()) == as_counts(expected)


def test_requests_of_touched_suburbs(spark, city):
    touched = {r.official_suburb for r in city.inside} - {None}
    expected = [r for r in city.requests if r.official_suburb in touched]
    assert expected and as_counts(catchment.requests_in_touched_suburbs(spark, city.path).collect()) == as_counts(expected)


def test_region_covers_the_reached_nodes_only(spark, city):
    region = catchment.catchment_isochrone_region(spark, city.path).first()
    assert (region.id, region.isomin, region.isomax) == (1, 0, 1) and region.geometry
    reached = city.times(catchment.DEFAULT_SUBURB, 60)[1]
    for (ring,) in region.geometry:
        corners = [_merc(v.x, v.y) for v in ring]
        x, y = ((corners[0][i] + corners[2][i]) / 2 for i in (0, 1))
        assert ring[0] == ring[-1] and city.nearest(x, y) in reached


def test_hourly_wind_and_anonymised_rows(spark, city):
    readings = defaultdict(list)
    for r in wind.station_wind_series(spark, city.path).collect():
        readings[r.date_time].append((r.wind_dir_deg, r.wind_speed_m_sec))
    hour = lambda t, n: t.replace(hour=t.hour // n * n, minute=0, second=0, microsecond=0)
    rows = [(r, *w) for r in city.inside for w in readings.get(hour(r.creation_timestamp, 1), [(None, None)])]
    got = wind.catchment_hourly_wind(spark, city.path).collect()
    assert Counter((r.notification_number, r.creation_hour, r.wind_dir_deg, r.wind_speed_m_sec) for r in got) == Counter(
        (r.notification_number, hour(r.creation_timestamp, 1), d, s) for r, d, s in rows)
    in_bucket = defaultdict(lambda: ([], []))
    for t, values in readings.items():
        for value in values:
            for i in (0, 1):
                if value[i] is not None:
                    in_bucket[hour(t, 6)][i].append(value[i])
    mean = lambda values: round(sum(values) / len(values), 6) if values else None
    snapped = {(_pseudonym(r.notification_number), r.snapped_lon, r.snapped_lat) for r in privacy.snap_requests_500m(spark, city.path).collect()}
    expected = []
    for r, _, _ in rows:
        at, done = hour(r.creation_timestamp, 6), r.completion_timestamp
        hours = None if done is None else round((done - r.creation_timestamp).total_seconds() / 3600)
        expected.append((_pseudonym(r.notification_number), at, hours, r.official_suburb, r.directorate, r.code, mean(in_bucket[at][1]),
                         mean(in_bucket[at][0])))
    anonymised = privacy.anonymise_catchment_requests(spark, city.path).collect()
    six = lambda v: None if v is None else round(v, 6)
    assert as_counts(expected) == as_counts(
        (r.hash_id, r.creation_timestamp_6h, r.duration_to_completion_hours, r.official_suburb, r.directorate, r.code,
         six(r.wind_speed_m_sec), six(r.wind_dir_deg)) for r in anonymised)
    assert {(r.hash_id, r.geometry.x, r.geometry.y) for r in anonymised} <= snapped
    groups = defaultdict(list)
    for r in anonymised:
        label = r.directorate and r.directorate.replace("COMMUNITY SERVICES AND HEALTH", "COMM SERV & HEALTH").replace("MANAGEMENT", "MAN")
        groups[label].append(r.duration_to_completion_hours)
    stats = {r.directorate: r for r in summaries.directorate_duration_boxstats(spark, city.path).collect()}
    assert stats.keys() == groups.keys()
    for label, hours in groups.items():
        v = sorted(math.log(h) for h in hours if h and h > 0)
        s = stats[label]
        assert (s.n_rows, s.n_dropped) == (len(hours), len(hours) - len(v))
        if v:
            q1, median, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            low, high = v[bisect.bisect_left(v, q1 - 1.5 * (q3 - q1) - 1e-12)], v[bisect.bisect_right(v, q3 + 1.5 * (q3 - q1) + 1e-12) - 1]
            assert [s.q1, s.median, s.q3, s.lower_whisker, s.upper_whisker] == pytest.approx([q1, median, q3, low, high])
            assert s.n_outliers == sum(not low <= x <= high for x in v)
        else:
            assert s.q1 is s.n_outliers is None


def test_cells_of_three_resolutions(spark, city):
    polygons = defaultdict(dict)
    for f in tables.hex_features(spark, city.path).orderBy(F.desc("feature_id")).collect():
        polygons[f.properties.resolution][f.properties["index"]] = f.geometry.coordinates

    def inside(rings, x, y):
        return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]
                   for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])) % 2 == 1

    rows = cells.multi_resolution_cells(spark, city.path).collect()
    assert len(rows) == sum(n is not None for n in city.near)
    for r in rows[::25]:
        found = [min((i for i, rings in polygons[res].items() if inside(rings, r.longitude, r.latitude)), default=None) for res in (8, 9, 10)]
        assert found == [r.cell_res8, r.cell_res9, r.cell_res10]


def test_streams_end_like_the_tables(spark, city):
    for stream, table in ((jobs.stream_assign_cells, cells.assign_request_cells), (jobs.stream_anonymised_feed, privacy.anonymise_all_requests)):
        assert as_counts(stream(spark, city.path).collect()) == as_counts(table(spark, city.path).collect())
