"""Whole jobs on the given tables against independent brute-force Python versions."""

import hashlib
import heapq
import math
import os
import struct

import duckdb
import pytest

from urbangrid.plans import catchment, privacy, suburbs

R = 6378137.0


def _merc(lon, lat):
    return math.radians(lon) * R, math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) * R


def _moments(geom):
    area = mx = my = 0.0
    for part in geom:
        for k, ring in enumerate(part):
            pts = [(v["x"], v["y"]) for v in ring]
            if not pts:
                continue
            x0, y0 = pts[0]
            a2 = cx = cy = 0.0
            for i in range(len(pts)):
                ax, ay = pts[i][0] - x0, pts[i][1] - y0
                bx, by = pts[(i + 1) % len(pts)][0] - x0, pts[(i + 1) % len(pts)][1] - y0
                cr = ax * by - bx * ay
                a2, cx, cy = a2 + cr, cx + (ax + bx) * cr, cy + (ay + by) * cr
            if a2 == 0:
                continue
            s, a = (1 if k == 0 else -1), abs(a2) / 2
            area, mx, my = area + s * a, mx + s * a * (x0 + cx / (3 * a2)), my + s * a * (y0 + cy / (3 * a2))
    return area, mx, my


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _con(d):
    con = duckdb.connect()
    for t in ("service_requests", "suburbs", "road_nodes", "road_edges"):
        con.execute(f"create view {t} as select * from read_parquet('{d}/{t}.parquet')")
    return con


def test_suburb_centroids_brute_force(spark, mid_dir):
    con = _con(mid_dir)
    got = {r.suburb_id: r for r in suburbs.suburb_centroids(spark, mid_dir).collect()}
    for sid, geom in con.execute("select suburb_id, geometry from suburbs").fetchall():
        area, mx, my = _moments(geom)
        r = got[sid]
        assert math.isclose(r.area_m2, area, rel_tol=1e-9)
        assert math.isclose(r.centroid_lon, math.degrees(mx / area / R), abs_tol=1e-9)
        assert math.isclose(r.centroid_lat, math.degrees(math.atan(math.sinh(my / area / R))), abs_tol=1e-9)


def _catchment_brute(con, name, limit):
    area = mx = my = 0.0
    for (geom,) in con.execute("select geometry from suburbs where suburb_name = ?", [name]).fetchall():
        a, x, y = _moments(geom)
        area, mx, my = area + a, mx + x, my + y
    ox, oy = mx / area, my / area
    nodes = con.execute("select node_id, lon, lat from road_nodes").fetchall()
    pos = {n: _merc(lo, la) for n, lo, la in nodes}
    origin = min(((x - ox) ** 2 + (y - oy) ** 2, n) for n, (x, y) in pos.items())[1]
    adj = {}
    for s, t, w in con.execute("select src_node, dst_node, travel_seconds from road_edges").fetchall():
        if s in pos and t in pos:
            adj.setdefault(s, []).append((t, w))
    dist, pq = {origin: 0}, [(0, origin)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if d + w <= limit and d + w < dist.get(v, 1 << 60):
                dist[v] = d + w
                heapq.heappush(pq, (d + w, v))
    return pos, dist


def test_catchment_nodes_and_subsample_brute_force(spark, mid_dir):
    con = _con(mid_dir)
    pos, dist = _catchment_brute(con, catchment.DEFAULT_SUBURB, 60)
    got = {r.node_id: r.travel_seconds for r in catchment.catchment_nodes(spark, mid_dir).collect()}
    assert got == dist
    want = 0
    for lat, lon in con.execute("select latitude, longitude from service_requests").fetchall():
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            continue
        x, y = _merc(lon, lat)
        near = min(((px - x) ** 2 + (py - y) ** 2, n) for n, (px, py) in pos.items())[1]
        want += near in dist
    assert catchment.catchment_subsample(spark, mid_dir).count() == want


def _pseudonym(number: str) -> str:
    n = float(int(number))
    text = "_*" + str(int(n * n)) + "*_"
    raw = text.encode()
    data = bytes.fromhex("000000100000000100040009") + struct.pack(">I", len(raw)) + raw
    return hashlib.sha256(data).hexdigest()[:8]


def test_pseudonyms_of_every_request(spark, mid_dir):
    for r in privacy.pseudonymise_requests(spark, mid_dir).collect():
        assert r.hash_id == _pseudonym(r.notification_number)
