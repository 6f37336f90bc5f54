"""Map projections as Spark column expressions.

Spherical Web Mercator (EPSG:3857) and UTM on the WGS 84 ellipsoid (EPSG:326xx/327xx),
written as closed-form trigonometric expressions so that they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Web Mercator radius (metres).
MERCATOR_RADIUS = 6378137.0

# WGS 84 ellipsoid: semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

# UTM: scale on the central meridian, false easting and the southern false northing (metres).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def mercator_x(lon) -> Column:
    return F.radians(_c(lon)) * F.lit(MERCATOR_RADIUS)


def mercator_y(lat) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2)) * F.lit(MERCATOR_RADIUS)


def mercator_lon(x) -> Column:
    return F.degrees(_c(x) / F.lit(MERCATOR_RADIUS))


def mercator_lat(y) -> Column:
    return F.degrees(F.atan(F.sinh(_c(y) / F.lit(MERCATOR_RADIUS))))


def _series():
    """Kruger series coefficients to fourth order in the third flattening n."""
    n = WGS84_F / (2 - WGS84_F)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    big_a = WGS84_A / (1 + n) * (1 + n2 / 4 + n4 / 64)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440,
        61 * n3 / 240 - 103 * n4 / 140,
        49561 * n4 / 161280,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440,
        17 * n3 / 480 - 37 * n4 / 840,
        4397 * n4 / 161280,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
        56 * n3 / 15 - 136 * n4 / 35,
        4279 * n4 / 630,
    ]
    return n, big_a, alpha, beta, delta


def utm_central_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def snap_to_grid(value, size: float) -> Column:
    """Nearest multiple of ``size`` (exact halves to even), grid origin 0."""
    return F.bround(_c(value) / F.lit(float(size)), 0) * F.lit(float(size))


def is_located(lat="latitude", lon="longitude") -> Column:
    """Both coordinates present and not NaN."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def coord_missing(c) -> Column:
    c = _c(c)
    return c.isNull() | F.isnan(c)


def with_utm(df, lon: str, lat: str, out_x: str, out_y: str, zone: int = 34, south: bool = True):
    """Add UTM easting and northing columns, computed in stages.

    Each stage's intermediate values are separate columns referenced several times by
    the next stage, so the optimizer keeps them apart and generated code stays small.
    """
    n, big_a, alpha, _, _ = _series()
    k = 2 * math.sqrt(n) / (1 + n)
    t = "__utm"
    phi = F.radians(F.col(lat))
    df = df.withColumns({
        f"{t}_t": F.sinh(F.atanh(F.sin(phi)) - F.lit(k) * F.atanh(F.lit(k) * F.sin(phi))),
        f"{t}_lam": F.radians(F.col(lon) - F.lit(utm_central_meridian(zone))),
    })
    tt, lam = F.col(f"{t}_t"), F.col(f"{t}_lam")
    df = df.withColumns({
        f"{t}_xp": F.atan(tt / F.cos(lam)),
        f"{t}_ep": F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tt * tt)),
    })
    xi_p, eta_p = F.col(f"{t}_xp"), F.col(f"{t}_ep")
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    northing = F.lit(UTM_K0 * big_a) * xi
    if south:
        northing = northing + F.lit(UTM_FALSE_NORTHING_SOUTH)
    df = df.withColumns({out_x: F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * big_a) * eta, out_y: northing})
    return df.drop(f"{t}_t", f"{t}_lam", f"{t}_xp", f"{t}_ep")


def with_utm_inverse(df, easting: str, northing: str, out_lon: str, out_lat: str, zone: int = 34,
                     south: bool = True):
    """Add longitude and latitude columns from UTM easting and northing, computed in stages."""
    n, big_a, _, beta, delta = _series()
    t = "__iutm"
    nn = F.col(northing) - F.lit(UTM_FALSE_NORTHING_SOUTH) if south else F.col(northing)
    df = df.withColumns({
        f"{t}_xi": nn / F.lit(UTM_K0 * big_a),
        f"{t}_eta": (F.col(easting) - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * big_a),
    })
    xi, eta = F.col(f"{t}_xi"), F.col(f"{t}_eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    df = df.withColumns({f"{t}_xp": xi_p, f"{t}_ep": eta_p})
    xp, ep = F.col(f"{t}_xp"), F.col(f"{t}_ep")
    df = df.withColumns({f"{t}_chi": F.asin(F.sin(xp) / F.cosh(ep)),
                         f"{t}_lam": F.atan2(F.sinh(ep), F.cos(xp))})
    chi = F.col(f"{t}_chi")
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    df = df.withColumns({out_lon: F.degrees(F.col(f"{t}_lam")) + F.lit(utm_central_meridian(zone)),
                         out_lat: F.degrees(phi)})
    return df.drop(f"{t}_xi", f"{t}_eta", f"{t}_xp", f"{t}_ep", f"{t}_chi", f"{t}_lam")
