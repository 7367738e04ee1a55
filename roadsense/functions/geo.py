"""Ellipsoidal distance between two points, as a column expression.

A mid-latitude approximation on the WGS-84 ellipsoid: the meridional and
prime-vertical radii at the mean latitude scale the coordinate differences.
It is meant for city-scale distances away from the poles and the antimeridian.
"""

import math

import numpy as np
from pyspark.sql import Column, functions as F

# WGS-84 semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def ellipsoid_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in km between (lat1, lon1) and (lat2, lon2), given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    m = (la1 + la2) / 2
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(m), 2)
    north = F.lit(WGS84_A_KM * (1 - WGS84_E2)) / F.pow(w, 1.5) * (la2 - la1)
    east = F.lit(WGS84_A_KM) / F.sqrt(w) * F.cos(m) * (lo2 - lo1)
    return F.sqrt(north * north + east * east)


def ellipsoid_km_py(lat1, lon1, lat2, lon2):
    """The same formula for numbers or numpy arrays."""
    la1, lo1, la2, lo2 = map(np.radians, (lat1, lon1, lat2, lon2))
    m = (la1 + la2) / 2
    w = 1 - WGS84_E2 * np.sin(m) ** 2
    north = WGS84_A_KM * (1 - WGS84_E2) / w**1.5 * (la2 - la1)
    east = WGS84_A_KM / np.sqrt(w) * np.cos(m) * (lo2 - lo1)
    return np.sqrt(north * north + east * east)


def km_per_degree_bounds(lat_lo: float, lat_hi: float) -> tuple[float, float]:
    """Smallest km per degree of latitude and of longitude over a latitude band.

    Used to turn a km radius into a safe degree radius for grid searches.
    """
    best_n, best_e = float("inf"), float("inf")
    lo, hi = max(-89.9, lat_lo), min(89.9, lat_hi)
    steps = 64
    for i in range(steps + 1):
        lat = math.radians(lo + (hi - lo) * i / steps)
        w = 1 - WGS84_E2 * math.sin(lat) ** 2
        n = WGS84_A_KM * (1 - WGS84_E2) / w**1.5 * math.pi / 180
        e = WGS84_A_KM / math.sqrt(w) * math.cos(lat) * math.pi / 180
        best_n, best_e = min(best_n, n), min(best_e, e)
    return best_n, best_e
