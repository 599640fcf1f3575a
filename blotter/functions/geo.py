"""Geodesy expressions: located rows, haversine distance and 1-km rings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import ColumnOrName, col

# Earth radius in km used for distances around the city (a local radius, not 6371).
EARTH_RADIUS_KM = 6368.607

_INF = float("inf")


def is_located(lat: ColumnOrName = "latitude", lng: ColumnOrName = "longitude") -> Column:
    """True when both coordinates are present and finite (not null, NaN or infinite).

    Never null.  The explicit ``isNotNull`` terms let Catalyst push the null
    checks into the Parquet scan.  There is no range check: far-away points stay.
    """
    la, lo = col(lat), col(lng)
    # NaN compares greater than infinity in Spark, so `abs(x) < inf` rejects both.
    return la.isNotNull() & lo.isNotNull() & (F.abs(la) < _INF) & (F.abs(lo) < _INF)


def haversine_km(
    lat: ColumnOrName,
    lng: ColumnOrName,
    lat0: ColumnOrName,
    lng0: ColumnOrName,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between (lat, lng) and (lat0, lng0), in degrees.

    a = sin²(Δlat/2) + cos(lat0)·cos(lat)·sin²(Δlng/2), clamped to at most 1,
    km = 2·R·atan2(√a, √(1−a)).
    """
    la, lo, la0, lo0 = col(lat), col(lng), col(lat0), col(lng0)
    half_dlat = F.sin(F.radians(la - la0) / 2)
    half_dlng = F.sin(F.radians(lo - lo0) / 2)
    a = half_dlat * half_dlat + F.cos(F.radians(la0)) * F.cos(F.radians(la)) * (
        half_dlng * half_dlng
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def ring_of(km: ColumnOrName) -> Column:
    """1-km ring index: ring d holds distances d <= km < d + 1."""
    return F.floor(col(km)).cast("int")


def ring_area(ring: ColumnOrName) -> Column:
    """Planar area in km² of the ring from d to d + 1 km: π·(2d + 1)."""
    return F.lit(math.pi) * (col(ring) * 2 + 1)
