"""Coordinates held as text, and great-circle distance.

The source keeps latitude and longitude as free text; empty, ``0``-padded,
``NaN`` or ``n/a`` values occur.  A coordinate is valid only when its trimmed
text parses as a finite number inside the legal range, so a missing point can
never turn into a distance of half the globe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for haversine distances.
EARTH_RADIUS_M = 6_371_000.0
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coordinate(text: Column | str, limit: float) -> Column:
    """Parse coordinate text; NULL unless finite and within [-limit, limit]."""
    t = F.col(text) if isinstance(text, str) else text
    # A cast alone would also read Java's number suffixes, as in "24.8d".
    v = F.when(F.trim(t).rlike(DECIMAL), F.trim(t).try_cast("double"))
    ok = v.isNotNull() & ~F.isnan(v) & (v >= -limit) & (v <= limit)
    return F.when(ok, v)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres; NULL when any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot above 1; unlike least(), when() keeps a NULL
    # input NULL instead of turning a missing point into half the globe.
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))
