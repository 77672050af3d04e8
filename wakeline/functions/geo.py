"""Great-circle distance and web-map projection as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Semi-major axis of the WGS84 ellipsoid, the radius of the web-map sphere.
WEB_MERCATOR_RADIUS_M = 6378137.0
KM_PER_NAUTICAL_MILE = 1.852


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km; NULL in, NULL out.

    The inner term is clamped at 1 with ``when`` rather than ``least`` so that a
    NULL input stays NULL instead of becoming the clamp value.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


# Relative padding of a reach, covering floating-point rounding of the distance test.
_REACH_PAD = 1.001


def reach_degrees(lat: Column | str, km: float) -> tuple[Column, Column]:
    """How far ``km`` reaches from a place, in degrees of latitude and of longitude.

    In longitude the reach grows with latitude, so it is taken at the highest
    latitude it can touch.
    """
    ang = km / EARTH_RADIUS_KM
    dlat = F.lit(math.degrees(ang) * _REACH_PAD)
    top = F.least(F.abs(_col(lat)) + dlat, F.lit(89.9))
    dlon = F.degrees(2 * F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang / 2)) / F.cos(F.radians(top))))) * _REACH_PAD
    return dlat, dlon


def knots(km: Column, seconds: Column) -> Column:
    """Implied speed in knots, 0 when the time gap is not positive or missing."""
    return F.when(seconds > 0, km / KM_PER_NAUTICAL_MILE / (seconds / 3600.0)).otherwise(F.lit(0.0))


def mercator_x(lon: Column | str) -> Column:
    """Web-map (EPSG:3857) easting in metres."""
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Web-map (EPSG:3857) northing in metres."""
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same distance as DuckDB SQL text, for the check queries."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


# Slack, in units of the last kept digit, under which a value counts as a tie.
# Means of two 6-decimal coordinates are exact ties in decimal but land just
# below or above them in binary; the slack rounds them away from zero as the
# decimal value would be.
_TIE_SLACK = 1e-6


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, treating binary
    near-ties as ties; NULL stays NULL."""
    x = _col(c)
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + _TIE_SLACK) / scale


def round_half_away_sql(x: str, digits: int) -> str:
    """DuckDB form of :func:`round_half_away`."""
    scale = float(10**digits)
    return f"(sign({x}) * floor(abs({x}) * {scale!r} + 0.5 + {_TIE_SLACK!r}) / {scale!r})"
