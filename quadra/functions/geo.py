"""Coordinate expressions: scale repair, haversine distance and the region box."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS


def _finite_nonzero(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) & (c != 0)


def rescale_axis(c: Column, limit: float) -> Column:
    """Divide by 10 until ``abs(value) < limit``, stopping at the first legal value.

    Values stored without a decimal point (``-257357044``) come back to degrees
    (``-25.7357044``). The loop runs one step per needed division, so it is
    bounded by the magnitude of the value; legal values are returned as is.
    """
    steps = F.greatest(F.lit(0).cast("long"), F.ceil(F.log10(F.abs(c) / F.lit(limit)))) + 1
    scaled = F.aggregate(
        F.sequence(F.lit(1).cast("long"), steps),
        c,
        lambda acc, _i: F.when(F.abs(acc) >= limit, acc / 10.0).otherwise(acc),
    )
    return F.when(F.abs(c) < limit, c).otherwise(scaled)


def repaired_point(lat: Column, lng: Column) -> tuple[Column, Column]:
    """Repaired (latitude, longitude): NULL unless both are finite and non-zero,
    rescaled into range and rounded to 7 decimal places."""
    ok = _finite_nonzero(lat) & _finite_nonzero(lng)
    null = F.lit(None).cast("double")
    rlat = F.when(ok, F.round(rescale_axis(lat, 90.0), 7)).otherwise(null)
    rlng = F.when(ok, F.round(rescale_axis(lng, 180.0), 7)).otherwise(null)
    return rlat, rlng


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                radius_m: float = DEFAULT_PARAMS.earth_radius_m) -> Column:
    """Great-circle distance in metres; NULL when any input is NULL."""
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    sphi = F.sin(dphi / 2)
    slmb = F.sin(dlmb / 2)
    a = sphi * sphi + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * slmb * slmb
    root = F.sqrt(a)
    # Rounding can push the root a hair above 1, where asin is undefined.
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_m) * F.asin(root)


def whole_metres(distance: Column) -> Column:
    """Round a distance half to even to whole metres, as a bigint."""
    return F.bround(distance, 0).cast("long")


def in_box(lat: Column, lng: Column, params=DEFAULT_PARAMS) -> Column:
    return lat.between(*params.region_lat) & lng.between(*params.region_lng)
