"""Numeric helpers: half-even rounding, clipping, great-circle distance and nearby cubes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10**digits, round half to even, scale back; never returns -0.0.

    This is how NumPy rounds (``rint(x * 10**n) / 10**n``); Spark's ``round``
    rounds half up and ``bround`` works on the decimal value, and both can
    differ from it in the last digit.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c: Column, limit: float) -> Column:
    """Clip to [-limit, limit], keeping null as null (``least``/``greatest`` would not)."""
    return F.when(c > limit, F.lit(limit)).when(c < -limit, F.lit(-limit)).otherwise(c)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1) if isinstance(lat2, Column) else F.radians(F.lit(lat2) - lat1)
    dlon = F.radians(lon2 - lon1) if isinstance(lon2, Column) else F.radians(F.lit(lon2) - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def _metres_in_space(lat: Column, lon: Column, radius_km: float) -> tuple[Column, Column, Column]:
    radius, p, q = F.lit(radius_km * 1000), F.radians(lat), F.radians(lon)
    return radius * F.cos(p) * F.cos(q), radius * F.cos(p) * F.sin(q), radius * F.sin(p)


def cube_of(lat: Column, lon: Column, size_m: float, radius_km: float) -> Column:
    """Number of the cube of space that a position lies in; cubes have the same size everywhere, unlike squares of degrees."""
    x, y, z = (F.floor(v / size_m) for v in _metres_in_space(lat, lon, radius_km))
    return (x * (1 << 21) + y) * (1 << 21) + z


def cubes_near(lat: Column, lon: Column, size_m: float, reach_m: float, radius_km: float) -> Column:
    """Numbers of the cubes that may hold points within ``reach_m`` metres of a position; an array.

    The own cube of any position within reach is among them, so an equality join
    finds every such pair once.
    """
    # a hair's breadth more, as the sides of cubes are rounded
    reach = reach_m + 0.001
    x, y, z = (F.sequence(F.floor((v - reach) / size_m), F.floor((v + reach) / size_m)) for v in _metres_in_space(lat, lon, radius_km))
    flat = F.flatten(F.transform(x, lambda a: F.transform(y, lambda b: a * (1 << 21) + b)))
    return F.flatten(F.transform(flat, lambda ab: F.transform(z, lambda c: ab * (1 << 21) + c)))
