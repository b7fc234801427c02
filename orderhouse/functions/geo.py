"""Great-circle distance and address resolution expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Address parts tried in order for a place's city name.
CITY_PARTS = ("city", "town", "village", "municipality", "county")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot into [0, 1]; a null input stays null (unlike
    # least/greatest, which skip nulls).
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def first_nonempty(*cols: Column) -> Column:
    """First argument that is neither null nor the empty string, else null."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def address_city(address: Column) -> Column:
    return first_nonempty(*[address.getField(p) for p in CITY_PARTS])


def address_state(address: Column) -> Column:
    return address.getField("state")
