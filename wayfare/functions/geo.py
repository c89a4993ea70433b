"""Places on a sphere of the Earth's mean radius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def is_place(lat: str = "lat", lon: str = "lon") -> Column:
    """True for coordinates that exist; false for nulls and NaN."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula, which is exact for near points too."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    part = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def position_km(lat: Column, lon: Column) -> list[Column]:
    """The place in three dimensions. Two places are never further apart there than along the sphere."""
    flat = EARTH_KM * F.cos(F.radians(lat))
    return [flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), EARTH_KM * F.sin(F.radians(lat))]
