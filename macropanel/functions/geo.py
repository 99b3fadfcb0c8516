"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"Unknown unit {unit!r}; use 'mi' or 'km'.")
    lat1, lon1, lat2, lon2 = (
        as_column(coordinate) for coordinate in (lat1, lon1, lat2, lon2)
    )
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Floating-point error can push the value just outside the domain of the arcsine.
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped)) * UNITS_PER_MILE[unit]
