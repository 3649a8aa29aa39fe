"""Geospatial coordinate and distance functions.

Locations are 3D Cartesian points, in kilometres from the centre of the Earth. The Euclidean
distance between two points (the *chord* length) increases with their great-circle distance, and
needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, least, lit, radians, sin

from sojourn.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether coordinates are in range and are not the placeholder (0, 0)."""
    abs_lat = F.abs(latitude)
    abs_lon = F.abs(longitude)
    return coalesce(
        (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0), lit(False)
    )


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert coordinates in degrees to Cartesian ``x``, ``y`` and ``z`` columns."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_KM).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def chord_to_km(chord: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    half_angle = asin(least(as_column(chord) / (2 * EARTH_RADIUS_KM), lit(1.0)))
    return half_angle * (2 * EARTH_RADIUS_KM)
