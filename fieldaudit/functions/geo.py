"""Geospatial helpers for a spherical Earth, using Earth-centred coordinates in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert degrees to Cartesian ``x``, ``y`` and ``z``, avoiding the discontinuity at longitude 180."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the equivalent straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def euclidean_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    first_square, *other_squares = (component * component for component in components)
    return F.sqrt(sum(other_squares, first_square))
