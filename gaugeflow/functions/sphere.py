"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in metres between two positions given in degrees."""
    lat_term = sin(radians(col(lat_b) - col(lat_a)) / 2)
    lon_term = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian() -> Column:
    """Convert a position to a struct of geocentric ``x``, ``y`` and ``z`` in metres.

    Euclidean distance between these points ranks pairs the same way as great-circle distance, and
    a spatial grid over them has no discontinuity at the poles or the antimeridian.
    """
    lat = radians("latitude")
    lon = radians("longitude")
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def chord_length_m(arc_m: float) -> float:
    """Convert a great-circle arc length to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def has_position() -> Column:
    """Check that the position is not (0, 0), the inventories' placeholder for unknown."""
    return (col("latitude") != 0) | (col("longitude") != 0)
