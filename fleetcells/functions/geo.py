"""Geospatial expressions on a spherical earth. Longitude (column `jd`) and latitude (`wd`) are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def is_valid_position(lon: Column, lat: Column) -> Column:
    """Return whether the coordinates are valid; never null. Devices without a GPS fix send (0, 0), NaN or null."""
    # Spark orders NaN above every number, so it fails the range check.
    is_valid = (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))
    return coalesce(is_valid, lit(False))


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the great-circle distance in metres using the haversine formula, or null if any input is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    hav_angle = haversine(lat_b - lat_a) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * haversine(lon_b - lon_a)
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return nanvl(asin(sqrt(hav_angle)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def to_cartesian(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert to earth-centred (x, y, z) in metres, which is continuous at the poles and the antimeridian."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return (
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_M,
    )
