"""Spherical Earth geometry. Locations are structs of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_location(location: Column) -> Column:
    """Check that the coordinates are in range and not the (0, 0) sentinel for "unknown"."""
    latitude = location["latitude"]
    longitude = location["longitude"]
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def to_cartesian_km(location: Column) -> dict[str, Column]:
    """Convert to geocentric x, y and z to avoid grid discontinuities at the poles and date line."""
    latitude = radians(location["latitude"])
    longitude = radians(location["longitude"])
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }
