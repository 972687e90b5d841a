"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
AXES = ("x", "y", "z")


def is_valid_lat_lon(lat: str = "open_data_lat", lon: str = "open_data_lon") -> Column:
    """Check whether the latitude and longitude columns are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres.

    Euclidean distance is monotonic in great-circle distance and needs no special handling at the poles or the
    antimeridian, which makes it suitable for pruning.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )
