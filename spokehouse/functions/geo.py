"""Geospatial expressions that assume a spherical Earth. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_on_earth(latitude: Column, longitude: Column) -> Column:
    """Return whether the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_metres(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z coordinates, which have no discontinuity at the poles or the antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    radius = EARTH_RADIUS_KM * 1000
    return (
        radius * F.cos(lat) * F.cos(lon),
        radius * F.cos(lat) * F.sin(lon),
        radius * F.sin(lat),
    )
