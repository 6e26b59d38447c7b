"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0

Point = tuple[ColumnOrName, ColumnOrName]


def great_circle_km(origin: Point, destination: Point) -> Column:
    """Return the haversine distance between (latitude, longitude) points in degrees; null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = (F.radians(degrees) for degrees in (*origin, *destination))
    lat_term = F.pow(F.sin((lat2 - lat1) / 2), 2)
    lon_term = F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    half_chord = F.sqrt(F.abs(lat_term + lon_term))
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )
