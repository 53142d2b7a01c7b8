"""Coordinate parsing and distance calculations for `(longitude,latitude)` points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def longitude(point: ColumnOrName) -> Column:
    """Extract the longitude (first number) from a point string, or null if missing."""
    return _extract_number(point, 0)


def latitude(point: ColumnOrName) -> Column:
    """Extract the latitude (second number) from a point string, or null if missing."""
    return _extract_number(point, 1)


def great_circle_km(
    from_lon: ColumnOrName,
    from_lat: ColumnOrName,
    to_lon: ColumnOrName,
    to_lat: ColumnOrName,
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    delta_lat = F.radians(as_column(to_lat) - as_column(from_lat))
    delta_lon = F.radians(as_column(to_lon) - as_column(from_lon))
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    haversine = F.sin(delta_lat / 2) ** 2 + cos_lat_product * F.sin(delta_lon / 2) ** 2
    # Clamp to [0, 1]: floating-point error can push the value outside the domain of sqrt or asin.
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def _extract_number(text: ColumnOrName, index: int) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(_NUMBER), 0), index).cast("double")
