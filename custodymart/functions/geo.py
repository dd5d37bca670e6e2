"""Geospatial column expressions for coordinates and distances. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
WGS84_SRID = 4326


def is_complete_pair(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return true if neither coordinate is null or NaN."""
    return ~(F.isnull(x) | F.isnull(y) | F.isnan(x) | F.isnan(y))


def point_geometry(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build an EPSG:4326 point as ``struct<lon, lat, srid>``; null if either coordinate is null or NaN."""
    point = F.struct(
        as_column(longitude).alias("lon"),
        as_column(latitude).alias("lat"),
        F.lit(WGS84_SRID).alias("srid"),
    )
    return F.when(is_complete_pair(longitude, latitude), point)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance in kilometres, exactly 0 for equal coordinates."""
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
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to Cartesian coordinates on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def z_order(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Compute the Z-order (Morton) code of a point; sorting by it mostly preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(F.floor(degrees / 360 * 2**30)), 4, 10).cast("long")

    return spread_bits(as_column(latitude) + 90) * 2 + spread_bits(
        as_column(longitude) + 180
    )
