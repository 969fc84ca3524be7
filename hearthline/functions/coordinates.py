"""Geographic coordinate helpers: bounding box checks, map projection and distance."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, log, radians, sin, sqrt, tan, when

from hearthline.functions.columns import built_once, flag

WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"

MERCATOR_RADIUS_M = 6_378_137.0
EARTH_RADIUS_M = 6_371_000.0


class BoundingBox(NamedTuple):
    """Inclusive longitude and latitude bounds."""

    west: float
    south: float
    east: float
    north: float


CALIFORNIA = BoundingBox(west=-124.5, south=32.0, east=-114.0, north=42.1)


@built_once
def usable_coordinates(region: BoundingBox = CALIFORNIA) -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null and within ``region``."""
    return flag(
        col("latitude").between(region.south, region.north)
        & col("longitude").between(region.west, region.east)
    )


def resolve_crs(crs_name: Column) -> Column:
    """Map a GeoJSON ``crs`` name to its EPSG code: WGS84 if the name is missing, null if it is unsupported."""
    is_wgs84 = (
        crs_name.isNull() | crs_name.endswith("CRS84") | crs_name.endswith("4326")
    )
    return when(is_wgs84, WGS84).when(crs_name.endswith("3857"), WEB_MERCATOR)


def to_web_mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project a point to spherical Web Mercator x and y, in metres."""
    return (
        MERCATOR_RADIUS_M * radians(longitude),
        MERCATOR_RADIUS_M * log(tan(math.pi / 4 + radians(latitude) / 2)),
    )


def project_point(
    longitude: Column, latitude: Column, crs: Column
) -> tuple[Column, Column]:
    """Project a point to x and y in ``crs``. Both are null if the CRS is unsupported."""
    x, y = to_web_mercator(longitude, latitude)
    is_wgs84 = crs == WGS84
    is_mercator = crs == WEB_MERCATOR
    return when(is_wgs84, longitude).when(is_mercator, x), when(
        is_wgs84, latitude
    ).when(is_mercator, y)


def haversine_metres(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))
