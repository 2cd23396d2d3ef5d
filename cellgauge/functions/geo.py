"""Expressions over the ``latitude`` and ``longitude`` columns, evaluated in double precision."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


class Bounds(NamedTuple):
    """A bounding box in degrees. It crosses the antimeridian if ``west`` exceeds ``east``."""

    south: float
    west: float
    north: float
    east: float


WORLD = Bounds(south=-90.0, west=-180.0, north=90.0, east=180.0)


def _lat_lon_columns() -> tuple[Column, Column]:
    return F.col("latitude").cast("double"), F.col("longitude").cast("double")


def is_within_bounds(bounds: Bounds = WORLD) -> Column:
    """Return whether the coordinates lie within the bounding box, edges included."""
    lat, lon = _lat_lon_columns()
    within_west = lon >= bounds.west
    within_east = lon <= bounds.east
    lon_in_range = (
        within_west & within_east
        if bounds.west <= bounds.east
        else within_west | within_east
    )
    return lat.between(bounds.south, bounds.north) & lon_in_range


def geo_point() -> Column:
    """Return the coordinates as a ``(lat, lon)`` struct, or null if either is missing or out of range."""
    point = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return F.when(is_within_bounds(WORLD), point)


def map_tile(zoom: int) -> tuple[Column, Column]:
    """Return the Web Mercator tile ``(x, y)``, clamped to the grid so that the poles map to valid tiles."""
    lat, lon = _lat_lon_columns()
    normalized_x = (lon + 180) / 360
    normalized_y = (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    grid_size = 2**zoom

    def to_tile_index(coordinate: Column) -> Column:
        return F.floor(
            F.least(
                F.greatest(coordinate * grid_size, F.lit(0.0)), F.lit(grid_size - 1.0)
            )
        ).cast("int")

    return to_tile_index(normalized_x), to_tile_index(normalized_y)


def cartesian_point() -> Column:
    """Return Earth-centred ``(x, y, z)`` coordinates in km, avoiding edge cases at the poles and antimeridian."""
    lat, lon = (F.radians(angle) for angle in _lat_lon_columns())
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
