"""Web Mercator pixel coordinates, as tile maps place points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LATITUDE = 85.0511287798  # the latitude at which the square world map ends
TILE_PX = 256


def world_px(zoom: Column | int) -> Column:
    z = zoom if isinstance(zoom, Column) else F.lit(zoom)
    return F.lit(TILE_PX) * F.pow(F.lit(2.0), z)


def pixel_x(lng: Column, zoom: Column | int) -> Column:
    return world_px(zoom) * (lng + F.lit(180.0)) / F.lit(360.0)


def pixel_y(lat: Column, zoom: Column | int) -> Column:
    clamped = F.radians(F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), lat)))
    merc = F.log(F.tan(clamped) + F.lit(1.0) / F.cos(clamped))
    return world_px(zoom) * (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0)


def usable_point(coordinates: Column) -> Column:
    """True when a coordinate array holds exactly two non-NULL numbers."""
    return (
        coordinates.isNotNull()
        & (F.size(coordinates) == 2)
        & coordinates.getItem(0).isNotNull()
        & coordinates.getItem(1).isNotNull()
    )
