"""Great-circle distance and a grid for finding nearby stations without a cross join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def chord_for_km(max_km: float) -> float:
    """Straight-line distance on the unit sphere matching ``max_km`` along the surface."""
    return 2.0 * math.sin(min(math.pi, max_km / EARTH_RADIUS_KM) / 2.0)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, lam = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def grid_cell(lat: Column, lon: Column, max_km: float) -> Column:
    """Cell of a 3-D grid over unit vectors whose side is the chord of ``max_km``.

    Two points within ``max_km`` differ by at most one side in each
    coordinate, so they lie in the same or adjacent cells. Unlike a lat/lon
    grid this has no seam at the antimeridian and no crowding at the poles.
    """
    side = chord_for_km(max_km)
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz")
    )


def neighbour_cells(cell: Column) -> Column:
    """The 27 cells at offset -1, 0 or +1 in each coordinate of ``cell``."""
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(
        *[
            F.struct(
                (cell["cx"] + dx).alias("cx"),
                (cell["cy"] + dy).alias("cy"),
                (cell["cz"] + dz).alias("cz"),
            )
            for dx, dy, dz in offsets
        ]
    )
