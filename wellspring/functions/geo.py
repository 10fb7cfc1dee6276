"""Great-circle distance and the grid used to prune spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0

# Metres per degree of latitude on that sphere.
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180.0


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def cell_of(value: Column, cell_deg: float) -> Column:
    """Index of the grid cell holding a coordinate."""
    return F.floor(value / F.lit(cell_deg)).cast("long")
