"""Column expressions for positions: validity, distance and web map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The finest zoom level; tiles of a coarser one follow by dropping bits.
ZOOM = 12


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True for a latitude within -90..90 and a longitude within -180..180; null and NaN are outside."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def _tile(share: Column) -> Column:
    size = float(1 << ZOOM)
    return F.floor(F.least(F.greatest(share * size, F.lit(0.0)), F.lit(size - 1))).cast("int")


def tile_x(longitude: str = "longitude") -> Column:
    """Column of the web map tile at the finest zoom, 0 in the west."""
    return _tile((F.col(longitude) + 180) / 360)


def tile_y(latitude: str = "latitude") -> Column:
    """Row of the web map tile at the finest zoom, 0 in the north; the poles fall into the outermost rows."""
    slope = F.tan(F.radians(latitude))
    return _tile((1 - F.signum(slope) * F.asinh(F.abs(slope)) / math.pi) / 2)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
