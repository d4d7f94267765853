"""Geospatial expressions for coordinate validation, distances, grid cells and web map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    isnotnull,
    least,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    tan,
    when,
)

from cabtrace.functions.numbers import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are in range. False for NaN and never true for a null coordinate."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def has_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are both non-null, without validating their range."""
    return isnotnull("lat") & isnotnull("lon")


def grid_cell(
    cells_per_degree: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices of a valid position."""
    return [
        floor(as_column(lon) * cells_per_degree).cast("int").alias("cell_x"),
        floor(as_column(lat) * cells_per_degree).cast("int").alias("cell_y"),
    ]


def pack_cell(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pack two 32-bit cell coordinates into one long that sorts by x, then y."""
    low_bits = as_column(y).cast("long").bitwiseAND(0xFFFFFFFF).bitwiseXOR(0x80000000)
    return shiftleft(as_column(x).cast("long"), 32).bitwiseOR(low_bits)


def unpack_cell(cell: ColumnOrName) -> tuple[Column, Column]:
    x = shiftright(cell, 32)
    y = as_column(cell).bitwiseAND(0xFFFFFFFF) - 0x80000000
    return x.cast("int"), y.cast("int")


def haversine_metres(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    lon_term = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    # Rounding can push the value just above 1 for antipodal points. `least` would turn a null into 1.
    clamped = when(haversine > 1.0, 1.0).otherwise(haversine)
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_METRES)


def to_ecef(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Convert to spherical ECEF x, y, z in metres, avoiding antimeridian and polar discontinuities."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_METRES
    return [
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_METRES,
    ]


def mercator_tile(
    zoom: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Return the Web Mercator ``tile_x`` and ``tile_y``, with the origin in the north-west."""
    tiles_per_axis = 2**zoom
    x_fraction = (as_column(lon) + 180) / 360
    y_fraction = (1 - asinh(tan(radians(lat))) / math.pi) / 2
    return [
        least(floor(fraction * tiles_per_axis), lit(tiles_per_axis - 1))
        .cast("int")
        .alias(name)
        for fraction, name in ((x_fraction, "tile_x"), (y_fraction, "tile_y"))
    ]


def interpolate(
    start: ColumnOrName, end: ColumnOrName, fraction: ColumnOrName
) -> Column:
    """Linearly interpolate one coordinate at ``fraction``, treating degrees as planar."""
    return as_column(start) + as_column(fraction) * (as_column(end) - as_column(start))
