"""Distance joins implemented as equi-joins on a 3D grid of cubes in ECEF coordinates.

The grid is uniform, with no discontinuity at the poles or the antimeridian. Chord length never
exceeds great-circle distance, so no pair within the search radius is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from cabtrace.functions.geo import to_ecef

CUBE_KEYS = ["cube_x", "cube_y", "cube_z"]

_ROUNDING_TOLERANCE_METRES = 1e-3


def cube_columns(
    cube_size: float, lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return the join key columns of the cube containing a valid position."""
    return {
        name: floor(axis / cube_size).cast("int")
        for name, axis in zip(CUBE_KEYS, to_ecef(lat, lon))
    }


def explode_neighbour_cubes(
    points: DataFrame,
    radius_metres: float,
    cube_size: float,
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Explode each point into one row per cube that may contain a position within ``radius_metres``."""
    padded_radius = radius_metres + _ROUNDING_TOLERANCE_METRES
    points = points.withColumns(dict(zip(CUBE_KEYS, to_ecef(lat, lon))))
    for name in CUBE_KEYS:
        first, last = (
            floor((col(name) + offset) / cube_size).cast("int")
            for offset in (-padded_radius, padded_radius)
        )
        points = points.withColumn(name, explode(sequence(first, last)))
    return points
