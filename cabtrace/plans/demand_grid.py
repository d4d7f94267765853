"""Area-weighted interpolation of zone-level demand onto the heatmap grid.

Trips are aggregated by zone first, so the cost of the geometry depends only on the map. The intersection
area of a zone's trapezoid and a cell has a closed form, which gives exact shares without polygon clipping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from cabtrace.operators import trapezoids
from cabtrace.operators.expand import explode_range
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.trips import ROUTE_KEYS
from cabtrace.operators.zone_map import zone_shapes
from cabtrace.sources.scratch import materialize

# A side whose horizontal extent is below this fraction of a cell is treated as vertical.
_VERTICAL_TOLERANCE = 1e-6


def demand_on_grid(
    trips: DataFrame, zones: DataFrame, cells_per_degree: int = 1_024
) -> DataFrame:
    """Return ``pickups`` and ``dropoffs`` per grid cell, ignoring endpoints in zones without geometry."""
    endpoints = trips.select(
        posexplode(array(*ROUTE_KEYS)).alias("end", "locationid")
    ).groupBy("locationid")
    demand = endpoints.agg(
        count_if(col("end") == 0).alias("pickups"),
        count_if(col("end") == 1).alias("dropoffs"),
    )
    shares_with_demand = cell_shares(zones, cells_per_degree).join(
        broadcast_if_small(materialize(demand, "demand")), "locationid"
    )
    return shares_with_demand.groupBy("cell_x", "cell_y").agg(
        *(
            F.sum(col(name) * col("share")).alias(name)
            for name in ("pickups", "dropoffs")
        )
    )


def cell_shares(zones: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the ``share`` of each zone's area that lies in each grid cell."""
    scaled_trapezoids = trapezoids.decompose_into_trapezoids(
        zone_shapes(zones)
    ).withColumns(
        {corner: col(corner) * cells_per_degree for corner in trapezoids.CORNER_COLUMNS}
    )
    grid_rows = explode_range(scaled_trapezoids, floor("bottom"), ceil("top"), "cell_y")
    y_bounds = {
        "low": greatest("bottom", "cell_y"),
        "high": least("top", col("cell_y") + 1),
    }
    x_bounds = {
        f"{side}_{name}": trapezoids.side_longitude_at(
            side, (y - col("bottom")) / (col("top") - col("bottom"))
        )
        for side in ("left", "right")
        for name, y in y_bounds.items()
    }
    west = floor(least("left_low", "left_high"))
    east = ceil(greatest("right_low", "right_high"))
    cells = explode_range(
        grid_rows.withColumns(y_bounds | x_bounds), west, east, "cell_x"
    )
    area = (col("high") - col("low")) * (
        _mean_width_west_of("right") - _mean_width_west_of("left")
    )
    areas = cells.groupBy(
        "locationid", *(col(axis).cast("int") for axis in ("cell_x", "cell_y"))
    ).agg(F.sum(area).alias("area"))
    areas = materialize(areas.filter("area > 0"), "cell-areas")
    zone_totals = broadcast_if_small(
        areas.groupBy("locationid").agg(F.sum("area").alias("total"))
    )
    return areas.join(zone_totals, "locationid").selectExpr(
        "locationid", "cell_x", "cell_y", "area / total AS share"
    )


def _mean_width_west_of(side: str) -> Column:
    """Return the fraction of the cell's width west of a trapezoid side, averaged over the height."""

    def clamp(x: Column) -> Column:
        return least(greatest(x, lit(0.0)), lit(1.0))

    def integral(x: Column) -> Column:
        return clamp(x) * clamp(x) / 2 + greatest(x - 1, lit(0.0))

    low, high = (col(f"{side}_{bound}") - col("cell_x") for bound in ("low", "high"))
    mean_width = (integral(high) - integral(low)) / (high - low)
    return when(
        F.abs(high - low) < _VERTICAL_TOLERANCE, clamp((low + high) / 2)
    ).otherwise(mean_width)
