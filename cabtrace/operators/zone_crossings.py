"""Line-zone intersections, with entry and exit points given as fractions of the line's length."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    flatten,
    inline,
    isnotnull,
    lead,
    lit,
    transform,
)

from cabtrace.functions import geojson
from cabtrace.functions.geo import interpolate, pack_cell
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.operators.zone_map import zone_shapes
from cabtrace.sources.scratch import materialize

# Tolerance in cell units and in fractions of an edge. An extra split is harmless; a missed one is not.
_TOLERANCE = 1e-6


def split_lines_by_zone(
    lines: DataFrame, keys: Sequence[str], zones: DataFrame
) -> DataFrame:
    """Split lines from ``x0, y0`` to ``x1, y1`` into segments with ``locationid``, ``enter`` and ``leave``.

    A line's zone can only change at a border, so each line is split at its intersections with
    border edges, found with a grid join. Each segment is assigned the zone of its midpoint.
    """
    borders = _border_edges(zones)
    cell_size = _choose_cell_size(borders)
    border_cells = _explode_grid_cells(borders, cell_size).withColumnsRenamed(
        {name: f"edge_{name}" for name in borders.columns}
    )
    denominator = "((x1 - x0) * (edge_y1 - edge_y0) - (y1 - y0) * (edge_x1 - edge_x0))"
    line_numerator = (
        "(edge_x0 - x0) * (edge_y1 - edge_y0) - (edge_y0 - y0) * (edge_x1 - edge_x0)"
    )
    edge_numerator = "(edge_x0 - x0) * (y1 - y0) - (edge_y0 - y0) * (x1 - x0)"
    intersections = (
        _explode_grid_cells(lines, cell_size)
        .join(broadcast_if_small(border_cells), "cell")
        .withColumn("enter", expr(f"try_divide({line_numerator}, {denominator})"))
        .filter(
            expr(f"try_divide({edge_numerator}, {denominator})").between(
                -_TOLERANCE, 1 + _TOLERANCE
            )
        )
        .filter("enter > 0 AND enter < 1")
        .select(*lines.columns, "enter")
    )
    exit_fraction = lead("enter", 1, 1.0).over(
        Window.partitionBy(*keys).orderBy("enter")
    )
    midpoint = (col("enter") + col("leave")) / 2
    segments = (
        intersections.unionByName(lines.withColumn("enter", lit(0.0)))
        .withColumn("leave", exit_fraction)
        .filter("enter < leave")
        .withColumns(
            {
                "lon": interpolate("x0", "x1", midpoint),
                "lat": interpolate("y0", "y1", midpoint),
            }
        )
    )
    located = ZoneIndex(zones).locate(segments).filter(isnotnull("locationid"))
    return located.select(*keys, "locationid", "enter", "leave")


def _border_edges(zones: DataFrame) -> DataFrame:
    edges = flatten(transform(flatten("multipolygon"), geojson.ring_edges))
    return materialize(zone_shapes(zones).select(inline(edges)), "zone-borders")


def _choose_cell_size(edges: DataFrame) -> float:
    """Size cells for about one edge each, assuming uniform density, but no smaller than the mean edge length."""
    edge_count, extent, mean_length = edges.selectExpr(
        "count(*)",
        "greatest(max(x0) - min(x0), max(y0) - min(y0))",
        "avg(hypot(x1 - x0, y1 - y0))",
    ).first()
    return max(extent / math.sqrt(edge_count), mean_length) if edge_count else 1.0


def _explode_grid_cells(segments: DataFrame, cell_size: float) -> DataFrame:
    """Explode each segment into one row per square grid cell it intersects, one grid column at a time."""

    def explode_cells_sql(low: str, high: str) -> str:
        first = f"floor({low} / {cell_size}D - {_TOLERANCE}D)"
        last = f"floor({high} / {cell_size}D + {_TOLERANCE}D)"
        return f"explode(sequence({first}, {last}))"

    def interpolate_y_sql(grid_x: str, fraction_if_vertical: int) -> str:
        fraction = f"coalesce(try_divide(({grid_x}) * {cell_size}D - x0, x1 - x0), {fraction_if_vertical}D)"
        return f"y0 + greatest(0D, least(1D, {fraction})) * (y1 - y0)"

    return (
        segments.selectExpr(
            "*", f"{explode_cells_sql('least(x0, x1)', 'greatest(x0, x1)')} AS _x"
        )
        .selectExpr(
            "*",
            f"{interpolate_y_sql(f'_x - {_TOLERANCE}D', 0)} AS _west",
            f"{interpolate_y_sql(f'_x + 1 + {_TOLERANCE}D', 1)} AS _east",
        )
        .selectExpr(
            "*",
            f"{explode_cells_sql('least(_west, _east)', 'greatest(_west, _east)')} AS _y",
        )
        .select(*segments.columns, pack_cell("_x", "_y").alias("cell"))
    )
