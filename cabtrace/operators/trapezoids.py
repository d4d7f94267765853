"""Decomposition of zone geometries into trapezoids with horizontal top and bottom edges.

Each trapezoid is defined by six coordinates, so point-in-polygon tests and point sampling reduce
to arithmetic on a joined row, regardless of how many vertices, holes and polygons the zone has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    posexplode,
    row_number,
    transform,
    when,
)

from cabtrace.functions import geojson

CORNER_COLUMNS = (
    "bottom",
    "top",
    "left_bottom",
    "left_top",
    "right_bottom",
    "right_top",
)

_SLAB_KEYS = ("feature_id", "locationid", "polygon", "bottom", "top")

# Fractions of a slab's height at which to split it so that no two edges intersect inside it.
# A valid polygon has the same edge order at the bottom and the top, so it needs no extra splits.
_SLAB_CUTS_SQL = """
    CASE WHEN edges.x_top = array_sort(edges.x_top) THEN array(0D, 1D)
    ELSE array_sort(array_union(array(0D, 1D), filter(
        flatten(transform(edges, a -> transform(edges, b -> try_divide(
            b.x_bottom - a.x_bottom, (b.x_bottom - a.x_bottom) - (b.x_top - a.x_top))))),
        share -> share > 0 AND share < 1)))
    END"""


def decompose_into_trapezoids(shapes: DataFrame) -> DataFrame:
    """Return the trapezoids that exactly tile each polygon of each feature.

    Each polygon is split into slabs at the latitudes of its vertices. Each slab is swept from west
    to east, keeping the spans between edges that are inside the exterior ring and outside all holes.
    """
    edges = _split_at_intersections(_edges_by_slab(shapes))
    x_order = col("x_bottom") + col("x_top")
    is_entering = (
        row_number().over(Window.partitionBy(*_SLAB_KEYS, "ring").orderBy(x_order)) % 2
        == 1
    )
    depth_deltas = edges.withColumn(
        "step", when(is_entering == (col("ring") == 0), 1).otherwise(-1)
    )
    sweep_window = Window.partitionBy(*_SLAB_KEYS).orderBy(x_order, "step")
    spans = depth_deltas.select(
        *_SLAB_KEYS,
        col("x_bottom").alias("left_bottom"),
        col("x_top").alias("left_top"),
        lead("x_bottom").over(sweep_window).alias("right_bottom"),
        lead("x_top").over(sweep_window).alias("right_top"),
        F.sum("step")
        .over(sweep_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("depth"),
    )
    return spans.filter((col("depth") == 1) & (trapezoid_area() > 0)).drop("depth")


def trapezoid_area() -> Column:
    return expr(
        "((right_bottom - left_bottom) + (right_top - left_top)) / 2 * (top - bottom)"
    )


def contains(lon: Column, lat: Column) -> Column:
    """Check whether the row's trapezoid contains a point. Only the south and west edges are inclusive."""
    within_height = (lat >= col("bottom")) & (lat < col("top"))
    fraction = (lat - col("bottom")) / (col("top") - col("bottom"))
    return (
        within_height
        & (lon >= side_longitude_at("left", fraction))
        & (lon < side_longitude_at("right", fraction))
    )


def side_longitude_at(side: str, fraction: Column) -> Column:
    """Interpolate the longitude of the ``left`` or ``right`` side at a fraction of the trapezoid's height."""
    return col(f"{side}_bottom") + fraction * expr(f"{side}_top - {side}_bottom")


def _edges_by_slab(shapes: DataFrame) -> DataFrame:
    """Return one row per edge and slab it spans, with the edge's longitude at the slab's bottom and top."""
    polygons = shapes.select(
        "feature_id", "locationid", posexplode("multipolygon").alias("polygon", "rings")
    ).select(
        "feature_id",
        "locationid",
        "polygon",
        expr(
            "sort_array(array_distinct(transform(flatten(rings), p -> p[1] + 0D))) AS levels"
        ),
        transform("rings", geojson.ring_edges).alias("rings"),
    )
    edges = (
        polygons.selectExpr("*", "posexplode(rings) AS (ring, edges)")
        .selectExpr("*", "inline(edges)")
        .filter("y0 != y1")
        .selectExpr(
            "*",
            """explode(sequence(array_position(levels, least(y0, y1)),
                                array_position(levels, greatest(y0, y1)) - 1)) AS level""",
        )
        .selectExpr("*", "levels[level - 1] AS bottom", "levels[level] AS top")
    )
    # Use the original coordinates at endpoints so that edges sharing a vertex match exactly.
    x_template = "if({y} = y1, x1, x0 + ({y} - y0) / (y1 - y0) * (x1 - x0)) AS x_{y}"
    return edges.selectExpr(
        *_SLAB_KEYS, x_template.format(y="bottom"), x_template.format(y="top"), "ring"
    )


def _split_at_intersections(edges: DataFrame) -> DataFrame:
    """Split slabs further where an invalid ring intersects itself or another ring."""
    slabs = edges.groupBy(*_SLAB_KEYS).agg(
        expr("sort_array(collect_list(struct(x_bottom, x_top, ring))) AS edges")
    )
    split_edges = (
        slabs.selectExpr("*", f"{_SLAB_CUTS_SQL} AS cuts")
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS part")
        .selectExpr("*", "cuts[part - 1] AS low", "cuts[part] AS high", "inline(edges)")
    )
    interpolation_template = (
        "if({share} = 1, {b}, {a} + {share} * ({b} - {a})) AS {name}"
    )
    return split_edges.selectExpr(
        "feature_id",
        "locationid",
        "polygon",
        "ring",
        interpolation_template.format(a="bottom", b="top", share="low", name="bottom"),
        interpolation_template.format(a="bottom", b="top", share="high", name="top"),
        interpolation_template.format(
            a="x_bottom", b="x_top", share="low", name="x_bottom"
        ),
        interpolation_template.format(
            a="x_bottom", b="x_top", share="high", name="x_top"
        ),
    )
