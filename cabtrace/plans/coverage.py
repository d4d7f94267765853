"""Fleet coverage and hotspot reports on a spatial grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from cabtrace.functions.clock import HOUR_MS
from cabtrace.functions.geo import grid_cell, is_valid_position, pack_cell, unpack_cell
from cabtrace.functions.numbers import floor_to
from cabtrace.operators.components import connected_components
from cabtrace.sources.ping_store import PARTITION_COLUMNS
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite

# 2**15 registers give a standard error of about half a percent in at most 32 KB per sketch.
_SKETCH_BITS = 15

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def write_hourly_coverage(
    pings: DataFrame, path: str, cells_per_degree: int = 8_192
) -> DataFrame:
    """Write the ping count and a HyperLogLog ``sketch`` of visited cells for each hour of the week."""
    cells = pings.filter(is_valid_position()).select(
        *PARTITION_COLUMNS, *grid_cell(cells_per_degree)
    )
    hourly = cells.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("pings"),
        hll_sketch_agg(pack_cell("cell_x", "cell_y"), _SKETCH_BITS).alias("sketch"),
    )
    return overwrite(hourly, path)


def estimate_cells_covered(hourly: DataFrame) -> DataFrame:
    """Estimate the distinct cell count per hour, weekday and week by merging hourly sketches.

    Summaries from several stores can be unioned without double-counting cells.
    """
    level = when(grouping("day_of_week") == 1, "week").when(
        grouping("hour") == 1, "day"
    )
    rollup = hourly.rollup(*PARTITION_COLUMNS).agg(
        level.otherwise("hour").alias("level"),
        F.sum("pings").alias("pings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cells"),
    )
    return rollup.select("level", *PARTITION_COLUMNS, "pings", "cells")


def find_hotspots(
    positions: DataFrame, threshold_divisor: int = 2_000, cells_per_degree: int = 1_024
) -> DataFrame:
    """Return the (hour, cell) pairs containing at least ``1 / threshold_divisor`` of all valid positions.

    The counts are exact. A task sees few distinct hours and cells, so partial aggregation already
    shrinks the shuffle about as much as a frequency sketch would.
    """
    valid_positions = positions.filter(is_valid_position())
    counts = valid_positions.groupBy(
        floor_to("timestamp", HOUR_MS).alias("hour_ms"), *grid_cell(cells_per_degree)
    ).agg(count("*").alias("positions"))
    counts = materialize(counts, "cell-hours")
    total = lit(counts.select(F.sum("positions")).first()[0]).cast("long")
    return counts.withColumn("total", total).filter(
        col("positions") * threshold_divisor >= col("total")
    )


def hotspot_regions(
    pings: DataFrame, factor: int = 2, cells_per_degree: int = 1_024
) -> DataFrame:
    """Cluster cells with at least ``factor`` times the mean ping count into regions for each hour of day.

    A region is a connected component of cells sharing a side or corner, identified by its minimum cell.
    """
    counts = materialize(
        pings.filter(is_valid_position())
        .groupBy("hour", *grid_cell(cells_per_degree))
        .agg(count("*").alias("pings")),
        "cell-counts",
    )
    hourly_totals = counts.groupBy("hour").agg(
        count("*").alias("cells"), F.sum("pings").alias("total")
    )
    # Equivalent to pings >= factor * total / cells, using integer arithmetic that avoids overflow.
    threshold = expr(f"({factor} * total + cells - 1) div cells")
    dense_cells = materialize(
        counts.join(hourly_totals, "hour")
        .filter(col("pings") >= threshold)
        .select(*counts.columns, pack_cell("cell_x", "cell_y").alias("node")),
        "dense-cells",
    )
    neighbours = array(
        *(
            pack_cell(col("cell_x") + dx, col("cell_y") + dy)
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.select(
        "hour", col("node").alias("a"), explode(neighbours).alias("b")
    ).join(
        dense_cells.select("hour", col("node").alias("b")), ["hour", "b"], "left_semi"
    )
    labelled = dense_cells.join(
        connected_components(edges, ["hour"]), ["hour", "node"], "left"
    ).withColumn("root", coalesce("root", "node"))
    regions = labelled.groupBy("hour", "root").agg(
        count("*").alias("region_cells"), F.sum("pings").alias("region_pings")
    )
    region_x, region_y = unpack_cell("root")
    return labelled.join(regions, ["hour", "root"]).select(
        *counts.columns,
        region_x.alias("region_x"),
        region_y.alias("region_y"),
        "region_cells",
        "region_pings",
    )
