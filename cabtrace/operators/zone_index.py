"""Point-in-zone lookup as a hash join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from cabtrace.functions.geo import pack_cell
from cabtrace.operators import trapezoids
from cabtrace.operators.joins import fits_broadcast, salt_hot_keys
from cabtrace.operators.zone_map import materialize_with_map_cache, zone_shapes

# Approximate grid cell width and height, as a multiple of the mean trapezoid dimensions.
_CELL_SCALE = 1.5

_WEST = "least(left_bottom, left_top)"
_EAST = "greatest(right_bottom, right_top)"


class ZoneIndex:
    """Spatial index of zone trapezoids, keyed by the grid cells their bounding boxes overlap.

    Build it once and reuse it across DataFrames or micro-batches. If the index is small enough to
    broadcast, points are not shuffled and skew adds no cost. Otherwise, they are shuffled once,
    and hot cells are salted to spread their points across tasks.

    ``prepared_maps`` is a directory that caches the trapezoids between jobs.
    """

    def __init__(self, zones: DataFrame, prepared_maps: str | None = None) -> None:
        feature_window = Window.partitionBy("feature_id").orderBy(
            "polygon", *trapezoids.CORNER_COLUMNS
        )
        zone_trapezoids = trapezoids.decompose_into_trapezoids(
            zone_shapes(zones)
        ).select(
            "locationid",
            "feature_id",
            row_number().over(feature_window).alias("piece"),
            *trapezoids.CORNER_COLUMNS,
        )
        zone_trapezoids = materialize_with_map_cache(
            zone_trapezoids, zones, "index", prepared_maps
        )
        self._width, self._height = _choose_cell_size(zone_trapezoids)
        grid_columns = sequence(self._column(expr(_WEST)), self._column(expr(_EAST)))
        grid_rows = sequence(self._row(col("bottom")), self._row(col("top")))
        self._entries = (
            zone_trapezoids.withColumn("x", explode(grid_columns))
            .withColumn("y", explode(grid_rows))
            .select(pack_cell("x", "y").alias("_cell"), *zone_trapezoids.columns)
        )
        self._is_small = fits_broadcast(self._entries)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the ``locationid`` and ``feature_id`` at each row's ``lat`` and ``lon``.

        Each input row is returned exactly once. Both ids are null if the position is missing or
        outside all zones. Where shapes overlap, the lowest zone id wins, then the lowest feature id.
        """
        cell = pack_cell(self._column(col("lon")), self._row(col("lat")))
        probes, entries, keys_match = self._join_sides(points.withColumn("_cell", cell))
        join_condition = keys_match & trapezoids.contains(col("lon"), col("lat"))
        aliases = {name: f"_{name}" for name in ("locationid", "feature_id", "piece")}

        matches = probes.join(entries, join_condition, "left").withColumnsRenamed(
            aliases
        )
        # Deduplicate with an anti join, which keeps each row's first match in sort order without a groupBy.
        best_matches = matches.select(*probes.columns, *aliases.values()).join(
            entries,
            join_condition & (struct(*aliases) < struct(*aliases.values())),
            "left_anti",
        )
        return best_matches.select(
            *points.columns,
            *(col(aliases[name]).alias(name) for name in ("locationid", "feature_id")),
        )

    def _join_sides(self, probes: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
        """Return the points, index entries and key condition for a broadcast or salted join."""
        same_cell = col("_cell") == col("_entry_cell")
        aliases = {"_cell": "_entry_cell", "_salt": "_entry_salt"}
        if self._is_small:
            return (
                probes,
                broadcast(self._entries.withColumnsRenamed(aliases)),
                same_cell,
            )
        # Include the partition id in the salt, since nothing else distinguishes identical coordinates.
        probes, entries = salt_hot_keys(
            probes, self._entries, ["_cell"], ["lat", "lon", spark_partition_id()]
        )
        same_salt = col("_salt") == col("_entry_salt")
        return probes, entries.withColumnsRenamed(aliases), same_cell & same_salt

    def _column(self, lon: Column) -> Column:
        return floor(lon / self._width)

    def _row(self, lat: Column) -> Column:
        return floor(lat / self._height)


def _choose_cell_size(zone_trapezoids: DataFrame) -> tuple[float, float]:
    """Choose a cell width and height that keep the index size within a small multiple of the trapezoid count."""
    width = f"({_EAST} - {_WEST})"
    height = "(top - bottom)"
    mean_width, mean_height, mean_bbox_area = zone_trapezoids.selectExpr(
        f"avg({width})", f"avg({height})", f"avg({width} * {height})"
    ).first()
    if mean_bbox_area is None:
        return 1.0, 1.0
    scale = _CELL_SCALE * math.sqrt(
        max(1.0, mean_bbox_area / (mean_width * mean_height))
    )
    return mean_width * scale, mean_height * scale
