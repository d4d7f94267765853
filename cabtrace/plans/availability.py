"""Reports on taxi proximity to zone centres and to other taxis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from cabtrace.functions.clock import MINUTE, MINUTE_MS, SECOND_MS
from cabtrace.functions.geo import is_valid_position, haversine_metres
from cabtrace.functions.numbers import floor_div, floor_to
from cabtrace.operators.joins import broadcast_if_small, join_salted
from cabtrace.operators.ordered import top_n_per_group
from cabtrace.operators.proximity import (
    CUBE_KEYS,
    cube_columns,
    explode_neighbour_cubes,
)
from cabtrace.operators.zone_map import zone_centres
from cabtrace.sources.scratch import materialize


def nearest_taxis(
    positions: DataFrame,
    zones: DataFrame,
    top_n: int = 3,
    radius_metres: float = 3_000.0,
    interval_seconds: int = 300,
) -> DataFrame:
    """Find the taxis nearest to each zone's centre in a one-second snapshot taken every ``interval_seconds``."""
    interval_ms = interval_seconds * SECOND_MS
    in_snapshot = pmod("timestamp", lit(interval_ms)) < SECOND_MS
    sightings = (
        positions.filter(in_snapshot & is_valid_position())
        .select(floor_to("timestamp", interval_ms).alias("snapshot_ms"), "lat", "lon")
        .distinct()
    )
    centres = zone_centres(zones).withColumnsRenamed(
        {"lat": "centre_lat", "lon": "centre_lon"}
    )
    search_cubes = explode_neighbour_cubes(
        centres, radius_metres, radius_metres, "centre_lat", "centre_lon"
    )
    within_radius = (
        sightings.withColumns(cube_columns(radius_metres))
        .join(broadcast_if_small(search_cubes), CUBE_KEYS)
        .withColumn(
            "metres", haversine_metres("centre_lat", "centre_lon", "lat", "lon")
        )
        .filter(col("metres") <= radius_metres)
    )
    nearest = top_n_per_group(
        within_radius, ["snapshot_ms", "locationid"], ["metres", "lat", "lon"], top_n
    )
    return nearest.select("snapshot_ms", "locationid", "rank", "lat", "lon", "metres")


def taxi_crowding(positions: DataFrame, radius_metres: float = 50.0) -> DataFrame:
    """Count the sightings per minute that have a neighbour within ``radius_metres`` in the same second.

    Sightings that share a cube whose diagonal is shorter than the radius count as crowded without
    a distance check. Only singletons need a neighbour search, and a bounded number of those fit
    near any sighting, so the cost stays linear even under extreme spatial skew.
    """
    sightings = materialize(
        positions.filter(is_valid_position())
        .select(floor_div("timestamp", SECOND_MS).alias("second"), "lat", "lon")
        .distinct(),
        "sightings",
    )
    fine_cube_size = 0.999 * radius_metres / math.sqrt(3)
    search_cube_size = 4 * radius_metres
    singletons = (
        sightings.withColumns(cube_columns(fine_cube_size))
        .groupBy("second", *CUBE_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("lat").alias("own_lat"),
            F.min("lon").alias("own_lon"),
        )
        .filter("n = 1")
        .select("second", "own_lat", "own_lon")
    )
    # A sighting always matches itself in the join, so a match count of 1 means it is isolated.
    search_cubes = explode_neighbour_cubes(
        singletons, radius_metres, search_cube_size, "own_lat", "own_lon"
    )
    keyed_sightings = sightings.withColumns(cube_columns(search_cube_size))
    isolated = (
        join_salted(
            keyed_sightings,
            search_cubes,
            ["second", *CUBE_KEYS],
            "inner",
            ["lat", "lon"],
        )
        .filter(haversine_metres("own_lat", "own_lon", "lat", "lon") <= radius_metres)
        .groupBy("second", "own_lat", "own_lon")
        .count()
        .filter("count = 1")
    )
    minute = (floor_div("second", MINUTE) * MINUTE_MS).alias("minute_ms")
    count_deltas = sightings.select(
        minute, lit(1).alias("seen"), lit(1).alias("crowded")
    ).union(isolated.select(minute, lit(0), lit(-1)))
    return count_deltas.groupBy("minute_ms").agg(
        F.sum("seen").alias("sightings"),
        F.sum("crowded").alias("crowded"),
        (F.sum("crowded") / F.sum("seen")).alias("crowded_share"),
    )
