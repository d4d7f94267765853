"""Reconstruct rides and movement from anonymous pings.

Pings have no ride id, but vendor, pickup weekday, fare and tip are constant within a ride.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lead,
    timestamp_seconds,
    unix_micros,
    when,
)

from cabtrace.functions import clock
from cabtrace.functions.clock import HOUR, SECOND_US
from cabtrace.functions.geo import grid_cell, is_valid_position, haversine_metres
from cabtrace.functions.numbers import floor_div
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.ordered import merge_runs, with_halo
from cabtrace.operators.zone_index import ZoneIndex

RIDE_KEY = ("vendor_id", "day_of_week", "fare_amount", "tip_amount")

_MPS_TO_KMH = 3.6


def assign_zones(
    pings: DataFrame, zones: DataFrame, index_cache_dir: str | None = None
) -> DataFrame:
    """Return each ping with the id and names of its containing zone, null if there is none.

    ``index_cache_dir`` is a directory that caches the prepared zone map across jobs.
    """
    points = pings.select("vendor_id", "timestamp", "microsecond", "lat", "lon")
    zone_names = broadcast_if_small(zones.select("feature_id", "borough", "zone"))
    enriched = (
        ZoneIndex(zones, index_cache_dir)
        .locate(points)
        .join(zone_names, "feature_id", "left")
    )
    return enriched.select(*points.columns, "locationid", "borough", "zone")


def rebuild_tracks(pings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive seconds with the same ride key, counting its profit once.

    ``max_positions`` above 1 indicates that rides with the same ride key overlap in the track.
    """
    is_valid = is_valid_position()
    seconds = pings.groupBy(*RIDE_KEY, _epoch_second().alias("first")).agg(
        count("*").alias("pings"),
        count_distinct(when(is_valid, col("lat")), when(is_valid, col("lon"))).alias(
            "max_positions"
        ),
    )
    aggregations = {"pings": "sum", "max_positions": "max"}
    tracks = merge_runs(
        seconds.withColumn("last", col("first")), RIDE_KEY, 1, HOUR, aggregations
    )
    return tracks.select(
        *RIDE_KEY,
        timestamp_seconds("first").alias("start_time"),
        timestamp_seconds("last").alias("end_time"),
        *aggregations,
        (col("fare_amount") + col("tip_amount")).alias("total_profit"),
    )


def unambiguous_seconds(pings: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lon`` for each ride key and second ``at`` with exactly one distinct valid position."""
    return (
        pings.filter(is_valid_position())
        .groupBy(*RIDE_KEY, _epoch_second().alias("at"))
        .agg(
            F.min("lat").alias("lat"),
            F.min("lon").alias("lon"),
            ((F.min("lat") == F.max("lat")) & (F.min("lon") == F.max("lon"))).alias(
                "is_single"
            ),
        )
        .filter("is_single")
        .drop("is_single")
    )


def with_next_second(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ride key's values for the next second as ``next_{column}``, dropping rows with no next second."""
    ride_window = Window.partitionBy("block", *RIDE_KEY).orderBy("at")
    lead_cols = {
        f"next_{name}": lead(name).over(ride_window) for name in ("at", *columns)
    }
    paired = with_halo(df, "at", HOUR, back=0, ahead=1).withColumns(lead_cols)
    return paired.filter("is_own AND next_at = at + 1").drop("block", "is_own")


def speed_grid(
    pings: DataFrame, cells_per_degree: int = 256, max_kmh: float = 150.0
) -> DataFrame:
    """Aggregate one-second speeds by grid cell and hour of day; speeds over ``max_kmh`` are only counted."""
    moves = with_next_second(unambiguous_seconds(pings), ["lat", "lon"]).withColumn(
        "kmh", haversine_metres("lat", "lon", "next_lat", "next_lon") * _MPS_TO_KMH
    )
    plausible_kmh = when(col("kmh") <= max_kmh, col("kmh"))
    return moves.groupBy(
        *grid_cell(cells_per_degree), clock.hour_of_day("at").alias("hour")
    ).agg(
        count("*").alias("moves"),
        count_if(col("kmh") > max_kmh).alias("too_fast"),
        avg(plausible_kmh).alias("mean_kmh"),
        F.max(plausible_kmh).alias("max_kmh"),
    )


def zone_transitions(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the one-second moves that cross directly from one zone into another."""
    located = ZoneIndex(zones).locate(unambiguous_seconds(pings))
    in_zones = located.filter(isnotnull("locationid")).select(
        *RIDE_KEY, "at", "locationid"
    )
    crossings = with_next_second(in_zones, ["locationid"]).filter(
        "locationid != next_locationid"
    )
    return crossings.groupBy(
        col("locationid").alias("from_locationid"),
        col("next_locationid").alias("to_locationid"),
    ).agg(
        count("*").alias("crossings"),
        count_distinct("vendor_id").alias("vendors"),
        timestamp_seconds(F.min("next_at")).alias("first_crossing"),
        timestamp_seconds(F.max("next_at")).alias("last_crossing"),
    )


def _epoch_second() -> Column:
    return floor_div(unix_micros("timestamp"), SECOND_US)
