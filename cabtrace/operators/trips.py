"""Trip records: derived columns, zone joins and endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cabtrace.functions.clock import HOUR, to_epoch_second, weekday
from cabtrace.functions.draws import seeded_hash
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.zone_map import TRIP_ENDS, prefix_for_trip_end, join_both_ends
from cabtrace.operators.zone_sampler import ZoneSampler

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")

# Composite key of a trip after it is joined to its pickup and drop-off features.
MATCH_KEYS = ("trip_id", "pu_feature_id", "do_feature_id")

# Longer durations are assumed to come from a meter left running.
MAX_PLAUSIBLE_SECONDS = 6 * HOUR

# A fare or tip above this is treated as a data entry error.
MAX_PLAUSIBLE_AMOUNT = 1_000.0

_FEATURE_COLUMNS = ("locationid", "feature_id", "borough", "zone")


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the derived columns shared by most jobs. Each is null if any of its inputs is null.

    Both timestamps are truncated to whole seconds before computing ``duration_seconds``, which
    may be zero or negative. ``day_of_week`` is based on the pickup time. ``total_profit`` is fare
    plus tip only.
    """
    pickup = to_epoch_second(PICKUP)
    dropoff = to_epoch_second(DROPOFF)
    return trips.withColumns(
        {
            "pickup_second": pickup,
            "dropoff_second": dropoff,
            "duration_seconds": dropoff - pickup,
            "day_of_week": weekday(pickup),
            "total_profit": col("fare_amount") + col("tip_amount"),
        }
    )


def project_trips(trips: DataFrame) -> DataFrame:
    """Select the trip columns used downstream, aliased to their short names."""
    return with_derived_columns(trips).select(
        "trip_id",
        "vendorid",
        col(PICKUP).alias("pickup_datetime"),
        col(DROPOFF).alias("dropoff_datetime"),
        "day_of_week",
        "duration_seconds",
        *ROUTE_KEYS,
        "fare_amount",
        "tip_amount",
        "total_profit",
    )


def ping_count() -> Column:
    """Return a trip's ping count: one per second, 1 for a non-positive duration, or 0 for a null one."""
    duration = col("duration_seconds")
    return when(duration > 0, duration).when(duration <= 0, 1).otherwise(0)


def has_plausible_duration() -> Column:
    return col("duration_seconds").between(1, MAX_PLAUSIBLE_SECONDS)


def has_plausible_fare() -> Column:
    return (col("fare_amount") > 0) & (col("fare_amount") <= MAX_PLAUSIBLE_AMOUNT)


def has_plausible_tip() -> Column:
    return col("tip_amount").between(0.0, MAX_PLAUSIBLE_AMOUNT)


def join_zone_features(trips: DataFrame, zones: DataFrame, trip_end: str) -> DataFrame:
    """Join trips to features on the ``pu`` or ``do`` zone id, returning one row per trip and feature."""
    features = broadcast_if_small(zones.select(*_FEATURE_COLUMNS))
    return trips.join(prefix_for_trip_end(features, trip_end), f"{trip_end}locationid")


def match_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip, pickup feature and drop-off feature, with their ids and names.

    Trips with a null or unknown zone id are dropped. A zone id with multiple features fans out
    to one row per feature.
    """
    return join_both_ends(trips, zones.select(*_FEATURE_COLUMNS))


def with_endpoints(matches: DataFrame, sampler: ZoneSampler, seed: int) -> DataFrame:
    """Sample a point in the pickup and drop-off features, and add ``draw_key`` to seed later sampling."""
    matches = matches.withColumn("draw_key", seeded_hash(seed, *MATCH_KEYS))
    for trip_end in TRIP_ENDS:
        matches = sampler.draw(matches, trip_end, col("draw_key"))
    return matches
