"""Data quality checks that identify trip records to exclude from densification and counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_utc_timestamp,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
    xxhash64,
)

from cabtrace import schemas
from cabtrace.functions import clock
from cabtrace.functions.numbers import is_finite
from cabtrace.operators.joins import broadcast_if_small, join_lookup
from cabtrace.operators.ordered import with_row_number
from cabtrace.operators.quantiles import with_median
from cabtrace.operators.trips import (
    DROPOFF,
    MAX_PLAUSIBLE_SECONDS,
    PICKUP,
    ROUTE_KEYS,
    ping_count,
    with_derived_columns,
)
from cabtrace.operators.zone_map import join_both_ends
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite, overwrite_table


def with_quality_status(trips: DataFrame, zones: DataFrame, month: date) -> DataFrame:
    """Add ``status``, ``zone_matches`` and ``expected_pings`` to each record.

    The status is the first failed check, or ``ok``. ``month`` is any date in the month that the
    file should cover. Among duplicates on all twenty columns, the lowest id is not marked ``repeated``.
    """
    record_cols = schemas.METER_RECORD.names
    duplicates = (
        trips.groupBy(*record_cols)
        .agg(F.min("trip_id").alias("first_copy"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    flagged = join_lookup(
        trips,
        materialize(duplicates, "repeated-trips"),
        record_cols,
        "left",
        ["trip_id"],
    )
    feature_counts = zones.groupBy("locationid").agg(count("*").alias("features"))
    enriched = join_both_ends(with_derived_columns(flagged), feature_counts, "left")

    duration = col("duration_seconds")
    status = (
        when(duration.isNull(), "missing_time")
        .when(isnull("pu_features"), "unknown_pickup_zone")
        .when(isnull("do_features"), "unknown_dropoff_zone")
        .when(duration < 0, "negative_duration")
        .when(duration == 0, "zero_duration")
        .when(duration > MAX_PLAUSIBLE_SECONDS, "too_long")
        .when(clock.month_start(PICKUP) != month.replace(day=1), "outside_month")
        .when(col("trip_id") > col("first_copy"), "repeated")
        .otherwise("ok")
    )
    zone_matches = coalesce(col("pu_features") * col("do_features"), lit(0))
    return enriched.select(
        *trips.columns,
        status.alias("status"),
        zone_matches.alias("zone_matches"),
        (zone_matches * ping_count()).alias("expected_pings"),
    )


def validate_trips(
    trips: DataFrame, zones: DataFrame, month: date, output_dir: str
) -> DataFrame:
    """Split a monthly file into ``table=clean`` and ``table=quarantine`` and return the verdicts.

    One write fills both, so every record ends up whole in exactly one. Either can be read as a
    trip file.
    """
    table = when(col("status") == "ok", "clean").otherwise("quarantine")
    validated = with_quality_status(trips, zones, month).withColumn("table", table)
    stored = overwrite(validated, output_dir, "table")
    return stored.select("trip_id", "status", "zone_matches", "expected_pings")


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refund with the ``charge_trip_id`` it cancels, null if no unmatched charge remains.

    A refund matches a charge on vendor, times and zones and has the negated fare. If several
    match, the n-th refund is paired with the n-th charge, both ordered by ``trip_id``.
    """
    match_keys = ["vendorid", PICKUP, DROPOFF, *ROUTE_KEYS, "amount"]
    fare = col("fare_amount")
    transactions = trips.filter(is_finite(fare) & (fare != 0)).select(
        "trip_id",
        *match_keys[:-1],
        F.abs(fare).alias("amount"),
        (fare < 0).alias("is_refund"),
    )
    # Refunds are rare, so a semi join on their key hashes filters out unrelated charges before the sort.
    key_hash = xxhash64(*match_keys).alias("fingerprint")
    refund_hashes = materialize(
        transactions.filter("is_refund").select(key_hash).distinct(), "refunded"
    )
    candidates = join_lookup(
        transactions.select("*", key_hash),
        refund_hashes,
        ["fingerprint"],
        "left_semi",
        ["trip_id"],
    )
    numbered = with_row_number(
        candidates.drop("fingerprint"), [*match_keys, "is_refund"], "trip_id", "nth"
    )
    pairs = numbered.groupBy(*match_keys, "nth").agg(
        F.max(when(col("is_refund"), col("trip_id"))).alias("refund_trip_id"),
        F.max(when(~col("is_refund"), col("trip_id"))).alias("charge_trip_id"),
    )
    return pairs.filter(isnotnull("refund_trip_id")).select(
        "refund_trip_id", (-col("amount")).alias("fare_amount"), "charge_trip_id"
    )


def remove_refunded(trips: DataFrame, path: str) -> DataFrame:
    """Write the trips excluding matched refund and charge pairs, and return the refunds."""
    refunds = materialize(match_refunds(trips), "refunds")
    cancelled_ids = refunds.filter(isnotnull("charge_trip_id")).select(
        explode(array("refund_trip_id", "charge_trip_id")).alias("trip_id")
    )
    remaining = trips.join(broadcast_if_small(cancelled_ids), "trip_id", "left_anti")
    overwrite_table(remaining, path)
    return refunds


def find_duration_outliers(
    trips: DataFrame, min_trips: int = 5, min_seconds: int = 60, mad_multiplier: int = 6
) -> DataFrame:
    """Return trips whose duration is an outlier for their route.

    An outlier differs from the route's median by more than ``min_seconds`` and by more than
    ``mad_multiplier`` times its median absolute deviation (MAD), which is robust to outliers.
    """
    valid_trips = (
        with_derived_columns(trips)
        .filter("duration_seconds > 0")
        .dropna(subset=list(ROUTE_KEYS))
    )
    deviation = F.abs(col("duration_seconds") - col("median_seconds"))
    histogram = valid_trips.groupBy(*ROUTE_KEYS, "duration_seconds").count()
    histogram_with_median = with_median(
        histogram, ROUTE_KEYS, "duration_seconds", "median_seconds"
    )
    route_stats = (
        with_median(histogram_with_median, ROUTE_KEYS, deviation, "mad_seconds")
        .groupBy(*ROUTE_KEYS, "median_seconds", "mad_seconds")
        .agg(F.sum("count").alias("route_trips"))
        .filter(col("route_trips") >= min_trips)
    )
    enriched = join_lookup(
        valid_trips,
        materialize(route_stats, "route-norms"),
        ROUTE_KEYS,
        "inner",
        ["trip_id"],
    )
    return enriched.filter(
        (deviation > min_seconds) & (deviation > col("mad_seconds") * mad_multiplier)
    ).select(
        "trip_id",
        *ROUTE_KEYS,
        "duration_seconds",
        "median_seconds",
        "mad_seconds",
        "route_trips",
    )


def with_dst_adjusted_times(trips: DataFrame, time_zone: str) -> DataFrame:
    """Convert trip times from the meters' local time zone to epoch seconds.

    A time in a DST gap shifts forward by the gap, and an ambiguous time resolves to the earlier
    instant. ``wall_seconds`` is the wall-clock duration, ignoring the time zone.
    """
    valid_trips = with_derived_columns(trips).filter(isnotnull("duration_seconds"))
    local_times = [
        timestamp_seconds(name) for name in ("pickup_second", "dropoff_second")
    ]
    utc_times = [to_utc_timestamp(local, time_zone) for local in local_times]
    in_dst_gap = [
        from_utc_timestamp(utc, time_zone) != local
        for utc, local in zip(utc_times, local_times)
    ]
    pickup, dropoff = map(unix_seconds, utc_times)
    return valid_trips.select(
        "trip_id",
        pickup.alias("pickup_epoch"),
        dropoff.alias("dropoff_epoch"),
        (dropoff - pickup).alias("duration_seconds"),
        col("duration_seconds").alias("wall_seconds"),
        (in_dst_gap[0] | in_dst_gap[1]).alias("in_skipped_hour"),
    )
