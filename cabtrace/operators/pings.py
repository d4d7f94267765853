"""Generate pings from matched trips and filter them by time.

A *leg* is the part of a trip within one clock minute. A leg covers up to 60 pings, so values are
computed per leg where possible. Shuffles and sorts operate on *segments* of up to five legs.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from cabtrace import schemas
from cabtrace.functions import clock
from cabtrace.functions.clock import DAY, MINUTE, SECOND_US, MinuteOfWeek
from cabtrace.functions.draws import uniform_integer
from cabtrace.functions.geo import interpolate
from cabtrace.functions.numbers import floor_div
from cabtrace.operators.expand import explode_range, split_intervals
from cabtrace.operators.ordered import range_partition_and_sort
from cabtrace.operators.trips import MATCH_KEYS, ping_count
from cabtrace.operators.zone_map import TRIP_ENDS

# Longer segments use less storage but reduce data skipping for single-minute reads. Segments must
# not cross an hour boundary, because the store is partitioned by hour.
SEGMENT_SECONDS = 5 * MINUTE

# Columns that `split_into_segments` and `to_legs` require from a matched trip with endpoint coordinates.
RIDE_COLUMNS = (
    *MATCH_KEYS,
    "draw_key",
    "vendorid",
    "day_of_week",
    "pickup_second",
    "duration_seconds",
    *(f"{end}_{axis}" for end in TRIP_ENDS for axis in ("lon", "lat")),
    "fare_amount",
    "tip_amount",
    "total_profit",
)


def split_into_segments(trips: DataFrame) -> DataFrame:
    """Split each trip into one row per clock-aligned five-minute period with pings. See `split_intervals`."""
    return split_intervals(trips, "pickup_second", _ping_stop(), SEGMENT_SECONDS)


def split_by_minute(segments: DataFrame) -> DataFrame:
    """Split each segment into one row per clock minute with pings, preserving segment order."""
    return split_intervals(segments, "part_start", "part_stop", MINUTE)


def clip_to_minute(trips: DataFrame, minute: MinuteOfWeek) -> DataFrame:
    """Return the `split_by_minute` rows for one minute of the week without generating the others.

    Trips are filtered by pickup weekday, so a multi-day trip produces a row for each day.
    """
    offset = minute.second_of_day
    first_day = floor_div(col("pickup_second") - offset - MINUTE, DAY) + 1
    last_day = when(
        isnotnull("duration_seconds"), floor_div(col("_stop") - 1 - offset, DAY)
    )
    day_trips = trips.filter(col("day_of_week") == minute.day_of_week).withColumn(
        "_stop", _ping_stop()
    )
    start = col("_day") * DAY + offset
    bounds = {
        "period_start": start,
        "part_start": greatest("pickup_second", start),
        "part_stop": least("_stop", start + MINUTE),
    }
    return (
        explode_range(day_trips, first_day, last_day + 1, "_day")
        .withColumns(bounds)
        .drop("_day", "_stop")
    )


def to_legs(trip_minutes: DataFrame) -> DataFrame:
    """Convert per-minute trip rows with endpoint coordinates to legs holding the values their pings share.

    A trip's last ping is one second before drop-off. A zero-duration trip has a single ping at
    the drop-off point, and a negative-duration trip has a single ping at the pickup point.
    """
    start = col("period_start")
    duration = col("duration_seconds")
    return trip_minutes.select(
        *MATCH_KEYS,
        "draw_key",
        col("vendorid").alias("vendor_id"),
        "day_of_week",
        clock.hour_of_day(start).alias("hour"),
        clock.minute_of_hour(start).alias("minute"),
        start.alias("minute_start"),
        (col("part_start") - start).cast("int").alias("first_second"),
        (col("part_stop") - start - 1).cast("int").alias("last_second"),
        (start - col("pickup_second")).alias("seq_at_minute_start"),
        greatest(duration, lit(1)).cast("double").alias("span"),
        (duration == 0).cast("double").alias("head_start"),
        *(f"{end}_{axis}" for end in TRIP_ENDS for axis in ("lon", "lat")),
        "fare_amount",
        "tip_amount",
        "total_profit",
    )


def expand_legs(legs: DataFrame) -> DataFrame:
    """Explode legs into one ping per second, with the `schemas.TRACED_PING` columns followed by ``fraction``.

    Positions are linearly interpolated between the trip's endpoints, assuming constant speed.
    """
    pings = (
        legs.withColumn("second", explode(sequence("first_second", "last_second")))
        .withColumn("seq", col("seq_at_minute_start") + col("second"))
        .withColumn("fraction", col("seq") / col("span") + col("head_start"))
    )
    derived_cols = {
        "timestamp": timestamp_seconds(col("minute_start") + col("second")),
        "lat": interpolate("pu_lat", "do_lat", "fraction"),
        "lon": interpolate("pu_lon", "do_lon", "fraction"),
        "microsecond": uniform_integer("draw_key", col("seq"), SECOND_US),
    }
    return pings.withColumns(derived_cols).select(
        *schemas.TRACED_PING.names, "fraction"
    )


def slice_hours(
    pings: DataFrame, day_of_week: int, hours: Collection[int]
) -> DataFrame:
    """Filter pings by their stored ``day_of_week`` and ``hour`` columns, across all weeks."""
    return pings.filter((col("day_of_week") == day_of_week) & col("hour").isin(*hours))


def slice_minute(pings: DataFrame, minute: MinuteOfWeek) -> DataFrame:
    """Filter pings to one minute of the week, across all weeks."""
    hour_pings = slice_hours(pings, minute.day_of_week, [minute.hour])
    return hour_pings.filter(col("minute") == minute.minute)


def sort_by_time_of_day(pings: DataFrame) -> DataFrame:
    """Sort pings by time of day, within and across partitions."""
    return range_partition_and_sort(pings, "hour", "minute", "second", "microsecond")


def bucket_by_second(minute_pings: DataFrame, with_members: bool = False) -> DataFrame:
    """Return 60 sorted rows, one per second of the minute, with the ping count in ``pings``.

    ``with_members`` also collects each second's pings into a sorted array. Each array must fit in
    a task's memory, so use `sort_by_time_of_day` instead for large fleets.
    """
    ping_struct = struct("microsecond", "vendor_id", "lat", "lon", "total_profit")
    valid_pings = minute_pings.filter(col("second").between(0, MINUTE - 1))
    all_seconds = minute_pings.sparkSession.range(0, MINUTE, 1, 1).select(
        col("id").cast("int").alias("second")
    )
    padded = valid_pings.select("second", ping_struct.alias("member")).unionByName(
        all_seconds, True
    )
    aggregations = [count("member").alias("pings")]
    if with_members:
        aggregations.append(sort_array(collect_list("member")).alias("members"))
    return padded.groupBy("second").agg(*aggregations).orderBy("second")


def _ping_stop() -> Column:
    return col("pickup_second") + ping_count()
