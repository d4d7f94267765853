"""Capacity reports: concurrent trips, ping volume, ride pooling and fleet size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from cabtrace.functions import clock
from cabtrace.functions.clock import DAY, HOUR, MINUTE
from cabtrace.functions.numbers import floor_div, floor_to, is_positive, sum_where
from cabtrace.operators.expand import split_intervals
from cabtrace.operators.joins import join_salted
from cabtrace.operators.ordered import with_halo
from cabtrace.operators.sweep import levels
from cabtrace.operators.trips import ROUTE_KEYS, ping_count, with_derived_columns
from cabtrace.operators.zone_map import filter_known_zones, join_both_ends


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips and the total taxi seconds for each clock hour.

    Trips are split at midnight so that the sweep can be partitioned by day.
    """
    daily_intervals = split_intervals(
        with_derived_columns(trips), "pickup_second", "dropoff_second", DAY
    )
    concurrency = levels(
        daily_intervals,
        ["period_start"],
        "part_start",
        "part_stop",
        {"under_way": lit(1)},
    )
    segments = split_intervals(
        concurrency.filter("under_way > 0").drop("period_start"), "since", "until", HOUR
    )
    # Pack the ranking within an hour into one long: highest trip count, then earliest start.
    score = col("under_way") * HOUR + (HOUR - 1 - pmod("part_start", lit(HOUR)))
    hourly = segments.groupBy("period_start").agg(
        F.max(score).alias("best"),
        F.sum(col("under_way") * (col("part_stop") - col("part_start"))).alias(
            "taxi_seconds"
        ),
    )
    return hourly.select(
        clock.to_timestamp_ntz("period_start").alias("hour_start"),
        floor_div("best", HOUR).alias("peak_trips"),
        clock.to_timestamp_ntz(
            col("period_start") + (HOUR - 1) - col("best") % HOUR
        ).alias("peak_at"),
        "taxi_seconds",
    )


def ping_volume_by_minute(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ping volume that densifying the trips would produce in all 10,080 minutes of the week.

    No pings are generated. Time wraps at midnight within the pickup's weekday, so a trip reduces
    to a number of full days plus a remainder and needs only a few intervals regardless of duration.
    """
    feature_counts = zones.groupBy("locationid").agg(count("*").alias("features"))
    matched = join_both_ends(
        with_derived_columns(trips).filter(ping_count() > 0), feature_counts
    ).select(
        "day_of_week",
        (col("pu_features") * col("do_features")).alias("matches"),
        pmod("pickup_second", lit(DAY)).alias("start"),
        ping_count().alias("length"),
    )
    start = col("start")
    length = col("length")
    matches = col("matches")
    # A trip counts once in every minute it overlaps, so for trip counts its interval is widened to
    # whole minutes and capped at one day.
    first_minute = floor_to(start, MINUTE)
    aligned_length = least(
        floor_to(start + length - 1, MINUTE) + MINUTE - first_minute, lit(DAY)
    )
    trip_intervals = array(
        *_split_interval_at_midnight(start, length % DAY, pings=matches, trips=lit(0)),
        *_split_interval_at_midnight(
            first_minute, aligned_length, pings=lit(0), trips=lit(1)
        ),
        _interval_struct(
            lit(0), when(length >= DAY, DAY), floor_div(length, DAY) * matches, lit(0)
        ),
    )
    week_spine = trips.sparkSession.range(1, 8, 1, 1).select(
        col("id").cast("int").alias("day_of_week"),
        inline(array(_interval_struct(lit(0), lit(DAY), lit(0), lit(0)))),
    )
    intervals = (
        matched.select("day_of_week", inline(trip_intervals))
        .filter("start < stop")
        .union(week_spine)
    )
    weights = {name: col(name) for name in ("pings", "trips")}
    segments = split_intervals(
        levels(intervals, ["day_of_week"], "start", "stop", weights),
        "since",
        "until",
        MINUTE,
    )
    return segments.groupBy(
        "day_of_week",
        clock.hour_of_day("period_start").alias("hour"),
        clock.minute_of_hour("period_start").alias("minute"),
    ).agg(
        F.sum(col("pings") * (col("part_stop") - col("part_start"))).alias("pings"),
        F.max("trips").alias("trips"),
        F.max("pings").alias("peak_per_second"),
    )


def _split_interval_at_midnight(
    start: Column, length: Column, pings: Column, trips: Column
) -> list[Column]:
    """Split an interval of at most one day into its parts before and after midnight; either may be empty."""
    stop = start + length
    return [
        _interval_struct(start, least(stop, lit(DAY)), pings, trips),
        _interval_struct(lit(0), stop - DAY, pings, trips),
    ]


def _interval_struct(
    start: Column, stop: Column, pings: Column, trips: Column
) -> Column:
    fields = {"start": start, "stop": stop, "pings": pings, "trips": trips}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def poolable_trips(
    trips: DataFrame, zones: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Return the partner count and the nearest partner in time for each paid trip that could be pooled.

    Partners are other paid trips on the same route with a pickup at most ``within_seconds`` apart.
    To avoid a pairwise self-join, trips are counted per route and second, and a window over those
    counts finds each second's partner count and the nearest other pickup second.
    """
    paid_trips = with_derived_columns(trips).filter(
        isnotnull("pickup_second") & is_positive("fare_amount")
    )
    eligible_trips = filter_known_zones(paid_trips, zones).select(
        "trip_id", *ROUTE_KEYS, "pickup_second"
    )
    per_second = eligible_trips.groupBy(*ROUTE_KEYS, "pickup_second").agg(
        count("*").alias("trips"), F.min("trip_id").alias("first_id")
    )
    route_window = Window.partitionBy(*ROUTE_KEYS, "block").orderBy("pickup_second")

    def count_trips_up_to(offset: int) -> Column:
        total = F.sum("trips").over(
            route_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    second = col("pickup_second")
    gaps = [F.abs(shift(second).over(route_window) - second) for shift in (lag, lead)]
    neighbour_ids = [shift("first_id").over(route_window) for shift in (lag, lead)]
    nearest_id = least(
        *(
            when(gap == least(*gaps), other_id)
            for gap, other_id in zip(gaps, neighbour_ids)
        )
    )
    partner_stats = (
        with_halo(per_second, "pickup_second", 4 * HOUR, within_seconds, within_seconds)
        .withColumns(
            {
                "partners": count_trips_up_to(within_seconds)
                - count_trips_up_to(-within_seconds - 1)
                - 1,
                "gap_seconds": when(col("trips") > 1, 0).otherwise(least(*gaps)),
                "nearest_id": when(col("trips") == 1, nearest_id),
            }
        )
        .filter("is_own AND partners > 0")
    )
    # When trips share a pickup second, the one with the lowest id is the nearest partner of the rest.
    # Each of the rest also emits a row as a candidate partner for that trip.
    trip_id = col("trip_id")
    first_id = col("first_id")
    target_ids = when(trip_id == first_id, array(trip_id)).otherwise(
        array(trip_id, first_id)
    )
    candidate_id = (
        when(trip_id == first_id, col("nearest_id"))
        .when(col("taker") == trip_id, first_id)
        .otherwise(trip_id)
    )
    return (
        join_salted(
            eligible_trips,
            partner_stats,
            [*ROUTE_KEYS, "pickup_second"],
            "inner",
            ["trip_id"],
        )
        .withColumn("taker", explode(target_ids))
        .groupBy(col("taker").alias("trip_id"), "partners", "gap_seconds")
        .agg(F.min(candidate_id).alias("nearest_trip_id"))
        .select("trip_id", "partners", "nearest_trip_id", "gap_seconds")
    )


def minimum_fleet_size(
    trips: DataFrame, zones: DataFrame, max_wait: int = 1_800
) -> DataFrame:
    """Compute the minimum fleet size per pickup date, for a shared fleet and for separate vendor fleets.

    A vehicle can serve a trip from the zone where it dropped off at most ``max_wait`` seconds
    earlier. Each such match saves one vehicle, and matches in different zones are independent.
    Within a zone, assigning vehicles in FIFO order maximizes the number of matches.
    """
    valid_trips = filter_known_zones(
        with_derived_columns(trips).filter("duration_seconds > 0"), zones
    )
    distinct_trips = valid_trips.select(
        "vendorid", "pickup_second", "dropoff_second", *ROUTE_KEYS
    ).distinct()
    is_dropoff = col("frees")
    per_second = (
        distinct_trips.withColumn("frees", explode(lit([False, True])))
        .groupBy(
            floor_div("pickup_second", DAY).alias("day"),
            when(is_dropoff, col("dolocationid"))
            .otherwise(col("pulocationid"))
            .alias("zone"),
            "vendorid",
            when(is_dropoff, col("dropoff_second"))
            .otherwise(col("pickup_second"))
            .alias("second"),
        )
        .agg(count_if(~is_dropoff).alias("wanted"), count_if(is_dropoff).alias("freed"))
        .filter(floor_div("second", DAY) == col("day"))
    )
    # Each (day, zone) now has at most one row per vendor and second; both scenarios share this partitioning.
    queue_keys = ["day", "zone", "pooled", "vendor"]
    scenarios = (
        per_second.repartition("day", "zone")
        .withColumn("pooled", explode(lit([True, False])))
        .withColumn("vendor", when(~col("pooled"), col("vendorid")))
    )

    def count_dropoffs_up_to(offset: int) -> Column:
        queue_window = Window.partitionBy(*queue_keys).orderBy("second")
        return F.sum("freed").over(
            queue_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    cumulative_counts = scenarios.withColumns(
        {
            "arrived": count_dropoffs_up_to(0),
            "left": coalesce(count_dropoffs_up_to(-max_wait - 1), lit(0)),
        }
    )
    request = struct("second", "wanted", "arrived", "left")
    queues = (
        cumulative_counts.filter("wanted > 0")
        .groupBy(*queue_keys)
        .agg(
            F.sum("wanted").alias("trips"),
            collect_list(when(col("arrived") > col("left"), request)).alias("requests"),
        )
    )
    fleet_size = col("trips") - _match_vehicles_to_requests(sort_array("requests"))
    return queues.groupBy(
        date_from_unix_date(col("day").cast("int")).alias("pickup_date")
    ).agg(
        sum_where(col("pooled"), "trips").alias("trips"),
        sum_where(col("pooled"), fleet_size).alias("vehicles"),
        sum_where(~col("pooled"), fleet_size).alias("vehicles_by_vendor"),
    )


def _match_vehicles_to_requests(requests: Column) -> Column:
    """Match requests in order against a FIFO queue of vehicles and return the number of trips served.

    The accumulator's ``gone`` field is the queue offset: the number of vehicles assigned or timed out.
    """

    def serve_request(acc: Column, request: Column) -> Column:
        queue_offset = greatest(acc["gone"], request["left"])
        assigned = least(request["wanted"], request["arrived"] - queue_offset)
        return struct(
            (queue_offset + assigned).alias("gone"),
            (acc["served"] + assigned).alias("served"),
        )

    zero = lit(0).cast("long")
    initial_state = struct(zero.alias("gone"), zero.alias("served"))
    return aggregate(requests, initial_state, serve_request, lambda acc: acc["served"])
