"""Trip flow aggregations between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    posexplode,
    struct,
    when,
)

from cabtrace.functions import clock
from cabtrace.functions.clock import DAY, HOUR
from cabtrace.functions.numbers import finite_or_null, floor_div, floor_to, sum_where
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.quantiles import with_median
from cabtrace.operators.trips import (
    MATCH_KEYS,
    ROUTE_KEYS,
    has_plausible_duration,
    match_zones,
    project_trips,
    with_derived_columns,
)
from cabtrace.operators.zone_crossings import split_lines_by_zone
from cabtrace.operators.zone_map import filter_known_zones, join_both_ends, zone_centres
from cabtrace.sources.scratch import materialize


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich trips with weekday, duration, profit and the pickup and dropoff borough and zone names."""
    projected = project_trips(trips)
    name_columns = ["pu_borough", "pu_zone", "do_borough", "do_zone"]
    return match_zones(projected, zones).select(
        *MATCH_KEYS, *projected.drop("trip_id").columns, *name_columns
    )


def flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination matrix of trips with a plausible duration."""
    valid_trips = filter_known_zones(
        with_derived_columns(trips).filter(has_plausible_duration()), zones
    )
    histogram = valid_trips.groupBy(*ROUTE_KEYS, "duration_seconds").agg(
        count("*").alias("count"), F.sum(finite_or_null("total_profit")).alias("profit")
    )
    routes = (
        with_median(histogram, ROUTE_KEYS, "duration_seconds", "median_seconds")
        .groupBy(*ROUTE_KEYS, "median_seconds")
        .agg(
            F.sum("count").alias("trips"),
            F.sum(col("duration_seconds") * col("count")).alias("seconds"),
            F.round(F.sum("profit"), 2).alias("profit_sum"),
        )
    )
    origin_total = F.sum("trips").over(Window.partitionBy("pulocationid"))
    bidirectional_total = F.sum("trips").over(
        Window.partitionBy(least(*ROUTE_KEYS), greatest(*ROUTE_KEYS))
    )
    is_same_zone = col("pulocationid") == col("dolocationid")
    return routes.select(
        *ROUTE_KEYS,
        "trips",
        (col("trips") / origin_total).alias("share_of_origin"),
        (col("seconds") / col("trips")).alias("mean_seconds"),
        "median_seconds",
        "profit_sum",
        (bidirectional_total - when(is_same_zone, 0).otherwise(col("trips"))).alias(
            "return_trips"
        ),
    )


def net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total that resets at midnight."""
    valid_trips = filter_known_zones(
        with_derived_columns(trips).filter(isnotnull("duration_seconds")), zones
    )
    endpoints = array(
        *(
            struct(
                col(zone_column).alias("locationid"),
                floor_to(time_column, HOUR).alias("hour"),
            )
            for zone_column, time_column in zip(
                ROUTE_KEYS, ("pickup_second", "dropoff_second")
            )
        )
    )
    hourly = (
        valid_trips.select(posexplode(endpoints).alias("arrives", "end"))
        .groupBy("end.locationid", "end.hour")
        .agg(
            count_if(col("arrives") == 0).alias("departures"),
            F.sum("arrives").alias("arrivals"),
        )
        .withColumn("net", col("arrivals") - col("departures"))
    )
    daily_window = Window.partitionBy("locationid", floor_div("hour", DAY)).orderBy(
        "hour"
    )
    return hourly.select(
        "locationid",
        clock.to_timestamp_ntz("hour").alias("hour_start"),
        "departures",
        "arrivals",
        "net",
        F.sum("net").over(daily_window).alias("running_net"),
    )


def through_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate taxi seconds per zone, assuming each trip follows a straight line between zone centres.

    The ``through_`` columns count only trips that neither start nor end in the zone. To avoid exploding
    trips into one row per second, each route is split into per-zone segments once, and a trip of
    d seconds spends ceil(leave * d) - ceil(enter * d) seconds in a segment.
    """
    valid_trips = with_derived_columns(trips).filter("duration_seconds > 0")
    histogram = materialize(
        valid_trips.groupBy(*ROUTE_KEYS, "duration_seconds").count(), "route-durations"
    )
    lines = join_both_ends(
        histogram.select(*ROUTE_KEYS).distinct(), zone_centres(zones)
    ).withColumnsRenamed(
        {"pu_lon": "x0", "pu_lat": "y0", "do_lon": "x1", "do_lat": "y1"}
    )
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    segments = materialize(
        split_lines_by_zone(
            lines.repartition(parallelism, *ROUTE_KEYS), ROUTE_KEYS, zones
        ),
        "stretches",
    )

    segment_seconds = expr(
        "ceil(leave * duration_seconds) - ceil(enter * duration_seconds)"
    )
    zone_visits = (
        histogram.join(broadcast_if_small(segments), list(ROUTE_KEYS))
        .filter(segment_seconds > 0)
        .groupBy(*ROUTE_KEYS, "duration_seconds", "count", "locationid")
        .agg(F.sum(segment_seconds * col("count")).alias("seconds"))
    )
    is_through_trip = ~col("locationid").isin(*map(col, ROUTE_KEYS))
    return zone_visits.groupBy("locationid").agg(
        F.sum("seconds").alias("taxi_seconds"),
        F.sum("count").alias("trips"),
        sum_where(is_through_trip, "seconds").alias("through_seconds"),
        sum_where(is_through_trip, "count").alias("through_trips"),
    )
