"""Revenue reports over trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from cabtrace.functions import clock
from cabtrace.functions.clock import HOUR
from cabtrace.functions.numbers import to_cents, finite_or_null, is_finite, sum_where
from cabtrace.operators.expand import split_intervals
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.ordered import top_n_per_group
from cabtrace.operators.trips import (
    PICKUP,
    has_plausible_duration,
    has_plausible_fare,
    has_plausible_tip,
    with_derived_columns,
)
from cabtrace.operators.zone_map import filter_known_zones, zone_names


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts and revenue by pickup month, borough and zone, with subtotals marked by ``level``."""
    sum_columns = {
        "fare_sum": "fare_amount",
        "tip_sum": "tip_amount",
        "profit_sum": "total_profit",
    }
    # Pre-aggregate by month and zone, because the rollup expands each row into four grouping sets.
    zone_totals = (
        with_derived_columns(trips.filter(isnotnull(PICKUP)))
        .groupBy(
            clock.month_start(PICKUP).alias("month"),
            col("pulocationid").alias("locationid"),
        )
        .agg(
            count("*").alias("trips"),
            *(
                F.sum(finite_or_null(source)).alias(name)
                for name, source in sum_columns.items()
            ),
        )
    )
    boroughs = zone_names(zones).select(
        "locationid", coalesce("borough", lit("(none)")).alias("borough")
    )
    with_borough = zone_totals.join(
        broadcast_if_small(boroughs), "locationid"
    ).withColumn("month", clock.format_month("month"))
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("borough") == 1, "month")
        .when(grouping("locationid") == 1, "borough")
        .otherwise("zone")
    )
    group_keys = ["month", "borough", "locationid"]
    rollup = with_borough.rollup(*group_keys).agg(
        level.alias("level"),
        F.sum("trips").alias("trips"),
        *(F.round(F.sum(name), 2).alias(name) for name in sum_columns),
    )
    return rollup.select("level", *group_keys, "trips", *sum_columns)


def revenue_by_hour_driven(trips: DataFrame) -> DataFrame:
    """Aggregate profit per vendor and clock hour, prorated by the seconds driven in that hour.

    A trip's profit is spread evenly over its duration. Positive amounts add to ``earned`` and negative
    amounts to ``refunded``, so that refunds are not masked by a net total.
    """
    valid_trips = with_derived_columns(trips).filter(
        is_finite("fare_amount") & is_finite("tip_amount")
    )
    seconds = col("part_stop") - col("part_start")
    profit = col("total_profit")
    prorated_profit = profit * seconds / col("duration_seconds")
    hourly = (
        split_intervals(valid_trips, "pickup_second", "dropoff_second", HOUR)
        .groupBy("vendorid", col("period_start").alias("hour_start"))
        .agg(
            count("*").alias("trips"),
            F.sum(seconds).alias("seconds"),
            sum_where(profit > 0, prorated_profit).alias("earned"),
            sum_where(profit < 0, -prorated_profit).alias("refunded"),
        )
    )
    return hourly.withColumn("hour_start", clock.to_timestamp_ntz("hour_start"))


def best_zones_by_hour(
    trips: DataFrame, zones: DataFrame, top_n: int = 5, min_trips: int = 3
) -> DataFrame:
    """Return the ``top_n`` pickup zones by profit per hour driven, for each weekday and hour.

    Amounts are summed in integer cents, so the ranking does not depend on row order.
    """
    valid_trips = with_derived_columns(trips).filter(
        has_plausible_duration() & has_plausible_fare() & has_plausible_tip()
    )
    zone_stats = (
        filter_known_zones(valid_trips, zones)
        .groupBy(
            "day_of_week",
            clock.hour_of_day("pickup_second").alias("hour"),
            "pulocationid",
        )
        .agg(
            count("*").alias("trips"),
            F.sum("duration_seconds").alias("seconds"),
            F.sum(to_cents("fare_amount") + to_cents("tip_amount")).alias(
                "profit_cents"
            ),
        )
        .filter(col("trips") >= min_trips)
        .withColumn(
            "profit_per_hour", col("profit_cents") * (HOUR // 100) / col("seconds")
        )
    )
    group_keys = ["day_of_week", "hour"]
    top_zones = top_n_per_group(
        zone_stats, group_keys, [desc("profit_per_hour"), "pulocationid"], top_n
    )
    return top_zones.select(
        *group_keys,
        "rank",
        "pulocationid",
        "trips",
        "seconds",
        "profit_cents",
        "profit_per_hour",
    )


def fare_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles of positive fares per pickup zone.

    Each estimate is an actual fare with a relative rank error of at most ``rank_error``. The quantile
    sketches are mergeable, so only one per task and zone is shuffled.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    fare = col("fare_amount")
    summary = (
        trips.filter(isnotnull("pulocationid") & (fare > 0) & is_finite(fare))
        .groupBy("pulocationid")
        .agg(
            count("*").alias("trips"),
            F.min(fare).alias("min_fare"),
            F.max(fare).alias("max_fare"),
            percentile_approx(
                fare, list(quantiles.values()), round(1 / rank_error)
            ).alias("at"),
        )
    )
    return summary.withColumns(
        {name: col("at")[i] for i, name in enumerate(quantiles)}
    ).drop("at")
