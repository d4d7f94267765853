"""Forecasting hourly pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit

from cabtrace.functions import clock
from cabtrace.functions.clock import DAY, HOUR
from cabtrace.functions.numbers import floor_to, sum_where
from cabtrace.operators.trips import PICKUP
from cabtrace.operators.zone_map import zone_names
from cabtrace.sources.scratch import materialize

_WEEK = 7 * DAY

# Half-life of the exponential decay applied to historical pickup counts.
_HALF_LIFE_WEEKS = 6

# Pseudo-count of pickups used to smooth an area's weekly profile towards its parent area's.
_PRIOR_PICKUP_COUNT = 400.0


def forecast_demand(
    trips: DataFrame, zones: DataFrame, train_start: date, week_start: date
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` pickups for each zone and hour of one week.

    The forecast uses only earlier pickups: the zone's recent weekly volume times its share for that hour
    of the week. Hourly counts per zone are sparse, so each zone's profile is smoothed towards its borough's,
    the borough's towards the city's, and the city's towards the product of its weekday and hourly marginals.
    """
    grid = materialize(
        _aggregate_by_hour_of_week(trips, zones, train_start, week_start), "demand-grid"
    )
    city_total, history_weeks = grid.select(F.sum("seen"), F.max("weeks")).first()
    # The archive may start after `train_start`, so count only the weeks it covers.
    history_days = min((week_start - train_start).days, 7 * (history_weeks or 0))
    effective_weeks = (
        sum(0.5 ** ((day // 7 + 1) / _HALF_LIFE_WEEKS) for day in range(history_days))
        / 7
    )

    def sum_pickups_by(*keys: Column | str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*keys))

    def smooth_share(count: Column, total: Column, prior: Column) -> Column:
        return (count + prior * _PRIOR_PICKUP_COUNT) / (total + _PRIOR_PICKUP_COUNT)

    city_total = lit(city_total or 1.0)
    city_prior = (
        sum_pickups_by(clock.weekday("second"))
        / city_total
        * sum_pickups_by(clock.hour_of_day("second"))
        / city_total
    )
    city_share = smooth_share(sum_pickups_by("second"), city_total, city_prior)
    borough_share = smooth_share(
        sum_pickups_by("borough", "second"), sum_pickups_by("borough"), city_share
    )
    zone_share = smooth_share(col("seen"), sum_pickups_by("locationid"), borough_share)
    return grid.select(
        "locationid",
        clock.to_timestamp_ntz("second").alias("hour_start"),
        "actual",
        (zone_share * sum_pickups_by("locationid") / (effective_weeks or 1.0)).alias(
            "forecast"
        ),
    )


def _aggregate_by_hour_of_week(
    trips: DataFrame, zones: DataFrame, train_start: date, week_start: date
) -> DataFrame:
    """Return one row per zone and hour of the week with its ``actual`` pickups, its exponentially
    decayed pickups from earlier weeks (``seen``) and the length of that history in ``weeks``.
    """
    start_second = clock.midnight_epoch_second(week_start)
    pickup, second = col(PICKUP), col("second")
    range_start = clock.start_of_day(train_start)
    range_end = clock.start_of_day(week_start + timedelta(days=7))
    hour = floor_to(clock.to_epoch_second(pickup), HOUR).alias("second")
    hourly_counts = (
        trips.filter((pickup >= range_start) & (pickup < range_end))
        .groupBy("pulocationid", hour)
        .count()
    )

    weeks_ago = ceil((start_second - second) / _WEEK)
    weight = F.pow(0.5, weeks_ago / _HALF_LIFE_WEEKS)
    forecast_hour = (second + weeks_ago * _WEEK).alias("second")
    aggregated = hourly_counts.groupBy(
        col("pulocationid").alias("locationid"), forecast_hour
    ).agg(
        sum_where(weeks_ago > 0, col("count") * weight).alias("seen"),
        sum_where(weeks_ago <= 0, "count").alias("actual"),
        F.max(weeks_ago).alias("weeks"),
    )
    hours = expr(f"sequence({start_second}L, {start_second + _WEEK - HOUR}L, {HOUR}L)")
    grid = zone_names(zones).select(
        "locationid", "borough", explode(hours).alias("second")
    )
    return grid.join(aggregated, ["locationid", "second"], "left").fillna(
        0, ["seen", "actual", "weeks"]
    )
