"""Dashboard queries over the serving table, which holds one row per active taxi per second."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
)

from cabtrace.functions import clock
from cabtrace.functions.clock import DAY_MS, HOUR_MS, MINUTE, MINUTE_MS, SECOND_MS
from cabtrace.functions.geo import grid_cell, mercator_tile
from cabtrace.functions.numbers import (
    floor_div,
    floor_to,
    is_finite,
    is_positive,
    sum_where,
)
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.operators.zone_map import zone_names
from cabtrace.sources.serving_table import between
from cabtrace.sources.tables import rebalance_for_write, overwrite

_QUARTER_HOUR_MS = 15 * MINUTE_MS
_MAX_TILE_LATITUDE = 85.0

# Exclusive upper bound of each fare band; the top band is unbounded.
_FARE_BANDS = {"refund": 0, "under_10": 10, "10_to_20": 20, "20_to_40": 40}
_TOP_BAND = "40_and_up"


@dataclass(frozen=True)
class Viewport:
    """A map bounding box, inclusive on its west and south edges only."""

    west: float
    south: float
    east: float
    north: float

    def contains(self) -> Column:
        lon, lat = col("lon"), col("lat")
        return (
            (lon >= self.west)
            & (lon < self.east)
            & (lat >= self.south)
            & (lat < self.north)
        )


def live_heatmap(
    positions: DataFrame,
    viewport: Viewport,
    now: datetime,
    minutes: int = 5,
    cells_per_degree: int = 1_024,
) -> DataFrame:
    """Return taxi density and mean fare per grid cell in a viewport for the ``minutes`` before ``now``."""
    now_ms = clock.to_epoch_ms(now)
    in_viewport = between(positions, now_ms - minutes * MINUTE_MS, now_ms).filter(
        viewport.contains()
    )
    cells = in_viewport.groupBy(*grid_cell(cells_per_degree)).agg(
        count("*").alias("positions"),
        count_distinct(floor_div("timestamp", SECOND_MS)).alias("seconds_occupied"),
        avg(when(is_positive("fare_amount"), col("fare_amount"))).alias("mean_fare"),
    )
    # The viewport bounds the number of cells, so a single-partition window is safe.
    share = col("positions") / F.sum("positions").over(Window.partitionBy())
    return cells.select(
        "cell_x",
        "cell_y",
        "positions",
        share.alias("share"),
        "seconds_occupied",
        "mean_fare",
    )


def fleet_timeseries(
    positions: DataFrame, first_day: date, days: int = 7, smoothing: int = 15
) -> DataFrame:
    """Return active taxis per minute, with a moving average and the day-over-day change in positions."""
    start_ms = clock.midnight_epoch_second(first_day) * SECOND_MS
    stop_ms = start_ms + days * DAY_MS
    counts = (
        between(positions, start_ms - DAY_MS, stop_ms)
        .groupBy(floor_to("timestamp", MINUTE_MS).alias("counted_ms"))
        .count()
    )
    # Fan each count out to the minutes that use it as a lagged value, then zero-fill empty minutes.
    lags = lit([*(n * MINUTE_MS for n in range(smoothing)), DAY_MS])
    lagged_counts = counts.select(
        "counted_ms", "count", explode(lags).alias("age")
    ).select((col("counted_ms") + col("age")).alias("minute_ms"), "age", "count")
    minute_spine = positions.sparkSession.range(start_ms, stop_ms, MINUTE_MS, 1).select(
        col("id").alias("minute_ms"), lit(0).alias("age"), lit(0).alias("count")
    )
    age = col("age")
    current_count = sum_where(age == 0, "count")
    return (
        lagged_counts.filter(
            (col("minute_ms") >= start_ms) & (col("minute_ms") < stop_ms)
        )
        .unionByName(minute_spine)
        .groupBy("minute_ms")
        .agg(
            current_count.alias("positions"),
            (current_count / MINUTE).alias("taxis"),
            (sum_where(age < DAY_MS, "count") / (MINUTE * smoothing)).alias(
                f"taxis_{smoothing}min"
            ),
            (current_count - sum_where(age == DAY_MS, "count")).alias(
                "change_from_yesterday"
            ),
        )
    )


def tile_pyramid(
    positions: DataFrame, min_zoom: int = 10, max_zoom: int = 16
) -> DataFrame:
    """Count positions per UTC day and Web Mercator tile. Lower zooms are rolled up from ``max_zoom``."""
    lon = col("lon")
    in_bounds = (
        (lon >= -180.0)
        & (lon < 180.0)
        & col("lat").between(-_MAX_TILE_LATITUDE, _MAX_TILE_LATITUDE)
    )
    max_zoom_counts = (
        positions.filter(in_bounds)
        .groupBy(
            floor_to("timestamp", DAY_MS).alias("day_ms"), *mercator_tile(max_zoom)
        )
        .count()
    )
    parent_coords = (
        expr(f"shiftright({name}, {max_zoom} - zoom) AS {name}")
        for name in ("tile_x", "tile_y")
    )
    return (
        max_zoom_counts.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy("day_ms", "zoom", *parent_coords)
        .agg(F.sum("count").alias("positions"))
    )


def write_tile_pyramid(positions: DataFrame, path: str) -> DataFrame:
    """Write the `tile_pyramid` partitioned by zoom and return the written table."""
    tiles = rebalance_for_write(tile_pyramid(positions), "zoom")
    return overwrite(
        tiles.sortWithinPartitions("zoom", "day_ms", "tile_x", "tile_y"), path, "zoom"
    )


def zone_leaderboard(
    positions: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the busiest zones per 15-minute interval, with their rank in the previous interval."""
    with_zone = ZoneIndex(zones).locate(positions.select("timestamp", "lat", "lon"))
    counts = (
        with_zone.filter(isnotnull("locationid"))
        .groupBy(
            floor_to("timestamp", _QUARTER_HOUR_MS).alias("quarter_ms"), "locationid"
        )
        .agg(count("*").alias("positions"))
    )
    interval_window = Window.partitionBy("quarter_ms")
    ranked = counts.withColumns(
        {
            "rank": row_number().over(
                interval_window.orderBy(desc("positions"), "locationid")
            ),
            "share": col("positions") / F.sum("positions").over(interval_window),
        }
    )
    previous_window = (
        Window.partitionBy("locationid")
        .orderBy("quarter_ms")
        .rangeBetween(-_QUARTER_HOUR_MS, -_QUARTER_HOUR_MS)
    )
    top_zones = ranked.withColumn(
        "previous_rank", F.max("rank").over(previous_window)
    ).filter(col("rank") <= top_n)
    zone_lookup = broadcast_if_small(zone_names(zones).drop("borough"))
    return top_zones.join(zone_lookup, "locationid").select(
        "quarter_ms",
        "rank",
        "locationid",
        "zone",
        "positions",
        "share",
        "previous_rank",
    )


def fare_bands_by_hour(positions: DataFrame) -> DataFrame:
    """Return taxi-seconds, share of the hourly total and tip rate per UTC hour and fare band."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    band = when(fare.isNull() | ~is_finite(fare), "unknown")
    for name, upper_bound in _FARE_BANDS.items():
        band = band.when(fare < upper_bound, name)
    has_valid_amounts = is_positive(fare) & (tip >= 0) & is_finite(tip)
    bands = positions.groupBy(
        floor_to("timestamp", HOUR_MS).alias("hour_ms"),
        band.otherwise(_TOP_BAND).alias("band"),
    ).agg(
        count("*").alias("positions"),
        (
            F.sum(when(has_valid_amounts, tip)) / F.sum(when(has_valid_amounts, fare))
        ).alias("tip_rate"),
    )
    share = col("positions") / F.sum("positions").over(Window.partitionBy("hour_ms"))
    return bands.select(
        "hour_ms", "band", "positions", share.alias("share"), "tip_rate"
    )
