"""Streaming aggregations by grid cell for live maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from cabtrace.functions.clock import HOUR_MS, MINUTE_MS
from cabtrace.functions.geo import grid_cell, is_valid_position
from cabtrace.functions.numbers import floor_div, floor_to
from cabtrace.streaming.batches import IncrementalTable

_CELL_KEYS = ("cell_x", "cell_y")


class SlidingHeatmap(IncrementalTable):
    """Message count and maximum profit per cell, over five-minute windows that slide by one minute."""

    CELLS_PER_DEGREE = 256
    WINDOW_MINUTES = 5

    def summarise(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate per minute to avoid exploding every message into five windows.
        minute_aggregates = (
            events.filter(is_valid_position())
            .groupBy(
                floor_to("timestamp", MINUTE_MS).alias("minute_ms"),
                *grid_cell(self.CELLS_PER_DEGREE),
            )
            .agg(
                count("*").alias("messages"), F.max("total_profit").alias("max_profit")
            )
        )
        earliest_start_ms = col("minute_ms") - (self.WINDOW_MINUTES - 1) * MINUTE_MS
        windows = minute_aggregates.withColumn(
            "start_ms",
            explode(sequence(earliest_start_ms, "minute_ms", lit(MINUTE_MS))),
        )
        return self.merge(
            windows.withColumns(
                {
                    "hour_ms": floor_to("start_ms", HOUR_MS),
                    "window_start": timestamp_millis("start_ms"),
                }
            )
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("hour_ms", "window_start", *_CELL_KEYS).agg(
            F.sum("messages").alias("messages"), F.max("max_profit").alias("max_profit")
        )


class LatestByCell(IncrementalTable):
    """The latest event and total message count for each cell.

    Events are ordered by event time, then partition and offset, so arrival order does not matter.
    """

    partition = "tile"
    CELLS_PER_DEGREE = 1_024
    CELLS_PER_TILE = 256

    _ORDER = ("last_ms", "partition_id", "message_offset")
    _PAYLOAD = ("vendor_id", "lat", "lon", "total_profit")

    def summarise(self, events: DataFrame) -> DataFrame:
        valid_positions = events.filter(is_valid_position()).withColumnRenamed(
            "timestamp", "last_ms"
        )
        cell_events = valid_positions.select(
            *grid_cell(self.CELLS_PER_DEGREE),
            *self._ORDER,
            *self._PAYLOAD,
            lit(1).alias("messages"),
        )
        return self.merge(cell_events)

    def merge(self, aggregates: DataFrame) -> DataFrame:
        latest_by_cell = aggregates.groupBy(*_CELL_KEYS).agg(
            F.max(struct(*self._ORDER, *self._PAYLOAD)).alias("newest"),
            F.sum("messages").alias("messages"),
        )
        tile = format_string(
            "x%dy%d", *(floor_div(name, self.CELLS_PER_TILE) for name in _CELL_KEYS)
        )
        return latest_by_cell.select(
            *_CELL_KEYS, "newest.*", "messages", tile.alias("tile")
        )

    def report(self, state: DataFrame) -> DataFrame:
        return state.select(*_CELL_KEYS, "last_ms", *self._PAYLOAD, "messages")
