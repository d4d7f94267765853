"""Sessionize the anonymous message feed into rides."""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, when

from cabtrace.functions.clock import HOUR_MS, SECOND_MS
from cabtrace.functions.numbers import floor_div
from cabtrace.operators.expand import explode_range, split_intervals
from cabtrace.operators.ordered import merge_runs
from cabtrace.streaming.batches import IncrementalTable

_RIDE_KEYS = ("vendor_id", "fare_amount", "tip_amount")


class RideSessions(IncrementalTable):
    """Sessions of messages with the same vendor, fare and tip, and gaps of at most 30 seconds.

    A late message can extend a session or merge two. Sessions are partitioned by their first and last
    hour, so a batch rewrites only the partitions whose hour range is within the session gap of its events.
    """

    partition = "hours"
    GAP_MS = 30 * SECOND_MS

    def summarise(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate into buckets of GAP_MS, since messages in the same bucket always share a session.
        buckets = events.groupBy(*_RIDE_KEYS, floor_div("timestamp", self.GAP_MS)).agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            count("*").alias("messages"),
        )
        return self._sessions(buckets)

    def merge(self, aggregates: DataFrame) -> DataFrame:
        segments = split_intervals(aggregates, "first", col("last") + 1, HOUR_MS)
        is_first_segment = col("part_start") == col("first")
        return self._sessions(
            segments.select(
                *_RIDE_KEYS,
                col("part_start").alias("first"),
                (col("part_stop") - 1).alias("last"),
                when(is_first_segment, col("messages")).otherwise(0).alias("messages"),
            )
        )

    def touched_by(self, aggregates: DataFrame) -> list:
        session_hours = explode_range(
            aggregates,
            floor_div(col("first") - self.GAP_MS, HOUR_MS),
            floor_div(col("last") + self.GAP_MS, HOUR_MS) + 1,
            "hour",
        )
        affected_hours = sorted(
            row.hour for row in session_hours.select("hour").distinct().collect()
        )

        def is_affected(hour_range: str) -> bool:
            first_hour, last_hour = map(int, hour_range.split("-"))
            return bisect_left(affected_hours, first_hour) < bisect_left(
                affected_hours, last_hour + 1
            )

        return [
            hour_range
            for hour_range in self._table.partitions()
            if is_affected(hour_range)
        ]

    def report(self, state: DataFrame) -> DataFrame:
        return state.select(
            *_RIDE_KEYS,
            col("first").alias("start_ms"),
            col("last").alias("end_ms"),
            "messages",
            (col("fare_amount") + col("tip_amount")).alias("total_profit"),
        )

    def _sessions(self, segments: DataFrame) -> DataFrame:
        sessions = merge_runs(
            segments, _RIDE_KEYS, self.GAP_MS, HOUR_MS, {"messages": "sum"}
        )
        hour_range = format_string(
            "%d-%d", floor_div("first", HOUR_MS), floor_div("last", HOUR_MS)
        )
        return sessions.withColumn(self.partition, hour_range)
