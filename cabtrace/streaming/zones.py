"""Streaming traffic metrics per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    timestamp_millis,
    try_divide,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cabtrace.functions import clock
from cabtrace.functions.clock import HOUR_MS, MINUTE, MINUTE_MS, SECOND_MS
from cabtrace.functions.numbers import floor_div, floor_to
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.sources.files import Location
from cabtrace.sources.tables import read_table, overwrite_table
from cabtrace.sources.versioned import VersionedTable
from cabtrace.streaming.batches import IncrementalTable, is_batch_applied

_BASELINE_KEYS = ["day_of_week", "hour", "locationid"]
_BASELINE_SCHEMA = StructType(
    [
        *(StructField(name, IntegerType()) for name in _BASELINE_KEYS),
        StructField("pings", LongType()),
    ]
)


class ZoneOccupancy(IncrementalTable):
    """Taxi and vendor counts per zone and minute. Messages outside every zone have a null zone id.

    Counts are stored per vendor so that a vendor seen in multiple batches is counted only once.
    """

    def __init__(self, spark: SparkSession, path: str, zone_index: ZoneIndex) -> None:
        super().__init__(spark, path)
        self._index = zone_index

    def summarise(self, events: DataFrame) -> DataFrame:
        events_with_zone = self._index.locate(
            events.select("timestamp", "vendor_id", "lat", "lon")
        )
        return events_with_zone.groupBy(
            floor_to("timestamp", HOUR_MS).alias("hour_ms"),
            timestamp_millis(floor_to("timestamp", MINUTE_MS)).alias("minute_start"),
            "locationid",
            "vendor_id",
        ).agg(count("*").alias("messages"))

    def merge(self, aggregates: DataFrame) -> DataFrame:
        keys = ("hour_ms", "minute_start", "locationid", "vendor_id")
        return aggregates.groupBy(*keys).agg(F.sum("messages").alias("messages"))

    def report(self, state: DataFrame) -> DataFrame:
        return state.groupBy("minute_start", "locationid").agg(
            F.sum("messages").alias("messages"),
            (F.sum("messages") / MINUTE).alias("taxis"),
            count("vendor_id").alias("vendors"),
        )


class SurgeAlerts(IncrementalTable):
    """Five-minute windows in which a zone has at least twice its baseline traffic.

    The output directory contains ``counts`` (all windows), ``alerts`` (surge windows) and ``usual``
    (baseline ping counts per zone, weekday and hour). The baseline is computed once from the ping
    store, so a restart neither rescans the store nor changes the baseline used for earlier windows.
    """

    WINDOW_MS = 5 * MINUTE_MS
    MIN_MESSAGES = 30
    FACTOR = 2

    def __init__(
        self, spark: SparkSession, path: str, zone_index: ZoneIndex, pings: DataFrame
    ) -> None:
        super().__init__(spark, f"{path}/counts")
        self._index = zone_index
        self._alerts = VersionedTable(spark, f"{path}/alerts", self.partition)
        baseline_dir = Location(spark, f"{path}/usual")
        if not baseline_dir.is_complete():
            grouped_pings = self._in_zones(
                pings.select("day_of_week", "hour", "lat", "lon")
            ).groupBy(*_BASELINE_KEYS)
            overwrite_table(
                grouped_pings.agg(count("*").alias("pings")), baseline_dir.path
            )
        self._usual = broadcast_if_small(
            read_table(spark, baseline_dir.path, _BASELINE_SCHEMA)
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        return (
            self._in_zones(events.select("timestamp", "lat", "lon"))
            .groupBy(
                floor_to("timestamp", HOUR_MS).alias("hour_ms"),
                timestamp_millis(floor_to("timestamp", self.WINDOW_MS)).alias(
                    "window_start"
                ),
                "locationid",
            )
            .agg(count("*").alias("observed"))
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        keys = ("hour_ms", "window_start", "locationid")
        return aggregates.groupBy(*keys).agg(F.sum("observed").alias("observed"))

    def apply_batch(self, records: DataFrame, batch_id: int) -> None:
        super().apply_batch(records, batch_id)
        if not is_batch_applied(self._alerts, batch_id):
            changed_partitions = self._table.latest().changed
            self._alerts.replace(
                self._surges(self._table.read(changed_partitions)),
                changed_partitions,
                batch_id,
            )

    def read(self) -> DataFrame:
        if self._alerts.batch < 0:
            return self.report(self._surges(self._nothing()))
        return self.report(self._alerts.read())

    def _in_zones(self, points: DataFrame) -> DataFrame:
        return self._index.locate(points).filter(isnotnull("locationid"))

    def _surges(self, counts: DataFrame) -> DataFrame:
        epoch_seconds = floor_div("hour_ms", SECOND_MS)
        keyed_counts = counts.withColumns(
            {
                "day_of_week": clock.weekday(epoch_seconds),
                "hour": clock.hour_of_day(epoch_seconds),
            }
        )
        observed = col("observed")
        hourly_baseline = coalesce("pings", lit(0))
        windows_per_hour = HOUR_MS // self.WINDOW_MS
        window_baseline = hourly_baseline / windows_per_hour
        return (
            keyed_counts.join(self._usual, _BASELINE_KEYS, "left")
            .filter(
                (observed >= self.MIN_MESSAGES)
                & (observed * windows_per_hour >= hourly_baseline * self.FACTOR)
            )
            .select(
                *counts.columns,
                window_baseline.alias("baseline"),
                try_divide(observed, window_baseline).alias("ratio"),
            )
        )
