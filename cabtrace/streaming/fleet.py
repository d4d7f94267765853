"""Streaming per-minute metrics for the fleet and the message feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    timestamp_millis,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabtrace.functions.clock import HOUR_MS, MINUTE, MINUTE_MS, SECOND_MS, SECOND_US
from cabtrace.functions.numbers import floor_div, floor_to
from cabtrace.operators.events import decode_valid_events
from cabtrace.session import session_settings
from cabtrace.sources.messages import Transport
from cabtrace.sources.tables import read_table_or_empty
from cabtrace.streaming.batches import IncrementalTable, StreamConfig

_CLOSED_MINUTE_SCHEMA = (
    "minute_start timestamp, vendor_id int, messages bigint, taxis double"
)

# State is one row per open window and vendor regardless of input volume, and each state
# partition writes files in every batch, so keep the partition count low.
_STATE_PARTITIONS = 8


def count_closed_minutes(
    spark: SparkSession,
    source: Transport,
    table_path: str,
    stream_config: StreamConfig,
    watermark_seconds: int = 300,
) -> StreamingQuery:
    """Append each vendor's per-minute count once, when the watermark passes the end of the minute.

    Intended for consumers that cannot handle updates. Unlike `FleetPerMinute`, this drops messages
    that arrive after their window closes; `plans.feed_health.compute_watermark_loss` reports how many.
    Only open windows are kept in state. Events timestamped after their send time are ignored, since
    a single one could advance the watermark past every open window.
    """
    events = decode_valid_events(source.stream(spark)).withColumn(
        "event_time", timestamp_millis("timestamp")
    )
    counts = (
        events.filter(col("event_time") <= col("sent_at"))
        .withWatermark("event_time", f"{watermark_seconds} seconds")
        .groupBy(window("event_time", "1 minute"), "vendor_id")
        .agg(count("*").alias("messages"), (count("*") / MINUTE).alias("taxis"))
        .select(
            col("window.start").alias("minute_start"), "vendor_id", "messages", "taxis"
        )
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return stream_config.configure(counts.writeStream.format("parquet")).start(
            table_path
        )


def read_closed_minutes(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table_or_empty(
        spark, table_path, StructType.fromDDL(_CLOSED_MINUTE_SCHEMA)
    )


class FleetPerMinute(IncrementalTable):
    """Active taxis per vendor and minute of event time.

    Counts are stored per second because a late message can change which second is the peak.
    """

    _KEYS = ("hour_ms", "second", "vendor_id")

    def summarise(self, events: DataFrame) -> DataFrame:
        positive_fare = when(col("fare_amount") > 0, col("fare_amount"))
        return events.groupBy(
            floor_to("timestamp", HOUR_MS).alias("hour_ms"),
            floor_div("timestamp", SECOND_MS).alias("second"),
            "vendor_id",
        ).agg(
            count("*").alias("messages"),
            count(positive_fare).alias("fares"),
            F.sum(positive_fare).alias("fare_sum"),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("messages", "fares", "fare_sum"))
        return aggregates.groupBy(*self._KEYS).agg(*sums)

    def report(self, state: DataFrame) -> DataFrame:
        minute_start = timestamp_seconds(floor_to("second", MINUTE)).alias(
            "minute_start"
        )
        return state.groupBy(minute_start, "vendor_id").agg(
            F.sum("messages").alias("messages"),
            (F.sum("messages") / MINUTE).alias("taxis"),
            F.max("messages").alias("peak_taxis"),
            try_divide(F.sum("fare_sum"), F.sum("fares")).alias("mean_fare"),
        )


class DelayQuantiles(IncrementalTable):
    """Quantiles of the delay between event time and send time, per minute of send time.

    Each minute stores a KLL sketch of a few dozen kilobytes. Estimates are observed delay values with
    a rank error of about 0.15%, and are exact for minutes with up to 2,048 messages.
    """

    _SKETCH_SIZE = 2_048
    _QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

    def summarise(self, events: DataFrame) -> DataFrame:
        sent_ms = floor_div(unix_micros("sent_at"), SECOND_US // SECOND_MS)
        delay_ms = sent_ms - col("timestamp")
        return events.groupBy(
            floor_to(sent_ms, HOUR_MS).alias("hour_ms"),
            timestamp_millis(floor_to(sent_ms, MINUTE_MS)).alias("minute_start"),
        ).agg(
            count("*").alias("messages"),
            F.min(delay_ms).alias("min_ms"),
            F.max(delay_ms).alias("max_ms"),
            kll_sketch_agg_bigint(delay_ms, self._SKETCH_SIZE).alias("sketch"),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("hour_ms", "minute_start").agg(
            F.sum("messages").alias("messages"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
            kll_merge_agg_bigint("sketch", self._SKETCH_SIZE).alias("sketch"),
        )

    def report(self, state: DataFrame) -> DataFrame:
        estimates = {name: _quantile(rank) for name, rank in self._QUANTILES.items()}
        return state.withColumns(estimates).drop("hour_ms", "sketch")


def _quantile(rank: float) -> Column:
    return kll_sketch_get_quantile_bigint("sketch", lit(rank))
