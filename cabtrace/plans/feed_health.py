"""Data quality audits for the topic and the serving table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_micros,
)

from cabtrace.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS
from cabtrace.functions.numbers import floor_div
from cabtrace.operators.events import decode, decode_valid_events
from cabtrace.sources.scratch import materialize

DEFAULT_WATERMARK_DELAYS = (0, 5, 30, 60, 120, 300, 3_600)

# A topic has few partitions, so split each into blocks of this many offsets to increase parallelism.
_OFFSETS_PER_BLOCK = 2**14

_BLOCK_KEYS = ("partition_id", "block")


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report record counts, rejected records, missing offsets and the resume offset per partition.

    Consecutive records are compared within offset blocks, then across block boundaries.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("message_offset")
    offset = col("message_offset")
    sent_us = col("sent")
    compared = (
        decode(records)
        .select(
            "partition_id",
            _offset_block(),
            offset,
            unix_micros("sent_at").alias("sent"),
            isnull("reason").alias("valid"),
        )
        .withColumn("gap", offset - lag(offset).over(block_window) - 1)
        .withColumn("backwards", sent_us < lag(sent_us).over(block_window))
    )
    block_stats = compared.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("records"),
        count_if("valid").alias("valid"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        min_by(sent_us, offset).alias("first_sent"),
        max_by(sent_us, offset).alias("last_sent"),
        count_if(col("gap") > 0).alias("gaps"),
        F.max("gap").alias("longest_gap"),
        count_if("backwards").alias("backwards"),
    )
    partition_window = Window.partitionBy("partition_id").orderBy("block")
    with_boundary_checks = block_stats.withColumns(
        {
            "border_gap": col("first_offset")
            - lag("last_offset").over(partition_window)
            - 1,
            "border_backwards": col("first_sent")
            < lag("last_sent").over(partition_window),
        }
    )
    record_count = F.sum("records")
    first_offset = F.min("first_offset")
    next_offset = F.max("last_offset") + 1
    return with_boundary_checks.groupBy("partition_id").agg(
        record_count.alias("records"),
        F.sum("valid").alias("valid"),
        (record_count - F.sum("valid")).alias("rejected"),
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        (next_offset - first_offset - record_count).alias("missing_offsets"),
        (F.sum("gaps") + count_if(col("border_gap") > 0)).alias("gaps"),
        greatest(F.max("longest_gap"), F.max("border_gap"), lit(0)).alias(
            "longest_gap"
        ),
        (F.sum("backwards") + count_if("border_backwards")).alias("sent_out_of_order"),
    )


def compute_watermark_loss(
    records: DataFrame, delays: Sequence[int] = DEFAULT_WATERMARK_DELAYS
) -> DataFrame:
    """Count the messages that would be dropped as late for each watermark delay, given in seconds.

    Lateness is how far a message lags the maximum event time seen so far in its partition. Events
    timestamped after their send time are ignored, since a single one could make everything after it late.
    """
    valid_events = decode_valid_events(records).filter(
        timestamp_millis("timestamp") <= col("sent_at")
    )
    # Materialize to avoid decoding the JSON in both passes below.
    event_times = materialize(
        valid_events.select(
            "partition_id", _offset_block(), "message_offset", "timestamp"
        ),
        "event-times",
    )
    prior_blocks_window = (
        Window.partitionBy("partition_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks_max = (
        event_times.groupBy(*_BLOCK_KEYS)
        .agg(F.max("timestamp").alias("newest"))
        .select(
            *_BLOCK_KEYS, F.max("newest").over(prior_blocks_window).alias("carried")
        )
    )
    running_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("message_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lateness = (greatest("newest", "carried") - col("timestamp")) / SECOND_MS
    late_counts = (
        struct(
            lit(delay).alias("allowance_seconds"),
            count_if(lateness > delay).alias("late"),
        )
        for delay in delays
    )
    counts = (
        event_times.withColumn("newest", F.max("timestamp").over(running_window))
        .join(prior_blocks_max, list(_BLOCK_KEYS))
        .select(count("*").alias("messages"), array(*late_counts).alias("losses"))
    )
    return counts.select("messages", inline("losses")).selectExpr(
        "allowance_seconds",
        "messages",
        "late AS too_late",
        "try_divide(late, messages) AS lost_share",
    )


def feed_gaps(positions: DataFrame) -> DataFrame:
    """Find gaps of more than a minute between events, with the number of whole minutes missing.

    Such a gap always crosses a minute boundary, so only each minute's first and last events are needed.
    Consecutive minutes are compared within each day, then across day boundaries.
    """
    minutes = positions.groupBy(floor_div("timestamp", MINUTE_MS)).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    minutes = minutes.withColumn("day", floor_div("first", DAY_MS))
    days = minutes.groupBy("day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    within_day, across_days = (
        spans.select(
            lag("last").over(window).alias("last_seen_ms"),
            col("first").alias("resumed_ms"),
        )
        for spans, window in (
            (minutes, Window.partitionBy("day").orderBy("first")),
            (days, Window.orderBy("day")),
        )
    )
    candidate_gaps = within_day.union(across_days)
    gap_ms = col("resumed_ms") - col("last_seen_ms")
    missing_minutes = (
        floor_div("resumed_ms", MINUTE_MS) - floor_div("last_seen_ms", MINUTE_MS) - 1
    )
    return candidate_gaps.filter(gap_ms > MINUTE_MS).select(
        "last_seen_ms",
        "resumed_ms",
        gap_ms.alias("gap_ms"),
        missing_minutes.alias("missing_minutes"),
    )


def _offset_block() -> Column:
    return floor_div("message_offset", _OFFSETS_PER_BLOCK).alias("block")
