"""Reconcile the serving table with the source topic and repair discrepancies.

An *event* is a distinct combination of the table's six columns, with nulls treated as equal. Both sides are
counted per event in one aggregation, which avoids a join and combines duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when

from cabtrace import schemas
from cabtrace.functions.clock import DAY_MS, MINUTE_MS
from cabtrace.functions.numbers import floor_to, sum_where
from cabtrace.operators.events import decode_valid_events
from cabtrace.operators.expand import explode_range, estimate_task_count
from cabtrace.plans.maintenance import with_rows_after
from cabtrace.sources.messages import Transport
from cabtrace.sources.scratch import staged
from cabtrace.sources.serving_table import (
    DAY_PARTITION_COLUMN,
    FILLED,
    ServingTable,
    get_extended_columns,
    collect_distinct_days,
    overwrite_day_partitions,
    to_positions,
)
from cabtrace.sources.versioned import Rewrite


def reconcile(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Count valid messages, served rows, and missing (``lost``), duplicate (``doubled``) and
    ``unmatched`` rows per minute. A message that was sent twice and is served twice is not a discrepancy.
    """
    sent, served = col("messages"), col("served")
    event_counts = _counted(_to_serving_rows(records), positions)
    return event_counts.groupBy(
        floor_to("timestamp", MINUTE_MS).alias("minute_ms")
    ).agg(
        F.sum(sent).alias("messages"),
        F.sum(served).alias("served"),
        sum_where(sent > served, sent - served).alias("lost"),
        sum_where((served > sent) & (sent > 0), served - sent).alias("doubled"),
        sum_where(sent == 0, served).alias("unmatched"),
        every(sent == served).alias("in_sync"),
    )


def repair(
    records: DataFrame, table: ServingTable | Rewrite, complete_from_ms: int
) -> DataFrame:
    """Repair the table to match the topic, and return a per-day report of the changes.

    From ``complete_from_ms`` on, each event's row count is set to its message count. Before that the
    topic may have expired messages, so rows are only added. Only the affected day partitions are
    rewritten, and they are committed atomically. The operation is idempotent.

    Earlier days with no messages cannot change, so they are only counted. Shuffle size therefore scales
    with the days that the topic covers rather than with the table's full history.

    Concurrently appended batches are preserved. ``records`` must exclude anything that a stream has yet to
    append, or those rows would be duplicated; `repair_from_consumed_records` guarantees this.
    """
    with table.rewriting() as rewrite:
        positions = rewrite.read()
        day = col(DAY_PARTITION_COLUMN)
        with staged(
            _to_serving_rows(records, get_extended_columns(positions.columns)),
            "messages",
        ) as messages:
            is_in_scope = (
                (day > complete_from_ms - DAY_MS)
                | day.isin(collect_distinct_days(messages))
            ).eqNullSafe(True)
            event_counts = _with_expected_counts(
                messages, positions.filter(is_in_scope), complete_from_ms
            )
            with staged(event_counts, "events") as staged_counts:
                daily_changes = _rewrite_mismatched_days(rewrite, staged_counts)
                skipped_counts = (
                    positions.filter(~is_in_scope).groupBy(DAY_PARTITION_COLUMN).count()
                )
                return with_rows_after(
                    daily_changes.union(skipped_counts.selectExpr("*", "0L", "0L")),
                    rewrite,
                )


def repair_from_consumed_records(
    spark: SparkSession,
    source: Transport,
    progress: str,
    table: ServingTable,
    complete_from_ms: int,
) -> DataFrame:
    """Run `repair` alongside an active stream, using only the records of the table's committed batches."""
    with table.rewriting() as rewrite:
        return repair(
            source.read_through(spark, progress, rewrite.version.batch),
            rewrite,
            complete_from_ms,
        )


def _rewrite_mismatched_days(rewrite: Rewrite, event_counts: DataFrame) -> DataFrame:
    """Rewrite day partitions where an event's served and expected counts differ, and count the changes per day."""
    expected_count = col("due")
    delta = col("due") - col("served")
    daily_changes = event_counts.groupBy(DAY_PARTITION_COLUMN).agg(
        F.sum("served").alias("rows_before"),
        sum_where(col("is_short"), delta).alias("inserted"),
        sum_where(~col("is_short"), -delta).alias("removed"),
    )
    changed_days = collect_distinct_days(daily_changes.filter("inserted + removed > 0"))
    to_rewrite = event_counts.filter(col(DAY_PARTITION_COLUMN).isin(changed_days))
    repaired_rows = explode_range(
        to_rewrite,
        lit(0),
        expected_count,
        "copy",
        estimate_task_count(to_rewrite, expected_count),
    )
    overwrite_day_partitions(rewrite, repaired_rows, changed_days, "repaired")
    return daily_changes


def _to_serving_rows(records: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Convert records to the rows that ingestion would write to a table with the ``added`` columns."""
    return to_positions(
        decode_valid_events(records).withColumn("status", lit(FILLED)), added
    )


def _with_expected_counts(
    messages: DataFrame, positions: DataFrame, complete_from_ms: int
) -> DataFrame:
    """Return each distinct row from either side with its actual (``served``) and expected (``due``) count.

    With the extended schema, an event may have rows with different vendors. They are all kept if the event's
    total count is correct, and are otherwise replaced with the rows from its messages.
    """
    extended_columns = get_extended_columns(positions.columns)
    deficit = col("messages") - col("served")
    if extended_columns:
        deficit = F.sum(deficit).over(Window.partitionBy(*schemas.POSITION.names))
    needs_repair = (deficit > 0) | (
        (deficit < 0) & (col("timestamp") >= complete_from_ms)
    )
    return _counted(messages, positions, extended_columns).withColumns(
        {
            "is_short": deficit > 0,
            "due": when(needs_repair, col("messages")).otherwise(col("served")),
            DAY_PARTITION_COLUMN: floor_to("timestamp", DAY_MS),
        }
    )


def _counted(
    messages: DataFrame, positions: DataFrame, added: Sequence[str] = ()
) -> DataFrame:
    columns = [*schemas.POSITION.names, *added]
    tagged_messages = messages.select(*columns, lit(True).alias("is_message"))
    combined = tagged_messages.union(positions.select(*columns, lit(False)))
    return combined.groupBy(*columns).agg(
        count_if("is_message").alias("messages"),
        count_if(~col("is_message")).alias("served"),
    )
