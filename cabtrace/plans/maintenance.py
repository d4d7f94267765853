"""Compaction and column backfill for the serving table, concurrent with streaming writes and SQL reads.

Each job reads a snapshot of the table, rewrites only the affected day partitions, and commits them
atomically. Rows appended in the meantime are left for the next run. A job given a `Rewrite` instead
of the table joins that transaction, so several jobs can share one commit.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, struct, when
from pyspark.sql.streaming import StreamingQuery

from cabtrace import schemas
from cabtrace.operators.events import decode_valid_events
from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import materialize, staged
from cabtrace.sources.serving_table import (
    AMBIGUOUS,
    DAY_PARTITION_COLUMN,
    FILLED,
    FLEET_FIELDS,
    UNMATCHED,
    ServingTable,
    get_extended_columns,
    collect_distinct_days,
    overwrite_day_partitions,
    to_positions,
)
from cabtrace.sources.versioned import Rewrite

log = logging.getLogger(__name__)

_EVENT_KEYS = schemas.POSITION.names
_COMPACTED = "compacted"


def compact(table: ServingTable | Rewrite, cutoff_ms: int) -> DataFrame:
    """Drop rows before the cutoff, deduplicate the remaining events, and return a per-day report.

    Partitions unchanged since their last compaction are counted but not rewritten. Among duplicates
    that differ only in the extended columns, a row with a non-null vendor is preferred.
    """
    with table.rewriting() as rewrite:
        counts_before = _count_rows_by_day(rewrite.read(), cutoff_ms)
        days = {
            int(day)
            for day, kinds in rewrite.version.kinds().items()
            if kinds != {_COMPACTED}
        }
        days |= set(collect_distinct_days(counts_before.filter("expired > 0")))
        overwrite_day_partitions(
            rewrite,
            _expire_and_deduplicate(rewrite.read(days), cutoff_ms),
            days,
            _COMPACTED,
        )
        return _compaction_report(counts_before, rewrite)


def compact_into(
    positions: DataFrame, table: ServingTable, cutoff_ms: int
) -> DataFrame:
    """Load external positions into an empty table, expiring and deduplicating them as in `compact`."""
    rows = to_positions(positions)
    with table.rewriting() as rewrite:
        if rewrite.version.folders_of():
            raise ValueError(
                "the table already has rows; append the positions and compact it"
            )
        overwrite_day_partitions(
            rewrite, _expire_and_deduplicate(rows, cutoff_ms), None, _COMPACTED
        )
        return _compaction_report(_count_rows_by_day(rows, cutoff_ms), rewrite)


def backfill_fleet_columns(records: DataFrame, table: ServingTable | Rewrite) -> None:
    """Backfill ``vendor_id`` and ``day_of_week`` from the messages matching each row's event key.

    A third column, ``status``, is ``filled`` if those messages agree on both values, with nulls equal. It is
    ``ambiguous`` if they conflict and ``unmatched`` if there are none; in either case both values stay null.

    The stream populates all three columns from its next batch on. Rows appended during the backfill have a
    null status. A rerun fills only those rows, so no values are lost if the topic has expired old messages.
    """
    with table.rewriting() as rewrite:
        is_extended = "status" in rewrite.version.schema.names
        days = (
            collect_distinct_days(rewrite.read().filter("status IS NULL"))
            if is_extended
            else None
        )
        if days == []:
            return
        rows, messages = rewrite.read(days), to_positions(
            decode_valid_events(records), FLEET_FIELDS
        )
        if is_extended:
            messages = messages.filter(col(DAY_PARTITION_COLUMN).isin(days))
        with staged(_fleet_by_event(messages), "fleets") as fleet_lookup:
            backfilled = _join_fleet_columns(
                rows.filter("status IS NULL") if is_extended else rows, fleet_lookup
            )
            if is_extended:
                backfilled = backfilled.union(
                    rows.filter("status IS NOT NULL").select(*backfilled.columns)
                )
            # Stage the result, because range partitioning by time would otherwise recompute the join.
            with staged(backfilled, "widened") as staged_rows:
                overwrite_day_partitions(rewrite, staged_rows, days, "widened")


def run_alongside_stream(
    stream: StreamingQuery, job: Callable[[], object], interval_seconds: int
) -> None:
    """Run a maintenance job periodically while the stream is active, and once more after it terminates.

    When run in the stream's application, small micro-batch files are deleted once they are replaced and
    the retention period has passed. Failures are logged without stopping the stream; only the final run raises.
    """
    terminated = False
    while not terminated:
        terminated = stream.awaitTermination(interval_seconds)
        try:
            job()
        except Exception:
            if terminated:
                raise
            log.exception(
                "Maintenance failed, and will be tried again in %d seconds",
                interval_seconds,
            )


def with_rows_after(daily_report: DataFrame, rewrite: Rewrite) -> DataFrame:
    """Add ``rows_after``, counted from the written files, to a per-day report and materialize it."""
    counts_after = (
        rewrite.read().groupBy(DAY_PARTITION_COLUMN).agg(count("*").alias("rows_after"))
    )
    return materialize(
        daily_report.join(counts_after, DAY_PARTITION_COLUMN, "left").fillna(
            0, ["rows_after"]
        ),
        "report",
    )


def _expire_and_deduplicate(positions: DataFrame, cutoff_ms: int) -> DataFrame:
    retained = positions.filter(col("timestamp") >= cutoff_ms)
    extended_columns = get_extended_columns(positions.columns)
    if not extended_columns:
        return retained.select(*_EVENT_KEYS).distinct()
    return (
        retained.groupBy(*_EVENT_KEYS)
        .agg(F.max(struct(*extended_columns)).alias("added"))
        .select(*_EVENT_KEYS, "added.*")
    )


def _count_rows_by_day(positions: DataFrame, cutoff_ms: int) -> DataFrame:
    """Count total and expired rows per day. Partition pruning limits timestamp reads to days starting before the cutoff."""
    expired = positions.filter(
        (col(DAY_PARTITION_COLUMN) < cutoff_ms) & (col("timestamp") < cutoff_ms)
    )
    total_counts, expired_counts = (
        df.groupBy(DAY_PARTITION_COLUMN).agg(count("*").alias(name))
        for df, name in ((positions, "rows_before"), (expired, "expired"))
    )
    return total_counts.join(expired_counts, DAY_PARTITION_COLUMN, "left").fillna(
        0, ["expired"]
    )


def _compaction_report(counts_before: DataFrame, rewrite: Rewrite) -> DataFrame:
    return with_rows_after(counts_before, rewrite).selectExpr(
        DAY_PARTITION_COLUMN,
        "rows_before",
        "expired",
        "rows_before - expired - rows_after AS duplicates",
        "rows_after",
    )


def _fleet_by_event(messages: DataFrame) -> DataFrame:
    """Return each event's status, plus its vendor and weekday if all its messages agree on them."""
    conditions = (
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in FLEET_FIELDS
    )
    is_consistent = expr(" AND ".join(conditions))
    return messages.groupBy(*_EVENT_KEYS).agg(
        *(when(is_consistent, F.min(name)).alias(name) for name in FLEET_FIELDS),
        when(is_consistent, FILLED).otherwise(AMBIGUOUS).alias("status"),
    )


def _join_fleet_columns(positions: DataFrame, fleet_lookup: DataFrame) -> DataFrame:
    # Salt the join with the Spark partition ID, since nothing else distinguishes duplicates of an event.
    rows = positions.select(*_EVENT_KEYS, spark_partition_id().alias("task"))
    return (
        join_lookup(rows, fleet_lookup, _EVENT_KEYS, "left", ["task"])
        .drop("task")
        .fillna(UNMATCHED, ["status"])
    )
