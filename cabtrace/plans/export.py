"""Stage two: export pings as JSON messages, with timestamps shifted to a target date."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cabtrace.functions import clock
from cabtrace.functions.clock import DAY, HOUR_MS, MINUTE, SECOND_US, MinuteOfWeek
from cabtrace.functions.geo import has_coordinates
from cabtrace.functions.numbers import floor_div, floor_to, money_sum
from cabtrace.operators import events
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.ordered import range_partition_and_sort
from cabtrace.operators.pings import sort_by_time_of_day, slice_hours, slice_minute
from cabtrace.sources.files import Location
from cabtrace.sources.messages import MessageFolder, Transport
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import create_empty_df, overwrite, overwrite_table

log = logging.getLogger(__name__)

_MINUTES_SCHEMA = StructType([StructField("minute_start", TimestampType())])
_MINUTE_MESSAGES_SCHEMA = StructType(
    [*_MINUTES_SCHEMA, StructField("value", StringType())]
)


class IncompleteExportError(RuntimeError):
    """Raised when fewer valid messages are read back than there were pings to publish."""


def encode_messages_for_day(pings: DataFrame, day: date) -> DataFrame:
    """Encode each ping as a message timestamped at the ping's time of day on ``day``."""
    event_us = events.event_micros(clock.midnight_epoch_second(day))
    return pings.select(events.encode(event_us).alias("value"))


def export_minute(pings: DataFrame, instant: datetime, transport: Transport) -> None:
    """Publish pings for the minute of the week containing ``instant``, on its date and in time order.

    The minute and date both come from ``instant``, so a run that crosses midnight cannot use the wrong
    date. Each task writes a sorted time range: file names preserve the order, but on a topic the ranges
    interleave. Republishing a minute creates duplicates; use `IdempotentMinuteExporter` for jobs that retry.
    """
    minute_pings = sort_by_time_of_day(slice_minute(pings, MinuteOfWeek.at(instant)))
    transport.publish(
        encode_messages_for_day(minute_pings, clock.to_utc(instant).date())
    )


def export_hours(
    pings: DataFrame, day: date, hours: Collection[int], transport: Transport
) -> None:
    """Publish pings for the given hours of the weekday of ``day``, timestamped on that date."""
    transport.publish(
        encode_messages_for_day(
            slice_hours(pings, clock.date_to_weekday(day), hours), day
        )
    )


def export_week(pings: DataFrame, week_start: date, output_dir: str) -> DataFrame:
    """Overwrite one week of messages, partitioned by date and hour, and return an hourly report.

    The report is built by decoding the written output. Raises `IncompleteExportError` if any are missing.
    """
    if clock.date_to_weekday(week_start) != 1:
        raise ValueError(
            f"a week starts on a Sunday, and {week_start} is a {week_start:%A}"
        )
    valid_pings = pings.filter(col("day_of_week").between(1, 7))
    midnight = (col("day_of_week") - 1).cast(
        "long"
    ) * DAY + clock.midnight_epoch_second(week_start)
    event_second = floor_div("event_us", SECOND_US)
    timestamped = valid_pings.withColumn(
        "event_us", events.event_micros(midnight)
    ).withColumns(
        {
            "date": clock.epoch_second_to_date(event_second),
            "hour": clock.hour_of_day(event_second),
        }
    )
    # Shuffle before encoding, since raw pings are a third of the size of their messages.
    messages = range_partition_and_sort(timestamped, "date", "hour", "event_us").select(
        "date", "hour", events.encode(col("event_us")).alias("value")
    )
    week_folder = MessageFolder(f"{output_dir}/week={week_start}")
    overwrite_table(messages, week_folder.path, "date", "hour", format="text")

    decoded = events.decode_valid_events(week_folder.read(pings.sparkSession))
    hourly = decoded.groupBy(
        timestamp_millis(floor_to("timestamp", HOUR_MS)).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(has_coordinates()).alias("located"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        money_sum("total_profit").alias("profit_sum"),
    )
    report = materialize(hourly, "week-report")
    actual = report.select(F.sum("messages")).first()[0] or 0
    expected = valid_pings.count()
    if actual < expected:
        raise IncompleteExportError(
            f"{actual} of {expected} messages in {week_folder.path} decode"
        )
    return report


def launched_minutes(runs: DataFrame) -> DataFrame:
    """Return each UTC minute in which the export was launched, with its number of ``launches``."""
    minute = timestamp_micros(floor_to(unix_micros("launched_at"), MINUTE * SECOND_US))
    launched = runs.filter(isnotnull("launched_at"))
    return launched.groupBy(minute.alias("minute_start")).agg(
        count("*").alias("launches")
    )


class IdempotentMinuteExporter:
    """Publishes each minute to a message folder exactly once, regardless of retries.

    Each delivery directory holds a batch of ``messages`` and a manifest of its ``minutes``. It is
    staged under a hidden name and then renamed, so both are committed atomically. This requires
    a single writer and a file system with atomic directory renames, such as HDFS.
    Directory names encode the first and last minute, so a run reads only overlapping deliveries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)

    @property
    def transport(self) -> MessageFolder:
        """The transport from which consumers read the published messages."""
        return MessageFolder(f"{self._root.path}/delivery_*/messages", "parquet")

    def completed_minutes(self, around: DataFrame | None = None) -> DataFrame:
        return self._read("minutes", _MINUTES_SCHEMA, around)

    def messages(self, around: DataFrame | None = None) -> DataFrame:
        """Return each message with the ``minute_start`` it was published for."""
        return self._read("messages", _MINUTE_MESSAGES_SCHEMA, around)

    def publish(self, minutes: DataFrame, pings: DataFrame) -> None:
        """Publish the given ``minute_start`` values in one pass, skipping those already completed."""
        requested = minutes.select("minute_start").distinct()
        staging = self._root.draft()
        missing = requested.join(
            self.completed_minutes(around=requested), "minute_start", "left_anti"
        )
        pending = overwrite(missing, (staging / "minutes").path)
        first, last = _minute_bounds(pending)
        if first is None:
            staging.discard()
            return
        _build_minute_messages(pending, pings).write.parquet(
            (staging / "messages").path
        )
        delivery = self._root / f"delivery_{first}_{last}"
        staging.publish_as(delivery)
        log.info("Published %s", delivery.path)

    def _read(
        self, subdir: str, schema: StructType, around: DataFrame | None
    ) -> DataFrame:
        deliveries = self._root.names()
        if deliveries and around is not None:
            first, last = _minute_bounds(around)
            deliveries = [
                name
                for name in deliveries
                if first is not None and _overlaps(name, first, last)
            ]
        if not deliveries:
            return create_empty_df(self._spark, schema)
        paths = (f"{self._root.path}/{name}/{subdir}" for name in deliveries)
        return self._spark.read.schema(schema).parquet(*paths)


def _minute_bounds(minutes: DataFrame) -> tuple[int | None, int | None]:
    start = unix_seconds("minute_start")
    return tuple(minutes.select(F.min(start), F.max(start)).first())


def _overlaps(delivery_name: str, first: int, last: int) -> bool:
    _, delivery_first, delivery_last = delivery_name.split("_")
    return int(delivery_first) <= last and first <= int(delivery_last)


def _build_minute_messages(minutes: DataFrame, pings: DataFrame) -> DataFrame:
    start = unix_seconds("minute_start")
    join_keys = {
        "day_of_week": clock.weekday(start),
        "hour": clock.hour_of_day(start),
        "minute": clock.minute_of_hour(start),
    }
    schedule = minutes.select(
        start.alias("start"), *(value.alias(name) for name, value in join_keys.items())
    )
    message = events.encode(events.event_micros(floor_to("start", DAY)))
    return pings.join(broadcast_if_small(schedule), list(join_keys)).select(
        timestamp_seconds("start").alias("minute_start"), message.alias("value")
    )


def export_scheduled_minutes(
    runs: DataFrame, pings: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each launched minute once and return a per-minute report of the published messages.

    Retries are idempotent, and minutes without a launch are not backfilled.
    """
    exporter = IdempotentMinuteExporter(runs.sparkSession, output_dir)
    launched = launched_minutes(runs)
    exporter.publish(launched, pings)
    published = (
        events.decode_published_messages(exporter.messages(around=launched))
        .groupBy("minute_start")
        .agg(
            count("*").alias("messages"),
            F.min("event_us").alias("first_event_us"),
            F.max("event_us").alias("last_event_us"),
        )
    )
    return launched.join(published, "minute_start", "left").fillna(0, ["messages"])
