"""Stage three: ingest messages into tables, one row per message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cabtrace import schemas
from cabtrace.functions.clock import HOUR_MS
from cabtrace.functions.numbers import floor_to
from cabtrace.operators.events import decode, decode_valid_events
from cabtrace.operators.ordered import range_partition_and_sort
from cabtrace.sources.files import Location
from cabtrace.sources.messages import Transport
from cabtrace.sources.scratch import staged
from cabtrace.sources.serving_table import ServingTable
from cabtrace.sources.tables import read_table_or_empty, overwrite_table
from cabtrace.sources.versioned import DEFAULT_RETENTION_SECONDS
from cabtrace.streaming.batches import StreamConfig, get_batch_dir, is_batch_applied

_DEAD_LETTER_SCHEMA = StructType(
    [*schemas.TOPIC_RECORD, StructField("reason", StringType())]
)


def ingest_events(
    spark: SparkSession,
    source: Transport,
    table_path: str,
    stream_config: StreamConfig,
    retention_seconds: float = DEFAULT_RETENTION_SECONDS,
) -> StreamingQuery:
    """Append every valid message to the serving table exactly once, however late it arrives.

    Invalid records are dropped. The table is created at startup and batches are committed atomically.
    Repairs, compaction and schema extension can run concurrently with the stream.
    """
    serving_table = ServingTable(spark, table_path, retention_seconds)

    def append_batch(records: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(serving_table, batch_id):
            serving_table.append(decode_valid_events(records), batch_id)

    return stream_config.for_each_batch(source.stream(spark), append_batch)


def quarantine_messages(
    spark: SparkSession,
    source: Transport,
    table_path: str,
    dead_letter_path: str,
    stream_config: StreamConfig,
    retention_seconds: float = DEFAULT_RETENTION_SECONDS,
) -> StreamingQuery:
    """Append valid messages to a serving table and all other records to a dead-letter table.

    Each batch is decoded once and writes to its own dead-letter directory, which a replay overwrites.
    """
    serving_table = ServingTable(spark, table_path, retention_seconds)

    def route_batch(records: DataFrame, batch_id: int) -> None:
        if is_batch_applied(serving_table, batch_id):
            return
        is_valid = isnull("reason")
        decoded = decode(records).withColumn("value", when(~is_valid, col("value")))
        with staged(decoded, "decoded") as batch_df:
            rejected = batch_df.filter(~is_valid).select(*_DEAD_LETTER_SCHEMA.names)
            overwrite_table(rejected, get_batch_dir(spark, dead_letter_path, batch_id))
            serving_table.append(batch_df.filter(is_valid), batch_id)

    return stream_config.for_each_batch(source.stream(spark), route_batch)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, _DEAD_LETTER_SCHEMA)


def deduplicate_messages(
    spark: SparkSession, source: Transport, table_path: str, stream_config: StreamConfig
) -> StreamingQuery:
    """Append each distinct event once, however late its duplicates arrive.

    Duplicates share an event time, so each batch is compared only with the hourly partitions it
    overlaps. This also makes reprocessing a replayed or partially written batch idempotent.
    """

    def append_new_events(records: DataFrame, _batch_id: int) -> None:
        hour_ms = floor_to("timestamp", HOUR_MS).alias("hour_ms")
        events = decode_valid_events(records).select(*schemas.EVENT.names, hour_ms)
        if partition_dirs := set(Location(spark, table_path).names()):
            with staged(events, "events") as batch_df:
                _append_events(
                    batch_df.subtract(
                        _read_overlapping_events(batch_df, table_path, partition_dirs)
                    ),
                    table_path,
                )
        else:
            _append_events(events.distinct(), table_path)

    return stream_config.for_each_batch(source.stream(spark), append_new_events)


def read_distinct_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, schemas.EVENT)


def _read_overlapping_events(
    batch_df: DataFrame, table_path: str, partition_dirs: set[str]
) -> DataFrame:
    """Read stored events that the batch could duplicate, listing files only in its hourly partitions."""
    time_ranges = (
        batch_df.groupBy("hour_ms")
        .agg(F.min("timestamp"), F.max("timestamp"))
        .collect()
    )
    time_ranges = [
        row for row in time_ranges if f"hour_ms={row.hour_ms}" in partition_dirs
    ]
    if not time_ranges:
        return batch_df.limit(0)
    hours, min_timestamps, max_timestamps = zip(*time_ranges)
    reader = batch_df.sparkSession.read.schema(batch_df.schema).option(
        "basePath", table_path
    )
    existing_events = reader.parquet(
        *(f"{table_path}/hour_ms={hour_ms}" for hour_ms in hours)
    )
    return existing_events.filter(
        col("timestamp").between(min(min_timestamps), max(max_timestamps))
    )


def _append_events(events: DataFrame, table_path: str) -> None:
    range_partition_and_sort(events, "hour_ms", "timestamp").write.partitionBy(
        "hour_ms"
    ).mode("append").parquet(table_path)
