"""Run micro-batches and merge them incrementally into a persistent table.

These jobs accept arbitrarily late events, so a watermark could never evict rows from Spark's state
store. They keep their state in the result table instead: each batch is aggregated, merged with only
the affected partitions, and committed under its batch id. Old partitions add no processing cost
until a late event arrives for them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabtrace import schemas
from cabtrace.operators.events import decode_valid_events
from cabtrace.sources.files import Location
from cabtrace.sources.messages import Transport
from cabtrace.sources.scratch import staged
from cabtrace.sources.tables import create_empty_df
from cabtrace.sources.versioned import DEFAULT_RETENTION_SECONDS, VersionedTable

_CHECKPOINT_MISMATCH_MESSAGE = (
    "the table and the progress folder must come from the same job"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without ``every_seconds``, the job processes the data available at startup and then stops.
    """

    path: str
    every_seconds: int | None = None

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.option("checkpointLocation", self.path)
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")

    def for_each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. After a restart, ``batch_handler`` may receive the last batch again."""
        return self.configure(stream.writeStream.foreachBatch(batch_handler)).start()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is a replay of the table's last committed batch."""
    last_batch_id = table.batch
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"batch {batch_id} does not follow batch {last_batch_id} of the table; {_CHECKPOINT_MISMATCH_MESSAGE}"
        )
    return batch_id == last_batch_id


def get_batch_dir(spark: SparkSession, table_path: str, batch_id: int) -> str:
    """Return a batch's output directory in an append-only table. A replay of the batch may overwrite it."""
    if Location(spark, f"{table_path}/batch={batch_id + 1}").exists():
        raise RuntimeError(
            f"{table_path} already holds batches after {batch_id}; {_CHECKPOINT_MISMATCH_MESSAGE}"
        )
    return f"{table_path}/batch={batch_id}"


class IncrementalTable(ABC):
    """A persistent table that is updated incrementally from a message stream.

    Subclasses define how to aggregate events and how to merge aggregates with the same key. They can
    override `report` when the stored granularity is finer than readers need.
    """

    partition = "hour_ms"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = DEFAULT_RETENTION_SECONDS,
    ) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, path, self.partition, retention_seconds)

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Aggregate decoded events to one row per key, including the ``partition`` column."""

    @abstractmethod
    def merge(self, aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def report(self, state: DataFrame) -> DataFrame:
        return state.drop(self.partition)

    def start(self, source: Transport, stream_config: StreamConfig) -> StreamingQuery:
        return stream_config.for_each_batch(
            source.stream(self._spark), self.apply_batch
        )

    def apply_batch(self, records: DataFrame, batch_id: int) -> None:
        """Merge a batch of topic records into the table, unless it has already been applied."""
        if is_batch_applied(self._table, batch_id):
            return
        aggregates = self.summarise(decode_valid_events(records))
        if not self._table.partitions():
            self._table.replace(aggregates, batch=batch_id)
            return
        with staged(aggregates, "batch") as updates:
            affected_partitions = self.touched_by(updates)
            merged = self.merge(
                updates.unionByName(self._table.read(affected_partitions))
            )
            self._table.replace(merged, affected_partitions, batch_id)

    def touched_by(self, aggregates: DataFrame) -> list:
        """Return the partitions that the aggregates can affect. Only one value per partition is collected."""
        return [
            row[0] for row in aggregates.select(self.partition).distinct().collect()
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of all batches applied so far. It stays readable for the retention period."""
        return self.report(
            self._table.read() if self._table.batch >= 0 else self._nothing()
        )

    def _nothing(self) -> DataFrame:
        """Return the empty state of the table before its first batch."""
        return self.summarise(
            decode_valid_events(create_empty_df(self._spark, schemas.TOPIC_RECORD))
        )
