"""Message transports: a directory of files or a Kafka topic.

Both publish a DataFrame's ``value`` column from the executors, without keys, and both stream
`schemas.TOPIC_RECORD` records starting from the earliest one.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from cabtrace import schemas
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.sources.files import Location
from cabtrace.sources.tables import create_empty_df, file_stream_options

# Gzip is not splittable, so cap each file at roughly the message count of a plain-text input split.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}


@dataclass(frozen=True)
class MessageFolder:
    """A file-based message transport that reads its directory recursively.

    The ``text`` format holds one UTF-8 message per line. The ``parquet`` format holds a ``value``
    column and, for a topic dump, each record's partition, offset and send time.

    ``compressed`` enables gzip on write. Reads detect compression, so a directory may mix both kinds.
    """

    path: str
    format: str = "text"
    files_per_batch: int | None = None
    compressed: bool = False

    def publish(self, messages: DataFrame) -> None:
        """Append the messages. Files are committed only if every task succeeds.

        Each call writes to its own subdirectory, so concurrent exports cannot conflict.
        """
        writer = messages.select("value").write.options(
            **(_GZIP_OPTIONS if self.compressed else {})
        )
        writer.format(self.format).save(f"{self.path}/{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        return _files_to_topic_records(self._configure(spark.read).load(self.path))

    def read_through(
        self, spark: SparkSession, checkpoint_dir: str, batch_id: int
    ) -> DataFrame:
        """Read the records that the checkpointed stream consumed up to and including ``batch_id``."""
        if batch_id < 0:
            return create_empty_df(spark, schemas.TOPIC_RECORD)
        end_offset = json.loads(_read_end_offset(spark, checkpoint_dir, batch_id))[
            "logOffset"
        ]
        source_log_df = spark.read.schema("path string, batchId bigint").json(
            f"{checkpoint_dir}/sources/0"
        )
        consumed_df = (
            source_log_df.filter(col("batchId") <= end_offset)
            .select(_normalize_file_uri("path"))
            .distinct()
        )
        raw_df = self._configure(spark.read).load(self.path)
        records_df = _files_to_topic_records(
            raw_df, _normalize_file_uri("_metadata.file_path")
        )
        return records_df.join(broadcast_if_small(consumed_df), "file", "semi").drop(
            "file"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = self._configure(spark.readStream)
        reader = reader.options(**file_stream_options(self.files_per_batch))
        return _files_to_topic_records(
            reader.load(Location(spark, self.path).stream_path())
        )

    def _configure(self, reader):
        schema = "value string" if self.format == "text" else schemas.TOPIC_RECORD
        return (
            reader.format(self.format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka transport. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    servers: str
    topic: str
    records_per_batch: int | None = None

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        }

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }

    def publish(self, messages: DataFrame) -> None:
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_to_topic_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_through(
        self, spark: SparkSession, checkpoint_dir: str, batch_id: int
    ) -> DataFrame:
        """Read the records that the checkpointed stream consumed up to and including ``batch_id``."""
        if batch_id < 0:
            return create_empty_df(spark, schemas.TOPIC_RECORD)
        options = self.read_options() | {
            "endingOffsets": _read_end_offset(spark, checkpoint_dir, batch_id)
        }
        return kafka_to_topic_records(
            spark.read.format("kafka").options(**options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options())
        if self.records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_batch)
        return kafka_to_topic_records(reader.load())


Transport = MessageFolder | KafkaTopic


def kafka_to_topic_records(df: DataFrame) -> DataFrame:
    """Map the Kafka source's columns to the topic record schema."""
    return df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("message_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string"),
    )


def _files_to_topic_records(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map file rows to topic records. Text rows get a null partition and offset, and file mtime as ``sent_at``."""
    if "sent_at" in df.columns:
        return df.select("*", *extra_cols)
    return df.select(
        lit(None).cast("long").alias("partition_id"),
        lit(None).cast("long").alias("message_offset"),
        col("_metadata.file_modification_time").alias("sent_at"),
        "value",
        *extra_cols,
    )


def _read_end_offset(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Read a batch's end offset as JSON from the checkpoint of a single-source stream."""
    return (
        Location(spark, f"{checkpoint_dir}/offsets/{batch_id}")
        .read_text()
        .splitlines()[-1]
    )


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize a URI to one slash after the scheme, since Spark writes either one or three."""
    return regexp_replace(uri_col, "^([^/]*)/+", "$1/").alias("file")
