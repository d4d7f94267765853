"""Parquet table I/O. Reads always use an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabtrace import schemas
from cabtrace.sources.files import Location

# Low bits of a generated trip id reserved for the row index; the rest hold the file path hash.
_ROW_NUMBER_BITS = 26


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the schema's columns in schema order, including any partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the path does not exist yet."""
    if Location(spark, path).exists():
        return read_table(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_df_from_columns(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a DataFrame from in-memory columns, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    if not len(columns[0]):
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.table(list(columns), names=struct_type.names), struct_type
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    # By default, a file stream ignores files more than a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trip records, generating any missing ``trip_id`` from the file path and row index.

    The file path is relative to the table root, so ids stay stable if the table is moved.
    """
    return _with_trip_id(
        spark.read.schema(schemas.TRIP).parquet(path), Location(spark, path)
    )


def stream_trips(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream trip records from existing and new files in a directory, oldest file first."""
    reader = spark.readStream.schema(schemas.TRIP).options(
        **file_stream_options(files_per_batch)
    )
    table_root = Location(spark, path)
    return _with_trip_id(reader.parquet(table_root.stream_path()), table_root)


def _with_trip_id(trips: DataFrame, table_root: Location) -> DataFrame:
    relative_path = f"regexp_replace(_metadata.file_path, '^[^/]*/+([^/]+/){{{table_root.folder_depth()}}}', '')"
    generated_id = f"shiftleft(xxhash64({relative_path}), {_ROW_NUMBER_BITS}) + _metadata.row_index"
    return trips.selectExpr(
        f"coalesce(trip_id, {generated_id}) AS trip_id", *schemas.METER_RECORD.names
    )


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PING)


def overwrite_table(
    df: DataFrame, path: str, *partition_columns: str, **options: str
) -> None:
    """Overwrite an entire Parquet table, regardless of the session's partition overwrite mode.

    Spark clears the target path before reading any input, so a DataFrame that reads from it is rejected.
    """
    if Location(df.sparkSession, path).holds_input_of(df):
        raise ValueError(f"{path} cannot be replaced by rows that are read from it")
    options = {"format": "parquet", "partitionOverwriteMode": "static", **options}
    df.write.save(
        path, mode="overwrite", partitionBy=list(partition_columns) or None, **options
    )


def overwrite(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite a table and read it back."""
    overwrite_table(df, path, *partition_columns)
    return read_table(df.sparkSession, path, df.schema)


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows so that a write partitioned by ``partition_columns`` produces few, well-sized files.

    Rebalancing sends each output partition to one task but splits large partitions across several.
    """
    return df.hint("rebalance", *partition_columns)
