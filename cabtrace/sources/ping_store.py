"""The ping store: Parquet partitioned by weekday and hour, clustered to five minutes or finer.

Exporting one minute of the week prunes to one of 168 partitions and skips most of its data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabtrace import schemas
from cabtrace.operators.ordered import range_partition_and_sort
from cabtrace.operators.trips import MATCH_KEYS
from cabtrace.session import session_settings
from cabtrace.sources.tables import overwrite_table

PARTITION_COLUMNS = ("day_of_week", "hour")

# Within a ride, most columns are constant (dictionary and run-length encoded) or increasing (delta
# encoded). The remaining data is mostly coordinates, whose leading three or four bytes repeat.
# Gzip finds such short matches even at its fastest level, while Snappy and Zstandard miss most of them.
_RIDE_COLUMNS = (*MATCH_KEYS, "vendor_id", "fare_amount", "tip_amount", "total_profit")
_PARQUET_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    **{f"parquet.enable.dictionary#{name}": "true" for name in _RIDE_COLUMNS},
}
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Concurrent writers let Spark skip sorting each task's rows by partition columns before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def write_pings(pings: DataFrame, path: str) -> None:
    """Cluster unsorted pings and write them as a ping store, overwriting any data at the path."""
    clustered_df = range_partition_and_sort(
        pings.select(*schemas.PING.names), *PARTITION_COLUMNS, "minute", "second"
    )
    with session_settings(pings.sparkSession, _TIMESTAMP_MICROS_SETTINGS):
        overwrite_table(clustered_df, path, *PARTITION_COLUMNS, **_PARQUET_OPTIONS)


def write_clustered_pings(
    pings: DataFrame,
    path: str,
    partition_cols: Sequence[str] = PARTITION_COLUMNS,
    dynamic_overwrite: bool = False,
) -> None:
    """Write pings that are already clustered by the partition columns, without a shuffle or sort.

    Overwrites the whole store, or only the partitions written to if ``dynamic_overwrite`` is set.
    """
    mode = "dynamic" if dynamic_overwrite else "static"
    with session_settings(
        pings.sparkSession, _TIMESTAMP_MICROS_SETTINGS | _CONCURRENT_WRITER_SETTINGS
    ):
        overwrite_table(
            pings,
            path,
            *partition_cols,
            partitionOverwriteMode=mode,
            **_PARQUET_OPTIONS,
        )
