"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

They cut lineage and let several consumers share one computation. Being files that every
executor can reach, they survive the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cabtrace.session import session_settings
from cabtrace.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabtrace-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark))
        / f"cabtrace-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.path


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write rows to a scratch table and read it back, giving the optimizer accurate size statistics.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    # This write's shuffle files are never reused, so clean them up without waiting for garbage collection.
    with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.options(**(options or {})).parquet(f"{scratch_dir}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[table] = scratch_dir
    return table


def materialize_keys(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce and `materialize` a narrow table of IDs, hashes and counts.

    Shuffle partitions are sized for wide rows and would otherwise produce many small files.
    """
    return materialize(coalesce_partitions(rows), label)


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce so the final stage runs in at most two waves of tasks, without an extra shuffle."""
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        Location(table.sparkSession, _materialized_paths.pop(table)).discard()


def materialize_iteration(
    previous_table: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize one iteration's rows with `materialize_keys`, then release ``previous_table``."""
    next_table = materialize_keys(rows, label)
    release(previous_table)
    return next_table


@contextmanager
def staged(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize rows as a scratch table that is deleted when the context exits."""
    table = materialize(rows, label, options)
    try:
        yield table
    finally:
        release(table)
