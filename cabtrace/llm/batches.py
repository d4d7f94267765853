"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cabtrace.llm.arrays import run_offsets, split_points
from cabtrace.workers import distribute_package

Columns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays for this much text fit in a CPU core's cache.
SLICE_BYTES = 2**20

# Parquet options for megabyte-sized rows. Spark reads a whole row group at once, so keep row groups small.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(2**22),
    "parquet.enable.dictionary": "false",
}

# Whether Python workers reuse freed memory within a task. This permanently reconfigures their allocator,
# so consider setting it to false if the session's workers also run other code.
REUSE_MEMORY_SETTING = "spark.cabtrace.reuseWorkerMemory"

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FIXED_ROW_BYTES = 32

# glibc's M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, mapped to the byte limits for retaining freed memory.
_MALLOC_OPTIONS = {-1: 2**28, -3: 2**25}


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``, unless a limit is already set.

    An executor holds several off-heap copies of each in-flight batch.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_SETTING,
        spark.conf.get(_ARROW_BATCH_BYTES_SETTING, str(SLICE_BYTES)),
    )


def quoted(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compute`` to each partition's batches. It may yield any number of output column sets."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    reuse_memory = (
        df.sparkSession.conf.get(REUSE_MEMORY_SETTING, "true").lower() == "true"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _reuse_worker_memory() if reuse_memory else nullcontext():
            for columns in compute(batch for batch in batches if batch.num_rows):
                arrays = [
                    _to_arrow(values, field.type)
                    for values, field in zip(columns, arrow_schema, strict=True)
                ]
                if len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: StructType | str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to the columns in batches of about ``target_bytes``. Rows are never split."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute(*batch.columns) for batch in resize_batches(batches, target_bytes)
        )

    return map_partitions(df, process_partition, schema)


def map_cells(
    cells: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to batches of complete cells, each sorted by ``side`` and ``node``.

    A cell is a group of rows with the same ``cell`` key, and the caller must keep each one small.
    Batching many cells into one call is much cheaper than one call per cell.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            merged = pa.concat_batches([*pending, batch])
            cell_offsets = run_offsets(merged["cell"].to_numpy())
            cell_bytes = np.add.reduceat(_estimate_row_bytes(merged), cell_offsets[:-1])
            for start, end in pairwise(
                cell_offsets[split_points(cell_bytes[:-1], SLICE_BYTES)]
            ):
                yield compute(merged[start:end])
            pending = [merged[cell_offsets[-2] :]]
        yield from map(compute, pending)

    return map_partitions(
        cells.repartition("cell").sortWithinPartitions("cell", "side", "node"),
        process_partition,
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
    passthrough_cols: Sequence[str],
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the columns that ``compute`` derives from ``input_cols``.

    A computed column replaces any passthrough column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    retained_cols = [
        name
        for name in passthrough_cols
        if name.lower() not in map(str.lower, computed_schema.names)
    ]
    input_df = df.select(*input_cols, *map(quoted, retained_cols))
    num_inputs = len(input_cols)
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(retained_cols, input_df.schema[num_inputs:])
    ]
    return map_slices(
        input_df.toDF(*(f"c{index}" for index in range(len(input_df.columns)))),
        lambda *columns: [*columns[num_inputs:], *compute(*columns[:num_inputs])],
        StructType(fields + computed_schema.fields),
        target_bytes,
    )


def resize_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``target_bytes``, merging small ones and splitting large ones evenly."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += _estimate_row_bytes(batch).sum()
        if 16 * pending_bytes >= 15 * target_bytes:
            merged = pa.concat_batches(pending) if len(pending) > 1 else batch
            chunk_bytes = pending_bytes // round(pending_bytes / target_bytes) + 1
            pending, pending_bytes = [], 0
            yield from (
                merged[start:end]
                for start, end in pairwise(
                    split_points(_estimate_row_bytes(merged), chunk_bytes)
                )
            )
    if pending:
        yield pa.concat_batches(pending)


@contextmanager
def _reuse_worker_memory() -> Iterator[None]:
    """Retain freed memory between batches and release it to the OS when the task ends.

    Every batch allocates the same large arrays. Releasing that memory and page-faulting it back in
    can cost more than the computation itself, especially in a virtual machine.
    """
    if platform.libc_ver()[0] != "glibc":
        yield
        return
    libc = ctypes.CDLL(None)
    for option, threshold in _MALLOC_OPTIONS.items():
        libc.mallopt(option, threshold)
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        libc.malloc_trim(0)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    row_bytes = np.full(batch.num_rows, _FIXED_ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    return row_bytes


def _to_arrow(values: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, list):
        return pa.array(values, data_type)
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array if array.type == data_type else array.cast(data_type, safe=False)
