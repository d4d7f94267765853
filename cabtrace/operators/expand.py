"""Operators that explode one row into multiple rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cabtrace.functions.numbers import ColumnOrName, as_column, floor_div

_BLOCK_SIZE = 4_096
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 5_000_000

# Cap the task count: beyond this, shuffle overhead outweighs the cost of larger tasks.
_MAX_TASKS = 100_000


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into each filter that references it.
    Wrapping the expressions in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def estimate_task_count(df: DataFrame, fanout: Column) -> int:
    """Estimate the task count for an explode from ``fanout``, the output rows per input row.

    Spark sizes tasks by their input, which underestimates the work when a row expands 600-fold.
    """
    total_rows = df.select(F.sum(fanout)).first()[0] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Round up to full task waves so no cores sit idle during the last wave.
    waves = math.ceil(total_rows / (cores * _MAX_ROWS_PER_TASK))
    return max(
        1, min(waves * cores, math.ceil(total_rows / _MIN_ROWS_PER_TASK), _MAX_TASKS)
    )


def explode_range(
    df: DataFrame,
    start: ColumnOrName,
    stop: ColumnOrName,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per integer in ``[start, stop)``. Empty or null ranges produce no rows.

    Ranges are split into blocks first, so a timestamp that is off by years cannot create a huge
    array. If ``num_partitions`` is set, the blocks are repartitioned before they are exploded.
    """
    bounded = df.withColumns({"_start": as_column(start), "_last": as_column(stop) - 1})
    # Let explode drop empty ranges. A filter would be pushed down and re-evaluate both bounds.
    block_starts = when(
        col("_start") <= col("_last"), sequence("_start", "_last", lit(_BLOCK_SIZE))
    )
    blocks = bounded.withColumn("_block", explode(block_starts))
    if num_partitions:
        blocks = blocks.repartition(num_partitions)
    values = sequence("_block", least(col("_block") + (_BLOCK_SIZE - 1), "_last"))
    return blocks.withColumn(output_col, explode(values)).drop(
        "_start", "_last", "_block"
    )


def split_intervals(
    df: DataFrame, start: ColumnOrName, stop: ColumnOrName, period: int
) -> DataFrame:
    """Split each half-open interval at multiples of ``period``.

    Adds ``period_start``, plus ``part_start`` and ``part_stop`` for the interval's overlap with
    that period. Empty intervals produce no rows.
    """
    bounded = df.withColumns({"_from": as_column(start), "_to": as_column(stop)})
    start, stop = col("_from"), col("_to")
    first_period = when(start < stop, floor_div(start, period))
    periods = explode_range(
        bounded, first_period, floor_div(stop - 1, period) + 1, "_nth"
    )
    period_start = col("_nth") * period
    return periods.withColumns(
        {
            "period_start": period_start,
            "part_start": greatest(start, period_start),
            "part_stop": least(stop, period_start + period),
        }
    ).drop("_from", "_to", "_nth")
