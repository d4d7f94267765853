"""Window operations that stay parallel under key skew.

A window partitioned only by key sorts each key in a single task. These operators also partition
by blocks of the ordering column, then reconcile the results across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from cabtrace.functions.numbers import floor_div
from cabtrace.operators.joins import broadcast_if_small, join_null_safe
from cabtrace.sources.scratch import materialize

_AGG_FUNCTIONS = {"sum": F.sum, "max": F.max}


def range_partition_and_sort(df: DataFrame, *order_cols: str) -> DataFrame:
    """Sort rows within and across partitions.

    Unlike ``orderBy``, this lets rows with equal sort keys span partitions, because the input
    partition ID is used as a tiebreaker in range partitioning.
    """
    return df.repartitionByRange(
        *order_cols, spark_partition_id()
    ).sortWithinPartitions(*order_cols)


def with_halo(
    df: DataFrame, position_col: str, block_size: int, back: int, ahead: int
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` positions, replicating boundary rows to nearby blocks.

    In a window partitioned by ``block``, each ``is_own`` row can access all rows from ``back``
    positions before it to ``ahead`` positions after it. Filter on ``is_own`` afterwards.
    """
    first = floor_div(col(position_col) - ahead, block_size)
    last = floor_div(col(position_col) + back, block_size)
    return df.withColumn("block", explode(sequence(first, last))).withColumn(
        "is_own", col("block") == floor_div(position_col, block_size)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by a unique ``order_col``. Null keys compare equal."""
    return with_running_total(df, keys, order_col, lit(1), output_col)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of ``value`` per group, ordered by a unique ``order_col``.

    Block boundaries are sampled from the data, so no particular value distribution is assumed.
    """
    partitioned = df.repartitionByRange(*keys, order_col).withColumn(
        "_block", spark_partition_id()
    )
    # Materialize, because recomputation would sample different range boundaries.
    blocks = materialize(partitioned, "sorted-blocks")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that cross a block boundary have an offset, so there is at most one per block.
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(*keys, "_block", F.sum("_total").over(offset_window).alias("_offset"))
        .filter(isnotnull("_offset"))
    )
    offsets = broadcast_if_small(materialize(offsets, "block-offsets"))
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_running_total = F.sum(value).over(running_window)
    return (
        join_null_safe(blocks, offsets, [*keys, "_block"], "left")
        .withColumn(output_col, block_running_total + coalesce("_offset", lit(0)))
        .drop("_block", "_offset")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    block_size: int,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Merge each key's ``[first, last]`` intervals that are at most ``max_gap`` apart (gaps and islands).

    Input intervals must not span a multiple of ``block_size``. ``aggregations`` maps other columns
    to ``sum`` or ``max``. Intervals are merged within each block first. Only runs near a block
    boundary are then merged across blocks by key: a few per block, regardless of its row count.
    """
    block_runs = _merge_within_scope(
        intervals, keys, floor_div("first", block_size), max_gap, aggregations
    )
    block = floor_div("first", block_size)
    is_interior = (floor_div(col("first") - max_gap, block_size) == block) & (
        floor_div(col("last") + max_gap, block_size) == block
    )
    return _merge_within_scope(
        block_runs, keys, when(is_interior, block), max_gap, aggregations
    )


def _merge_within_scope(
    intervals: DataFrame,
    keys: Sequence[str],
    scope: Column,
    max_gap: int,
    aggregations: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy("_scope", *keys).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = when(col("first") - previous_max_end <= max_gap, 0).otherwise(1)
    return (
        intervals.withColumn("_scope", scope)
        .withColumn("_opens", new_run_flag)
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy("_scope", *keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(
                _AGG_FUNCTIONS[agg_name](name).alias(name)
                for name, agg_name in aggregations.items()
            ),
        )
        .drop("_scope", "_run")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark applies a partial limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
