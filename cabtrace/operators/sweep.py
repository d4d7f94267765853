"""Sweep-line aggregation of overlapping intervals, without exploding to one row per second."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lead, lit, struct


def levels(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    stop_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Return the segments ``[since, until)`` between consecutive interval endpoints for each key.

    Each weight becomes a column holding its sum over the intervals active in that segment. Deltas
    are aggregated per second before sorting, so a key whose intervals all lie within one day has
    at most 86,400 rows.
    """
    events = array(
        struct(col(start_col).alias("since"), lit(1).alias("sign")),
        struct(col(stop_col).alias("since"), lit(-1).alias("sign")),
    )
    deltas = (
        intervals.select("*", inline(events))
        .groupBy(*keys, "since")
        .agg(
            *(
                F.sum(col("sign") * weight).alias(name)
                for name, weight in weights.items()
            )
        )
    )
    time_window = Window.partitionBy(*keys).orderBy("since")
    cumulative_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(
        *keys,
        "since",
        lead("since").over(time_window).alias("until"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
    ).filter(isnotnull("until"))
