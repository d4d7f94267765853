"""Exact quantiles from a histogram.

Pre-aggregating by value bounds each group's size by its number of distinct values. For durations
in whole seconds, that cardinality levels off long before the trip count does.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabtrace.functions.numbers import ColumnOrName, as_column


def with_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Add a per-group quantile column for each entry in ``probabilities``.

    The histogram must have a ``count`` for each value. A quantile is the lowest value whose
    cumulative relative frequency is at least the given probability. A probability of 0.5 gives
    the median, which is the lower middle value for an even count.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumn("_value", as_column(value)).withColumns(
        {
            "_reached": F.sum("count").over(group_window.orderBy("_value")),
            "_total": F.sum("count").over(group_window),
        }
    )
    quantiles = {
        name: F.min(
            when(col("_reached") >= col("_total") * probability, col("_value"))
        ).over(group_window)
        for name, probability in probabilities.items()
    }
    return cumulative_counts.withColumns(quantiles).drop("_value", "_reached", "_total")


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    return with_quantiles(histogram, keys, value, {output_col: 0.5})
