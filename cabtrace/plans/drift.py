"""Feature drift between a new trip file and historical trips, as a population stability index (PSI).

Both tables are scanned once to build a histogram per feature, from which exact deciles and bins are derived.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
)

from cabtrace.functions.clock import hour_of_day
from cabtrace.functions.numbers import finite_or_null, sum_where
from cabtrace.operators.ordered import with_running_total
from cabtrace.operators.trips import with_derived_columns
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import create_df_from_columns

# Numeric features are binned by historical quantiles; categorical features get one bin per value.
NUMERIC_FEATURES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "trip_distance",
    "duration",
)
CATEGORICAL_FEATURES = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "pickup_hour",
)

# Additive smoothing for bin counts, so a bin that is empty in one table still has a nonzero share.
_SMOOTHING = 0.5


def compute_feature_drift(
    trips: DataFrame, history: DataFrame, quantiles: int = 10
) -> DataFrame:
    """Return the number of ``bins``, each table's missing value count and the ``psi`` per ``feature``.

    Null and non-finite values form a separate bin. A PSI above 0.25 usually indicates significant drift.
    """
    values = (
        _unpivot_features(trips)
        .withColumn("is_new", lit(True))
        .union(_unpivot_features(history).withColumn("is_new", lit(False)))
    )
    counts = values.groupBy("feature", "number", "label").agg(
        count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old")
    )
    counts = materialize(counts, "histogram")
    numeric_counts = counts.filter(isnotnull("number"))
    totals = numeric_counts.groupBy("feature").agg(F.sum("old").alias("total"))
    # A value is above the k-th bin edge if and only if k quantiles of the historical data lie below it.
    bin_index = expr(
        f"if(total = 0, 0, least({quantiles} * (reached - old) DIV total, {quantiles - 1}))"
    )
    binned = (
        with_running_total(numeric_counts, ["feature"], "number", col("old"), "reached")
        .join(broadcast(totals), "feature")
        .select("feature", bin_index.cast("string").alias("label"), "new", "old")
        .unionByName(counts.filter(isnull("number")).drop("number"))
    )
    bins = binned.groupBy("feature", "label").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")
    )
    smoothed = (col(side) + _SMOOTHING for side in ("new", "old"))
    actual, expected = (
        count / F.sum(count).over(Window.partitionBy("feature")) for count in smoothed
    )
    report = (
        bins.withColumn("term", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(
            F.count("*").alias("bins"),
            *(
                sum_where(isnull("label"), side).alias(f"missing_{side}")
                for side in ("new", "old")
            ),
            F.sum("term").alias("psi"),
        )
    )
    features = create_df_from_columns(
        trips.sparkSession, "feature string", NUMERIC_FEATURES + CATEGORICAL_FEATURES
    )
    return features.join(report, "feature", "left").fillna(0)


def _unpivot_features(trips: DataFrame) -> DataFrame:
    """Return one row per trip and feature, with a finite ``number``, a ``label`` or neither."""
    enriched = with_derived_columns(trips).withColumns(
        {
            "duration": col("duration_seconds").cast("double"),
            "pickup_hour": hour_of_day("pickup_second"),
        }
    )
    numeric = (
        struct(lit(name), finite_or_null(name), lit(None)) for name in NUMERIC_FEATURES
    )
    categorical = (
        struct(lit(name), lit(None), col(name)) for name in CATEGORICAL_FEATURES
    )
    schema = "struct<feature: string, number: double, label: string>"
    return enriched.select(
        inline(array(*(value.cast(schema) for value in (*numeric, *categorical))))
    )
