"""A classifier that predicts generous tips on card-paid trips. Cash tips are not recorded."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, least, lit, log1p

from cabtrace.functions import clock
from cabtrace.functions.numbers import to_cents, finite_or_null
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.trips import (
    MAX_PLAUSIBLE_AMOUNT,
    has_plausible_fare,
    has_plausible_tip,
)
from cabtrace.operators.zone_map import prefix_for_trip_end, zone_names
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite, create_df_from_columns

CARD_PAYMENT_TYPE = 1

_NUMERIC_FEATURES = ["log_fare", "capped_fare", "is_party"]
_CATEGORICAL_FEATURES = ["hour", "pu_borough", "pulocationid", "vendorid", "ratecodeid"]
_NUM_HASHED_FEATURES = 2**16

# Fare bin width on the log scale, about 20% per bin.
_FARE_STEP = 0.2

# L2 penalty. A coefficient supported by about four times this many trips is shrunk by half.
_RIDGE_PENALTY = 5.0


def has_recorded_tip() -> Column:
    return (
        (col("payment_type") == CARD_PAYMENT_TYPE)
        & has_plausible_fare()
        & has_plausible_tip()
    )


def is_generous() -> Column:
    """Return whether the tip is at least 20% of the fare, compared in integer cents."""
    return to_cents("tip_amount") * 5 >= to_cents("fare_amount")


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on fare, hour, pickup zone, vendor, party size and rate code.

    All features are discrete, so training uses count-weighted feature combinations instead of
    individual trips. Feature hashing handles unseen categories. Input trips must have the
    columns added by `operators.trips.with_derived_columns`.
    """

    boroughs: DataFrame
    classifier: PipelineModel

    @classmethod
    def train(cls, trips: DataFrame, zones: DataFrame, path: str) -> "TipModel":
        """Fit the model and save it to ``path``. Input trips must have a recorded tip."""
        boroughs = overwrite(zone_names(zones).drop("zone"), f"{path}/boroughs")
        labelled = _with_features(trips, boroughs).withColumn(
            "label", is_generous().cast("double")
        )
        observed = labelled.groupBy(
            "label", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES
        ).count()
        # Add one pseudo-observation per class so both labels are always present.
        prior = create_df_from_columns(
            trips.sparkSession, "label double, count bigint", [0.0, 1.0], [1, 1]
        )
        training_df = materialize(
            observed.unionByName(prior, allowMissingColumns=True), "tips"
        )
        total_weight = training_df.select(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            inputCols=_NUMERIC_FEATURES + _CATEGORICAL_FEATURES,
            categoricalCols=_CATEGORICAL_FEATURES,
            numFeatures=_NUM_HASHED_FEATURES,
            outputCol="features",
        )
        estimator = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=_RIDGE_PENALTY / total_weight,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        )
        classifier = Pipeline(stages=[hasher, estimator]).fit(training_df)
        classifier.write().overwrite().save(f"{path}/classifier")
        # Reload to drop the training summary, whose SparkSession reference can break task serialization.
        return cls.load(trips.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TipModel":
        return cls(
            spark.read.parquet(f"{path}/boroughs"),
            PipelineModel.load(f"{path}/classifier"),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``probability`` of a generous tip. The tip and total amounts are not used as features."""
        scored = self.classifier.transform(_with_features(trips, self.boroughs))
        return scored.select(
            *trips.columns, vector_to_array("probability")[1].alias("probability")
        )


def _with_features(trips: DataFrame, boroughs: DataFrame) -> DataFrame:
    fare = least(F.abs(finite_or_null("fare_amount")), lit(MAX_PLAUSIBLE_AMOUNT))
    log_fare = floor(log1p(fare) / _FARE_STEP) * _FARE_STEP
    trips_with_borough = trips.join(
        prefix_for_trip_end(broadcast_if_small(boroughs), "pu"), "pulocationid", "left"
    )
    return trips_with_borough.withColumns(
        {
            "hour": clock.hour_of_day("pickup_second"),
            "log_fare": log_fare,
            "capped_fare": least(exp(log_fare) / 20, lit(4.0)),
            "is_party": (col("passenger_count") > 1).cast("double"),
        }
    )
