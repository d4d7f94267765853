"""Models that predict trip duration or fare from features available at pickup."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
)

from cabtrace.functions import clock
from cabtrace.models.features import (
    linear_pipeline,
    time_slot,
    with_route_length,
    build_zone_features,
)
from cabtrace.operators.joins import broadcast_if_small, join_null_safe
from cabtrace.operators.trips import (
    DROPOFF,
    MAX_PLAUSIBLE_SECONDS,
    PICKUP,
    ROUTE_KEYS,
    has_plausible_duration,
    with_derived_columns,
)
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite, create_df_from_columns

log = logging.getLogger(__name__)

_ROUTE_SLOT_KEYS = [*ROUTE_KEYS, "slot"]
_NUMERIC_FEATURES = ["log_km", "log_km_squared", "same_zone"]
_CATEGORICAL_FEATURES = ["slot", "hour", "pu_borough", "do_borough", *ROUTE_KEYS]

# Approximate trip counts at which regularization shrinks a coefficient or route correction by half.
_RIDGE_TRIPS, _ROUTE_TRIPS = 10.0, 5.0

# Clip log residuals to this magnitude (about a factor of two) to limit an outlier's effect on a route.
_MAX_ERROR = 0.7

# Distance bands with fewer trips than this fall back to the global prediction interval.
_MIN_BAND_TRIPS = 200


@dataclass(frozen=True)
class Target:
    """A target column and a prior estimate, weighted as one trip so training also works on empty input."""

    column: str
    guess: float


DURATION = Target("duration_seconds", 600.0)
FARE = Target("fare_amount", 15.0)


@dataclass(frozen=True)
class RouteModel:
    """Ridge regression on a log-transformed positive target, with a per-route residual correction.

    The regression uses distance, time of day and zones, so it generalizes to unseen routes.
    The correction captures route-specific effects, such as a bridge or a flat fare. Trips are
    pre-aggregated by route and time slot, which is lossless for least squares, so fitting cost
    scales with the number of routes rather than the number of trips.

    Input trips must have the columns added by `operators.trips.with_derived_columns`.
    """

    places: DataFrame
    regression: PipelineModel
    routes: DataFrame

    @classmethod
    def train(
        cls, trips: DataFrame, zones: DataFrame, target: Target, path: str
    ) -> "RouteModel":
        """Fit the model and save it to ``path``. Target values must be positive."""
        observed = trips.groupBy(*ROUTE_KEYS, time_slot().alias("slot")).agg(
            count("*").alias("trips"), avg(F.log(target.column)).alias("label")
        )
        prior = create_df_from_columns(
            trips.sparkSession,
            "trips bigint, label double",
            [1],
            [math.log(target.guess)],
        )
        route_slots = materialize(
            observed.unionByName(prior, allowMissingColumns=True), "training-cells"
        )
        total_weight = route_slots.select(F.sum("trips")).first()[0]
        log.info("Learning %s from %d trips", target.column, total_weight - 1)
        zone_features = overwrite(
            build_zone_features(zones, route_slots), f"{path}/places"
        )
        training_df = _with_features(route_slots, zone_features)
        estimator = LinearRegression(
            weightCol="trips",
            regParam=_RIDGE_TRIPS / total_weight,
            standardization=False,
        )
        regression = linear_pipeline(
            _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, estimator
        ).fit(training_df)
        regression.write().overwrite().save(f"{path}/regression")
        route_residuals = (
            regression.transform(training_df)
            .groupBy(*ROUTE_KEYS)
            .agg(
                F.sum(_clipped_error(col("label")) * col("trips")).alias("route_error"),
                F.sum("trips").alias("route_trips"),
            )
        )
        return cls(
            zone_features,
            regression,
            overwrite(route_residuals.dropna(), f"{path}/routes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RouteModel":
        regression = PipelineModel.load(f"{path}/regression")
        return cls(
            spark.read.parquet(f"{path}/places"),
            regression,
            spark.read.parquet(f"{path}/routes"),
        )

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add a finite, positive prediction, even for unknown zones and null timestamps."""
        return self.explain(trips).select(
            *trips.columns, _corrected_prediction().alias(output_col)
        )

    def explain(self, trips: DataFrame) -> DataFrame:
        """Add ``log_km``, the regression's ``prediction`` and the per-route residual totals.

        Each distinct route and time slot is scored once, then joined back to the trips.
        """
        trips_with_slot = trips.withColumn("slot", time_slot())
        route_slots = _with_features(
            trips_with_slot.select(*_ROUTE_SLOT_KEYS).distinct(), self.places
        )
        scored = self.regression.transform(route_slots).select(
            *_ROUTE_SLOT_KEYS, "log_km", "prediction"
        )
        lookup = scored.join(self.routes, list(ROUTE_KEYS), "left").fillna(
            0, ["route_error", "route_trips"]
        )
        return join_null_safe(
            trips_with_slot,
            broadcast_if_small(materialize(lookup, "cells")),
            _ROUTE_SLOT_KEYS,
            "inner",
        )


@dataclass(frozen=True)
class QuoteModel:
    """A `RouteModel` with prediction intervals at a configurable coverage level.

    Intervals come from training residuals in the same distance band. The residuals use
    leave-one-out route corrections; otherwise intervals would be too narrow on low-volume routes.
    """

    model: RouteModel
    ranges: DataFrame

    @classmethod
    def train(
        cls,
        trips: DataFrame,
        zones: DataFrame,
        target: Target,
        path: str,
        coverage: float = 0.8,
    ) -> "QuoteModel":
        model = RouteModel.train(trips, zones, target, path)
        log_actual = F.log(target.column)
        loo_correction = (col("route_error") - _clipped_error(log_actual)) / (
            col("route_trips") - 1 + _ROUTE_TRIPS
        )
        quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
        residuals = model.explain(trips).select(
            _distance_band().alias("band"),
            (log_actual - col("prediction") - loo_correction).alias("error"),
        )
        intervals = (
            residuals.rollup("band")
            .agg(
                count("*").alias("trips"),
                percentile_approx("error", quantiles, 1_000).alias("tails"),
            )
            .filter(isnull("band") | (col("trips") >= _MIN_BAND_TRIPS))
            .select(
                "band",
                least(col("tails")[0], lit(0.0)).alias("low"),
                greatest(col("tails")[1], lit(0.0)).alias("high"),
            )
        )
        return cls(model, overwrite(intervals, f"{path}/ranges"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuoteModel":
        return cls(RouteModel.load(spark, path), spark.read.parquet(f"{path}/ranges"))

    def quote(self, trips: DataFrame, suffix: str) -> DataFrame:
        """Add ``predicted_{suffix}``, ``low_{suffix}`` and ``high_{suffix}``."""
        global_interval = self.ranges.filter(isnull("band")).first() or {
            "low": -_MAX_ERROR,
            "high": _MAX_ERROR,
        }
        banded = self.model.explain(trips).withColumn("band", _distance_band())
        with_intervals = banded.join(broadcast_if_small(self.ranges), "band", "left")
        predicted = _corrected_prediction()
        bounds = (
            (predicted * exp(coalesce(bound, lit(global_interval[bound])))).alias(
                f"{bound}_{suffix}"
            )
            for bound in ("low", "high")
        )
        return with_intervals.select(
            *trips.columns, predicted.alias(f"predicted_{suffix}"), *bounds
        )


def impute_dropoff_times(trips: DataFrame, duration_model: RouteModel) -> DataFrame:
    """Impute drop-off times for trips with a missing or implausible duration.

    Without imputation, densifying these trips yields one ping, no pings, or days of pings.
    ``is_repaired`` flags the imputed records. Records with a null pickup time are left unchanged.
    """
    enriched = with_derived_columns(trips)
    needs_imputation = isnotnull(PICKUP) & ~coalesce(
        has_plausible_duration(), lit(False)
    )
    imputed_seconds = least(ceil("estimate"), lit(MAX_PLAUSIBLE_SECONDS))
    imputed = duration_model.predict(
        enriched.filter(needs_imputation), "estimate"
    ).withColumns(
        {
            DROPOFF: clock.to_timestamp_ntz(col("pickup_second") + imputed_seconds),
            "is_repaired": lit(True),
        }
    )
    unchanged = enriched.filter(~needs_imputation).withColumn("is_repaired", lit(False))
    columns = [*trips.columns, "is_repaired"]
    return unchanged.select(*columns).union(imputed.select(*columns))


def _corrected_prediction() -> Column:
    return exp(
        col("prediction") + col("route_error") / (col("route_trips") + _ROUTE_TRIPS)
    )


def _with_features(df: DataFrame, zone_features: DataFrame) -> DataFrame:
    return with_route_length(df, zone_features).withColumns(
        {
            "log_km_squared": col("log_km") ** 2,
            "same_zone": col(ROUTE_KEYS[0])
            .eqNullSafe(col(ROUTE_KEYS[1]))
            .cast("double"),
            "hour": col("slot") % 24,
        }
    )


def _clipped_error(log_actual: Column) -> Column:
    return greatest(
        lit(-_MAX_ERROR), least(lit(_MAX_ERROR), log_actual - col("prediction"))
    )


def _distance_band() -> Column:
    return floor(col("log_km") * 2)
