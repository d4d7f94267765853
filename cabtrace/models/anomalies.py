"""Anomaly scoring of trip records to detect meter faults and overcharging.

Each record is compared with a baseline of similar trips on three measures:

- detour: is the distance typical for this route?
- pace: is the duration typical for that distance and time of day?
- price: is the fare consistent with distance and duration, or with a known flat rate?

Each baseline is a median and an IQR-based spread, both robust to outliers in the training data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
    xxhash64,
)

from cabtrace.functions.clock import MINUTE
from cabtrace.functions.numbers import finite_or_null
from cabtrace.models.features import time_slot, with_route_length, build_zone_features
from cabtrace.operators.expand import evaluate_once
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.quantiles import with_quantiles
from cabtrace.operators.trips import (
    ROUTE_KEYS,
    has_plausible_duration,
    has_plausible_fare,
)
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite, create_df_from_columns

log = logging.getLogger(__name__)

# Scores above this threshold are far outside the range of normal trips.
ALERT_THRESHOLD = 6.0

# Peer group columns for each measure, ordered from most to least specific. An empty tuple means all trips.
_PEER_GROUPS_BY_MEASURE = {
    "detour": [ROUTE_KEYS, ("length_band",), ()],
    "pace": [("miles_band", "slot"), ("miles_band",), ()],
    "price": [()],
    "fare": [ROUTE_KEYS, ("ratecodeid",)],
}
_PEER_GROUPINGS = {
    f"{measure}_{level}": (measure, columns)
    for measure, groups in _PEER_GROUPS_BY_MEASURE.items()
    for level, columns in enumerate(groups)
}
_MIN_PEERS = 30

# The (too low, too high) anomaly labels for each measure.
_ANOMALY_LABELS = {
    "detour": ("too_short", "detour"),
    "pace": ("too_fast", "too_slow"),
    "price": ("undercharged", "overcharged"),
}

# Measures are on a log scale, binned in steps of 0.5%. Spreads have a floor of 5%,
# so that a fare a few cents off a flat rate does not trigger an alert.
_STEP, _MIN_SPREAD = 0.005, 0.05
_NORMAL_IQR = 1.349

# Offsets added before taking logarithms, so that zero gives a large deviation rather than an undefined one.
_FLOOR_MILES = 0.1
_FLOOR_SECONDS = 30
_FLOOR_FARE = 0.5

# No meter reads higher than this, so longer distances are clipped to it for scoring.
_MAX_MILES = 1_000.0

# Each tariff refit keeps the trips whose relative error under the previous fit is within this tolerance.
_TARIFF_TOLERANCES = (0.3, 0.15)


@dataclass(frozen=True)
class AnomalyModel:
    """A trip anomaly model made up of zone features, a fitted tariff and peer group baselines.

    Input trips must have the columns added by `operators.trips.with_derived_columns`.
    """

    places: DataFrame
    tariff: DataFrame
    norms: DataFrame

    @classmethod
    def train(cls, trips: DataFrame, zones: DataFrame, path: str) -> "AnomalyModel":
        """Train on trips with a plausible duration, distance and fare, and save the model."""
        miles = col("trip_distance")
        fare = col("fare_amount")
        has_valid_distance = (miles > 0) & (miles < _MAX_MILES)
        has_valid_fare = has_plausible_fare() & (fare >= _FLOOR_FARE)
        valid_trips = trips.filter(
            has_plausible_duration() & has_valid_distance & has_valid_fare
        )
        routes = valid_trips.groupBy(*ROUTE_KEYS).agg(count("*").alias("trips"))
        zone_features = overwrite(build_zone_features(zones, routes), f"{path}/places")
        tariff = overwrite(_fit_tariff(valid_trips), f"{path}/tariff")
        return cls(
            zone_features,
            tariff,
            overwrite(
                _compute_peer_baselines(
                    _with_trip_measures(valid_trips, zone_features, tariff)
                ),
                f"{path}/norms",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("places", "tariff", "norms")
            )
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Return each record's robust z-scores, their combined ``score`` and the primary ``reason``.

        Refunds are scored on the absolute fare. A z-score is null if its inputs are missing,
        in which case the record is scored on the remaining measures.
        """
        scored = _with_deviations(
            _with_trip_measures(trips, self.places, self.tariff), self.norms
        )
        z_scores = [coalesce(f"{measure}_z", lit(0.0)) for measure in _ANOMALY_LABELS]
        # A bad distance also distorts pace and price, and a bad duration distorts price, so the reason is
        # the first measure to reach the alert threshold on its own, falling back to the largest deviation.
        cutoff = least(greatest(*map(F.abs, z_scores)), lit(ALERT_THRESHOLD))
        reasons = (
            when(z <= -cutoff, low_label).when(z >= cutoff, high_label)
            for z, (low_label, high_label) in zip(z_scores, _ANOMALY_LABELS.values())
        )
        score = sqrt(sum(z * z for z in z_scores))
        return scored.select(
            "trip_id",
            score.alias("score"),
            (score > ALERT_THRESHOLD).alias("is_anomaly"),
            when(score > ALERT_THRESHOLD, coalesce(*reasons)).alias("reason"),
            *(f"{measure}_z" for measure in _ANOMALY_LABELS),
            "metered_fare",
        )


def _with_deviations(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each measure's robust z-score against the most specific peer group that has a baseline."""
    lookup = broadcast_if_small(baselines)
    for grouping, (_, columns) in _PEER_GROUPINGS.items():
        aliases = {field: f"{grouping}_{field}" for field in baselines.columns}
        if columns:
            join_condition = _peer_group_key(grouping) == col(f"{grouping}_peers")
            trips = trips.join(
                lookup.withColumnsRenamed(aliases), join_condition, "left"
            )
        else:
            # The global baseline is the same for all trips, so use literals instead of a join.
            baseline = baselines.filter(
                col("peers") == _peer_group_key(grouping)
            ).first()
            for field in ("centre", "spread"):
                trips = trips.withColumn(
                    aliases[field], lit(baseline and baseline[field]).cast("double")
                )

    def compute_z_scores(measure: str) -> list[Column]:
        groupings = (
            name
            for name, (group_measure, _) in _PEER_GROUPINGS.items()
            if group_measure == measure
        )
        return [
            (col(measure) - col(f"{name}_centre")) / col(f"{name}_spread")
            for name in groupings
        ]

    z_scores = {
        f"{measure}_z": coalesce(*compute_z_scores(measure))
        for measure in _ANOMALY_LABELS
    }
    flat_rate_matches = (
        col(f"fare_{level}_is_fixed") & (F.abs(z) < 0.5)
        for level, z in enumerate(compute_z_scores("fare"))
    )
    z_scores["price_z"] = when(greatest(*flat_rate_matches), 0.0).otherwise(
        z_scores["price_z"]
    )
    return evaluate_once(trips, **z_scores)


def _with_trip_measures(
    trips: DataFrame, zone_features: DataFrame, tariff: DataFrame
) -> DataFrame:
    _, miles, minutes = _fare_features()
    log_miles = F.log(miles + _FLOOR_MILES)
    log_fare = F.log(F.abs(finite_or_null("fare_amount")) + _FLOOR_FARE)
    metered_fare = _metered_fare(tariff.first())
    has_route = isnotnull(ROUTE_KEYS[0]) & isnotnull(ROUTE_KEYS[1])
    return with_route_length(trips, zone_features).withColumns(
        {
            "slot": time_slot(),
            "length_band": floor(col("log_km") * 3),
            "miles_band": floor(log_miles * 2),
            "metered_fare": metered_fare,
            "detour": when(has_route, log_miles - col("log_km")),
            "pace": F.log(minutes * MINUTE + _FLOOR_SECONDS) - log_miles,
            "price": log_fare - F.log(F.abs(metered_fare) + _FLOOR_FARE),
            "fare": log_fare,
        }
    )


def _compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Return each peer group's ``centre``, ``spread`` and ``is_fixed`` flag (true if its IQR is zero)."""
    keys = {name: _peer_group_key(name) for name in _PEER_GROUPINGS}
    stack_args = ", ".join(
        f"{name}, floor({measure} / {_STEP}D + 0.5D)"
        for name, (measure, _) in _PEER_GROUPINGS.items()
    )
    histogram = (
        trips.withColumns(keys)
        .selectExpr(f"stack({len(keys)}, {stack_args}) AS (peers, step)")
        .dropna()
        .groupBy("peers", "step")
        .count()
    )
    quartiles = {"low": 0.25, "middle": 0.5, "high": 0.75}
    groups = with_quantiles(histogram, ["peers"], "step", quartiles).groupBy(
        "peers", *quartiles
    )
    spread = (col("high") - col("low")) * (_STEP / _NORMAL_IQR)
    return (
        groups.agg(F.sum("count").alias("trips"))
        .filter(col("trips") >= _MIN_PEERS)
        .select(
            "peers",
            (col("middle") * _STEP).alias("centre"),
            greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
            (spread == 0).alias("is_fixed"),
        )
    )


def _peer_group_key(grouping: str) -> Column:
    """Return a trip's hashed peer group key for one of the `_PEER_GROUPINGS`."""
    measure, columns = _PEER_GROUPINGS[grouping]
    return xxhash64(lit(f"{measure} by {', '.join(columns)}"), *columns)


def _fare_features() -> list[Column]:
    """Return the fare regression features: an intercept for the base fare, miles and minutes."""
    duration = col("duration_seconds")
    minutes = when(duration < 0, 0).otherwise(duration) / MINUTE
    miles = F.abs(finite_or_null("trip_distance"))
    return [lit(1.0), when(miles > _MAX_MILES, _MAX_MILES).otherwise(miles), minutes]


def _metered_fare(rates: Sequence[float]) -> Column:
    return sum(feature * rate for feature, rate in zip(_fare_features(), rates))


def _fit_tariff(trips: DataFrame) -> DataFrame:
    """Fit a base fare plus per-mile and per-minute rates by least squares on relative errors.

    The initial fit uses trips with a typical fare per mile and per minute. Each refit uses the
    inliers of the previous fit, which excludes flat rates and overcharges.
    """
    fare = col("fare_amount")
    names = ["start", "per_mile", "per_minute"]
    # Divide each feature by the fare, so that their weighted sum is 1 under a perfect tariff.
    scaled_features = materialize(
        trips.select(
            *(
                (feature / fare).alias(name)
                for feature, name in zip(_fare_features(), names)
            )
        ),
        "tariff",
    )
    bounds = scaled_features.select(
        *(percentile_approx(name, [0.1, 0.9], 100) for name in names[1:])
    ).first()
    schema = ", ".join(f"{name} double" for name in names)
    if bounds[0] is None:
        log.warning(
            "There are no sound trips to learn from, so every record will score zero"
        )
        return create_df_from_columns(trips.sparkSession, schema, [0.0], [0.0], [0.0])
    terms = [*map(col, names), lit(1.0)]

    def fit_rates(is_inlier: Column, fallback: list[float]) -> list[float]:
        sums = (array(*(F.sum(a * b) for b in terms)) for a in terms[:-1])
        moments = np.array(
            scaled_features.filter(is_inlier).select(*sums).first(), dtype=float
        )
        if np.isnan(moments).any():
            return fallback
        return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=None)[0].tolist()

    in_bounds = terms[1].between(*bounds[0]) & terms[2].between(*bounds[1])
    rates = fit_rates(in_bounds, [0.0, 2 / sum(bounds[0]), 0.0])
    for tolerance in _TARIFF_TOLERANCES:
        fare_ratio = sum(term * rate for term, rate in zip(terms, rates))
        rates = fit_rates(F.abs(fare_ratio - 1) < tolerance, rates)
    return create_df_from_columns(
        trips.sparkSession, schema, *([rate] for rate in rates)
    )
