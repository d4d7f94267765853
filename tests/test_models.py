"""Tests for model accuracy against baselines on a time-based holdout, persistence and data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from support import (
    assert_same_rows,
    box,
    make_df,
    get_physical_plan,
    polygon,
    collect_rows,
    select,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import schemas
from cabtrace.models import demand, stands
from cabtrace.models.anomalies import AnomalyModel
from cabtrace.models.destinations import DestinationModel
from cabtrace.models.routes import (
    DURATION,
    FARE,
    QuoteModel,
    RouteModel,
    impute_dropoff_times,
)
from cabtrace.models.tips import TipModel
from cabtrace.operators.trips import with_derived_columns
from cabtrace.queries import predictions
from cabtrace.queries.folder import DataFolder

TRAIN_SPLIT_SQL = "FROM known_history WHERE tpep_pickup_datetime < '2025-04-01'"
TEST_SPLIT_SQL = "FROM known_history WHERE tpep_pickup_datetime >= '2025-04-01'"


def scalar(data_dir: str, query: str):
    return select(data_dir, query)[0][0].as_py()


@pytest.fixture(scope="module")
def town(spark):
    """Synthetic trips and six adjacent zones. Metered fares are 3 plus 2 per mile plus 0.5 per minute."""
    zones = [
        make_zone(n, n, polygon(box(n / 50, 40, (n + 1) / 50, 40.02))) for n in range(6)
    ]
    rng, trips = random.Random(5), []
    for n in range(3_000):
        origin = rng.randrange(6)
        destination = rng.randrange(6)
        miles = (abs(origin - destination) + 0.6) * rng.lognormvariate(0, 0.1)
        seconds = round(miles * 240 * rng.lognormvariate(0, 0.1))
        fare = (
            52.0
            if (origin, destination) == (0, 5)
            else round(3 + 2 * miles + seconds / 120, 2)
        )
        details = {
            "trip_distance": miles,
            "fare_amount": fare,
            "tip_amount": fare * rng.choice([0.1, 0.3]),
        }
        pickup = datetime(2025, 1, 6) + timedelta(minutes=7 * n)
        trips.append(
            make_trip(
                n,
                seconds,
                pickup,
                pulocationid=origin,
                dolocationid=destination,
                **details,
            )
        )
    return with_derived_columns(make_df(spark, trips, schemas.TRIP)), make_df(
        spark, zones, schemas.ZONE
    )


@pytest.fixture(scope="module")
def strangers(spark):
    """Trips outside the training set, including unseen and null feature values."""
    unseen_values = {
        "pulocationid": 77,
        "dolocationid": -1,
        "vendorid": 99,
        "passenger_count": 2**40,
    }
    null_values = dict.fromkeys(
        ["pulocationid", "dolocationid", "vendorid", "fare_amount"]
    )
    return with_derived_columns(
        make_df(
            spark,
            [
                make_trip(1),
                make_trip(2, **unseen_values),
                make_trip(3, pickup=None, **null_values),
            ],
            schemas.TRIP,
        )
    )


def test_duration_model_halves_mae_of_median_baseline(spark, sample_dir):
    holdout = predictions.predict_trip_duration(spark, sample_dir).toPandas()
    median = scalar(
        sample_dir, f"SELECT median(d) {TRAIN_SPLIT_SQL} AND d BETWEEN 1 AND 21600"
    )
    holdout_count_sql = f"SELECT count(*) {TEST_SPLIT_SQL} AND d BETWEEN 1 AND 21600"
    assert holdout.trip_id.is_unique and len(holdout) == scalar(
        sample_dir, holdout_count_sql
    )
    mae = (holdout.predicted_seconds - holdout.actual_seconds).abs().mean()
    assert mae < 0.45 * (median - holdout.actual_seconds).abs().mean()


def test_fare_quotes_beat_median_baseline_with_80_percent_interval_coverage(
    spark, sample_dir
):
    holdout = predictions.predict_fare(spark, sample_dir).toPandas()
    median = scalar(
        sample_dir, f"SELECT median(fare_amount) {TRAIN_SPLIT_SQL} AND fare_amount > 0"
    )
    assert (holdout.predicted_fare - holdout.actual_fare).abs().mean() < 0.3 * (
        median - holdout.actual_fare
    ).abs().mean()
    assert (
        0.76
        < holdout.actual_fare.between(holdout.low_fare, holdout.high_fare).mean()
        < 0.84
    )
    assert (
        (0 < holdout.low_fare)
        & holdout.predicted_fare.between(holdout.low_fare, holdout.high_fare)
    ).all()


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    holdout = predictions.predict_generous_tip(spark, sample_dir).toPandas()
    num_positives = holdout.generous.sum()
    concordant_pairs = (
        holdout.probability.rank()[holdout.generous].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert concordant_pairs / num_positives / (len(holdout) - num_positives) > 0.76
    assert holdout.probability.mean() == pytest.approx(
        holdout.generous.mean(), abs=0.03
    )


def test_destination_model_beats_popularity_baseline(spark, sample_dir):
    holdout = collect_rows(predictions.predict_dropoff_zone(spark, sample_dir))
    top_destinations = select(
        sample_dir,
        f"SELECT dolocationid {TRAIN_SPLIT_SQL} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5",
    )
    baseline_hits = sum(
        row["actual_locationid"] in top_destinations[0].to_pylist() for row in holdout
    )
    assert all(len(set(row["candidates"])) == 5 for row in holdout)
    assert (
        sum(row["actual_locationid"] in row["candidates"] for row in holdout)
        > 1.9 * baseline_hits
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    holdout = (
        predictions.forecast_zone_demand(spark, sample_dir)
        .toPandas()
        .set_index(["locationid", "hour_start"])
    )
    counts_sql = """SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) + INTERVAL {} DAY
                AS hour_start, count(*) AS pickups FROM known_pickups GROUP BY 1, 2"""
    valid_pickups_sql = "(SELECT * FROM trip_history WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL)"

    def count_pickups(lag_days: int) -> pd.Series:
        counts = select(
            sample_dir,
            counts_sql.format(lag_days).replace("known_pickups", valid_pickups_sql),
        ).to_pandas()
        return counts.set_index(["locationid", "hour_start"]).pickups.reindex(
            holdout.index, fill_value=0
        )

    assert len(holdout) == 168 * scalar(
        sample_dir, "SELECT count(DISTINCT locationid) FROM zones"
    )
    assert (holdout.actual == count_pickups(0)).all() and (holdout.forecast >= 0).all()
    assert np.linalg.norm(holdout.forecast - holdout.actual) < 0.75 * np.linalg.norm(
        count_pickups(7) - holdout.actual
    )
    assert holdout.forecast.sum() == pytest.approx(holdout.actual.sum(), rel=0.1)


def test_demand_forecast_ignores_future_trips_and_missing_weeks(town):
    trips, zones = town
    week_start = date(2025, 1, 13)
    forecast = demand.forecast_demand(trips, zones, date(2024, 10, 1), week_start)
    history_df = trips.where("tpep_pickup_datetime < TIMESTAMP_NTZ '2025-01-13'")
    assert_same_rows(
        demand.forecast_demand(history_df, zones, date(2024, 10, 1), week_start).drop(
            "actual"
        ),
        forecast.drop("actual"),
    )
    assert forecast.select(F.sum("forecast")).first()[0] == pytest.approx(
        history_df.count()
    )


def test_saved_quote_model_predicts_flat_rate_and_handles_unseen_inputs(
    spark, town, strangers, tmp_path
):
    trips, zones = town
    trained_model = QuoteModel.train(trips, zones, FARE, str(tmp_path))
    loaded_model = QuoteModel.load(spark, str(tmp_path))
    input_df = strangers.union(
        trips.where("pulocationid = 0 AND dolocationid = 5").withColumn(
            "trip_id", lit(0)
        )
    )
    columns = ["trip_id", "low_fare", "predicted_fare", "high_fare"]
    features_df = input_df.drop(
        "fare_amount",
        "tip_amount",
        "trip_distance",
        "duration_seconds",
        "tpep_dropoff_datetime",
    )
    quotes = loaded_model.quote(features_df, "fare").select(*columns)
    assert_same_rows(quotes, trained_model.quote(input_df, "fare").select(*columns))
    for trip_id, low, predicted, high in quotes.collect():
        assert 0 < low <= predicted <= high < 100
        assert trip_id or predicted == pytest.approx(52, rel=0.15)


def test_imputes_only_missing_or_invalid_dropoff_times(spark, town, tmp_path):
    model = RouteModel.train(*town, DURATION, str(tmp_path))
    invalid_trips = [
        make_trip(n, seconds) for n, seconds in enumerate([None, -30, 0.5, 21_601])
    ]
    unaffected_trips = [
        make_trip(7, 21_600),
        make_trip(8, 1),
        make_trip(9, pickup=None),
    ]
    imputed_df = impute_dropoff_times(
        make_df(spark, invalid_trips + unaffected_trips, schemas.TRIP), model
    )
    unchanged_df = imputed_df.where("NOT is_repaired").drop("is_repaired")
    assert_same_rows(unchanged_df, make_df(spark, unaffected_trips, schemas.TRIP))
    durations = [
        row.duration_seconds
        for row in with_derived_columns(imputed_df.where("is_repaired")).collect()
    ]
    assert durations == pytest.approx([384] * 4, rel=0.06)


def test_saved_tip_model_scores_unseen_inputs_without_tip_columns(
    spark, town, strangers, tmp_path
):
    TipModel.train(*town, str(tmp_path))
    scored_df = TipModel.load(spark, str(tmp_path)).predict(
        strangers.drop("tip_amount", "total_amount", "total_profit")
    )
    assert [0.3 < row.probability < 0.7 for row in scored_df.collect()] == [True] * 3


@pytest.mark.parametrize("zone_count", [6, 3])
def test_saved_destination_model_always_returns_full_candidate_list(
    spark, town, strangers, tmp_path, zone_count
):
    trips = town[0].where("pulocationid = 1 AND dolocationid = 2")
    zones = town[1].where(f"locationid < {zone_count}")
    DestinationModel.train(trips, zones, str(tmp_path))
    candidate_lists = [
        row.candidates
        for row in DestinationModel.load(spark, str(tmp_path))
        .predict(strangers)
        .collect()
    ]
    assert candidate_lists == [[2, 0, 1, 3, 4][:zone_count]] * 3


def test_injected_anomalies_are_flagged_with_correct_reason(
    spark, town, strangers, tmp_path
):
    trips, zones = town

    def make_metered_trip(
        trip_id: int, miles: float, seconds: int, surcharge: float = 0.0
    ) -> dict:
        fare = 3 + 2 * miles + seconds / 120 + surcharge
        return make_trip(trip_id, seconds, trip_distance=miles, fare_amount=fare)

    anomalies = {
        "overcharged": make_metered_trip(-1, 1.6, 384, surcharge=12),
        "undercharged": make_metered_trip(-2, 1.6, 384, surcharge=-6),
        "detour": make_metered_trip(-3, 9.0, 2_160),
        "too_short": make_metered_trip(-4, 0.3, 72),
        "too_slow": make_metered_trip(-5, 1.6, 9_000),
        "too_fast": make_metered_trip(-6, 1.6, 20),
    }
    refund = make_metered_trip(9_000, 1.6, 384) | {"fare_amount": -9.4}
    all_trips = trips.union(
        with_derived_columns(
            make_df(spark, [*anomalies.values(), refund], schemas.TRIP)
        )
    )
    AnomalyModel.train(all_trips, zones, str(tmp_path))
    model = AnomalyModel.load(spark, str(tmp_path))
    assert list(model.tariff.first()) == pytest.approx([3, 2, 0.5], abs=0.02)
    flagged = model.score(all_trips).where("is_anomaly").collect()
    assert {row.reason: row.trip_id for row in flagged} == {
        reason: row["trip_id"] for reason, row in anomalies.items()
    }
    assert len(flagged) == len(anomalies)
    assert model.score(strangers).where("score >= 0").count() == 3
    assert "NestedLoopJoin" not in get_physical_plan(model.score(strangers))


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_every_record_gets_a_finite_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = predictions.score_trip_anomalies(spark, data_dir).toPandas()
    assert (
        len(scores) == scalar(data_dir, "SELECT count(*) FROM trip_history")
        and scores.trip_id.is_unique
    )
    assert np.isfinite(scores.score).all()
    assert folder == "awkward_dir" or 0 < scores.is_anomaly.mean() < 0.05


@pytest.mark.parametrize("training_trips", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, training_trips
):
    pickup_times = [datetime(2025, 3, 1)] * training_trips + [datetime(2025, 4, 2)]
    trips = [
        make_trip(n, 300, pickup, payment_type=1)
        for n, pickup in enumerate(pickup_times)
    ]
    write_table(tmp_path / "trip_history.parquet", trips, schemas.TRIP)
    write_table(
        tmp_path / "zones.parquet",
        [make_zone(n, n, None, None) for n in (1, 2)],
        schemas.ZONE,
    )
    (fare,) = predictions.predict_fare(spark, str(tmp_path)).collect()
    assert 1 < fare.low_fare <= fare.predicted_fare <= fare.high_fare < 50
    (tip,) = predictions.predict_generous_tip(spark, str(tmp_path)).collect()
    assert 0.3 < tip.probability < 0.8
    assert {
        row.score
        for row in predictions.score_trip_anomalies(spark, str(tmp_path)).collect()
    } == {0.0}


def assert_stands_are_centroids(result, points: np.ndarray) -> float:
    """Assert that each stand is the centroid of its pings, and return the fraction of unexplained variance."""
    rows = collect_rows(result, "stand")
    scale = predictions.CITY_SERVICE_AREA.scale
    centroids = np.array([(row["lon"], row["lat"]) for row in rows])
    squared_distances = (((points[:, None] - centroids[None]) * scale) ** 2).sum(axis=2)
    assert centroids.tolist() == sorted(centroids.tolist())
    assert [row["stand"] for row in rows] == [*range(1, len(rows) + 1)]
    for n, row in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == n
        assert (row["pings"], row["mean_square_km2"]) == (
            in_cluster.sum(),
            pytest.approx(squared_distances[in_cluster, n].mean()),
        )
        assert (
            np.linalg.norm((points[in_cluster].mean(axis=0) - centroids[n]) * scale)
            <= 0.05
        )
    return squared_distances.min(axis=1).sum() / max(
        (((points - points.mean(axis=0)) * scale) ** 2).sum(), 1e-30
    )


def test_stand_clustering_fits_city_pings_regardless_of_partitioning(spark, sample_dir):
    pings = DataFolder(spark, sample_dir).pings
    points = (
        pings.where(predictions.CITY_SERVICE_AREA.contains())
        .select("lon", "lat")
        .toPandas()
        .to_numpy()
    )
    result = predictions.place_taxi_stands(spark, sample_dir)
    assert result.count() == 20 and assert_stands_are_centroids(result, points) < 0.08
    assert_same_rows(
        stands.place_stands(pings.repartition(9), predictions.CITY_SERVICE_AREA), result
    )


@pytest.mark.parametrize("distinct", [0, 1, 7, 20, 45])
def test_stand_clustering_handles_few_closely_spaced_positions(spark, distinct):
    points = [
        (-44.0 + n % 9 * 3.3e-5, 40.6 + n // 9 * 1.7e-5) for n in range(distinct)
    ] * 3
    rows = [
        {"lon": lon, "lat": lat} for lon, lat in [*points, (None, None), (0.0, 0.0)]
    ]
    result = stands.place_stands(
        make_df(spark, rows, schemas.PING), predictions.CITY_SERVICE_AREA
    )
    assert result.count() == min(distinct, 20)
    assert not distinct or assert_stands_are_centroids(result, np.array(points)) < 0.12
