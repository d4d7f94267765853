"""Prediction queries that train on the earlier part of the archive and predict on the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabtrace.models import demand, stands, tips
from cabtrace.models.anomalies import AnomalyModel
from cabtrace.models.destinations import DestinationModel
from cabtrace.models.features import split_by_date
from cabtrace.models.routes import (
    DURATION,
    FARE,
    QuoteModel,
    RouteModel,
    impute_dropoff_times,
)
from cabtrace.operators.trips import (
    has_plausible_duration,
    has_plausible_fare,
    with_derived_columns,
)
from cabtrace.operators.zone_map import filter_known_zones
from cabtrace.queries.folder import TEST_START_DATE, DataFolder

DEMAND_TRAIN_START_DATE = date(2025, 1, 1)
CITY_SERVICE_AREA = stands.ServiceArea(
    west=-44.25,
    south=40.50,
    east=-43.80,
    north=40.85,
    km_per_lon=84.4,
    km_per_lat=111.2,
)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's duration as of pickup time."""
    data = DataFolder(spark, data_dir)
    training, test = _train_test_split(data, has_plausible_duration())
    model = RouteModel.train(training, data.zones, DURATION, data.output("model"))
    return model.predict(test, "predicted_seconds").select(
        "trip_id", col("duration_seconds").alias("actual_seconds"), "predicted_seconds"
    )


def repair_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid drop-off times in the monthly file using a model trained on the whole archive."""
    data = DataFolder(spark, data_dir)
    valid_trips = filter_known_zones(
        with_derived_columns(data.history).filter(has_plausible_duration()), data.zones
    )
    model = RouteModel.train(valid_trips, data.zones, DURATION, data.output("model"))
    return impute_dropoff_times(data.trips, model)


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's fare before the ride, with an 80% prediction interval."""
    data = DataFolder(spark, data_dir)
    training, test = _train_test_split(data, has_plausible_fare())
    model = QuoteModel.train(training, data.zones, FARE, data.output("model"))
    actual = col("fare_amount").alias("actual_fare")
    return model.quote(test, "fare").select(
        "trip_id", actual, "predicted_fare", "low_fare", "high_fare"
    )


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for each card-paid test trip."""
    data = DataFolder(spark, data_dir)
    training, test = _train_test_split(data, tips.has_recorded_tip())
    model = tips.TipModel.train(training, data.zones, data.output("model"))
    return model.predict(test).select(
        "trip_id", tips.is_generous().alias("generous"), "probability"
    )


def predict_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely drop-off zones for each test trip."""
    data = DataFolder(spark, data_dir)
    training, test = _train_test_split(data, lit(True))
    model = DestinationModel.train(training, data.zones, data.output("model"))
    actual = col("dolocationid").alias("actual_locationid")
    return model.predict(test).select("trip_id", actual, "candidates")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the first test week."""
    data = DataFolder(spark, data_dir)
    return demand.forecast_demand(
        data.history, data.zones, DEMAND_TRAIN_START_DATE, TEST_START_DATE
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived record for anomalies in route, speed and price."""
    data = DataFolder(spark, data_dir)
    trips = with_derived_columns(data.history)
    return AnomalyModel.train(trips, data.zones, data.output("model")).score(trips)


def place_taxi_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twenty stand locations with a low average distance to taxi positions."""
    return stands.place_stands(DataFolder(spark, data_dir).pings, CITY_SERVICE_AREA)


def _train_test_split(
    data: DataFolder, condition: Column
) -> tuple[DataFrame, DataFrame]:
    trips = filter_known_zones(
        with_derived_columns(data.history).filter(condition), data.zones
    )
    return split_by_date(trips, TEST_START_DATE)
