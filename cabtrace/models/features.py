"""Feature engineering shared by the trip models."""

from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, hypot, lit, log

from cabtrace.functions import clock
from cabtrace.functions.geo import haversine_metres
from cabtrace.operators.trips import PICKUP, ROUTE_KEYS
from cabtrace.operators.zone_map import (
    prefix_for_trip_end,
    join_both_ends,
    zone_bounding_boxes,
    zone_names,
)

_SATURDAY, _SUNDAY = 7, 1

# Fallback for an unknown zone size or route length.
_DEFAULT_KM = 2.0


def split_by_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set picked up before ``cutoff`` and a test set picked up on or after it."""
    is_before_cutoff = col(PICKUP) < clock.start_of_day(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def time_slot(epoch_second_col: str = "pickup_second") -> Column:
    """Return the hour of day, plus 24 on weekends, or -1 if the time is null."""
    is_weekend = clock.weekday(epoch_second_col).isin(_SATURDAY, _SUNDAY)
    return coalesce(
        clock.hour_of_day(epoch_second_col) + is_weekend.cast("int") * 24, lit(-1)
    )


def build_zone_features(zones: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each zone's ``borough``, centre ``lon`` and ``lat``, and bounding box diagonal ``size_km``.

    Most trips are short, so the centre of a zone with no geometry is imputed as the mean centre of
    the zones connected to it in ``routes``, weighted by ``trips``.
    """
    size_km = haversine_metres("south", "west", "north", "east") / 1_000
    geometry = zone_bounding_boxes(zones).select(
        "locationid", "lon", "lat", size_km.alias("size_km")
    )
    symmetric_routes = routes.select(*ROUTE_KEYS, "trips").union(
        routes.select(*reversed(ROUTE_KEYS), "trips")
    )
    imputed_centres = (
        symmetric_routes.join(prefix_for_trip_end(geometry, "do"), "dolocationid")
        .groupBy(col("pulocationid").alias("locationid"))
        .agg(
            expr("sum(do_lon * trips) / sum(trips) AS guess_lon"),
            expr("sum(do_lat * trips) / sum(trips) AS guess_lat"),
        )
    )
    return (
        zone_names(zones)
        .join(geometry, "locationid", "left")
        .join(imputed_centres, "locationid", "left")
        .select(
            "locationid",
            "borough",
            coalesce("lon", "guess_lon").alias("lon"),
            coalesce("lat", "guess_lat").alias("lat"),
            coalesce("size_km", lit(_DEFAULT_KM)).alias("size_km"),
        )
    )


def with_route_length(trips: DataFrame, zone_features: DataFrame) -> DataFrame:
    """Add the pickup and drop-off boroughs and ``log_km``, the log of the estimated straight-line distance.

    Trips can start and end anywhere in their zones, so the estimate combines the zone sizes with the
    distance between their centres. This also gives trips within a single zone a non-zero length.
    """
    centre_distance_km = (
        haversine_metres("pu_lat", "pu_lon", "do_lat", "do_lon") / 1_000
    )
    intra_zone_km = (col("pu_size_km") + col("do_size_km")) / 8
    length_km = coalesce(hypot(centre_distance_km, intra_zone_km), lit(_DEFAULT_KM))
    trips_with_zones = join_both_ends(trips, zone_features, "left")
    return trips_with_zones.select(
        *trips.columns, "pu_borough", "do_borough", log(length_km).alias("log_km")
    )


def linear_pipeline(
    numeric_cols: list[str], categorical_cols: list[str], estimator: Estimator
) -> Pipeline:
    """Build a pipeline on numeric and one-hot encoded features. Null and unseen categories are allowed."""
    index_cols, one_hot_cols = (
        [f"_{prefix}_{name}" for name in categorical_cols] for prefix in ("index", "is")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ),
            VectorAssembler(
                inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
            ),
            estimator,
        ]
    )
