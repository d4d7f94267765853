"""Predicting a trip's drop-off zone from its pickup zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    floor,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.ordered import top_n_per_group
from cabtrace.operators.trips import ROUTE_KEYS
from cabtrace.operators.zone_map import zone_centres, zone_names
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite

# A neighbourhood is a square grid cell of this size in degrees, a few kilometres across.
_NEIGHBOURHOOD_DEGREES = 0.04

# Pseudo-count of trips that each area-level prior adds to a zone's observed counts.
_PRIOR_TRIP_COUNTS = {"neighbourhood": 30.0, "borough": 8.0}


@dataclass(frozen=True)
class DestinationModel:
    """The most likely drop-off zones for each pickup zone, and for the city as a whole.

    A zone's counts are smoothed with the drop-off distributions of its neighbourhood and borough, so
    high-volume zones rely on their own data and sparse zones on the priors. The row with a null
    ``pulocationid`` holds the top citywide destinations, which are also used to pad short lists.
    """

    lists: DataFrame

    @classmethod
    def train(
        cls, trips: DataFrame, zones: DataFrame, path: str, top_n: int = 5
    ) -> "DestinationModel":
        """Train on trips between known zones, and save the model."""
        routes = materialize(
            trips.groupBy(*ROUTE_KEYS).agg(count("*").cast("double").alias("score")),
            "routes",
        )
        areas = _get_pickup_areas(zones)
        zero_counts = areas.select(
            col("pulocationid").alias("dolocationid"), lit(0.0).alias("score")
        )
        citywide_counts = routes.drop("pulocationid").unionByName(zero_counts)
        counts = routes.unionByName(citywide_counts, allowMissingColumns=True)
        for area_col, weight in _PRIOR_TRIP_COUNTS.items():
            counts = counts.unionByName(
                _area_weighted_counts(routes, areas, area_col, weight)
            )

        # Round so that floating-point summation order cannot affect tie-breaking.
        scores = counts.groupBy(*ROUTE_KEYS).agg(
            F.round(F.sum("score"), 6).alias("score")
        )
        top_routes = top_n_per_group(
            scores, ["pulocationid"], [desc("score"), "dolocationid"], top_n
        )
        ranked_zone_ids = sort_array(collect_list(struct("rank", "dolocationid")))[
            "dolocationid"
        ]
        return cls(
            overwrite(
                top_routes.groupBy("pulocationid").agg(
                    ranked_zone_ids.alias("likeliest")
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DestinationModel":
        return cls(spark.read.parquet(path))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``candidates``, an array of distinct drop-off zone ids ordered from most to least likely."""
        citywide = self.lists.filter(isnull("pulocationid")).first()
        fallback = lit(citywide.likeliest if citywide else []).cast("array<int>")
        padded = F.slice(array_union("likeliest", fallback), 1, size(fallback))
        lookup = broadcast_if_small(
            self.lists.select("pulocationid", padded.alias("candidates"))
        )
        return trips.join(lookup, "pulocationid", "left").select(
            *trips.columns, coalesce("candidates", fallback).alias("candidates")
        )


def _get_pickup_areas(zones: DataFrame) -> DataFrame:
    """Return the ``borough`` and ``neighbourhood`` of each pickup zone."""
    grid_cell = concat_ws(
        " ", *(floor(col(axis) / _NEIGHBOURHOOD_DEGREES) for axis in ("lon", "lat"))
    )
    zone_locations = zone_names(zones).join(zone_centres(zones), "locationid", "left")
    areas = zone_locations.select(
        col("locationid").alias("pulocationid"),
        "borough",
        grid_cell.alias("neighbourhood"),
    )
    return materialize(areas, "areas")


def _area_weighted_counts(
    routes: DataFrame, areas: DataFrame, area_col: str, weight: float
) -> DataFrame:
    """Return pseudo-counts for each pickup zone: its area's drop-off distribution scaled by ``weight``."""
    grouped = routes.join(areas, "pulocationid").groupBy(area_col, "dolocationid")
    counts = grouped.agg(F.sum("score").alias("trips"))
    share = col("trips") / F.sum("trips").over(Window.partitionBy(area_col))
    pseudo_counts = counts.select(
        area_col, "dolocationid", (share * weight).alias("score")
    )
    return areas.join(pseudo_counts, area_col).select(*routes.columns)
