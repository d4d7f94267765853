"""Taxi stand placement using k-means clustering of pings.

Full scans of the pings dominate the cost, so centroids are initialized with weighted MLlib k-means
on a density grid. Exact iterations over the pings then refine the centroids until they converge,
which normally takes one iteration.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor, max_by

from cabtrace.functions.draws import DEFAULT_SEED
from cabtrace.sources.scratch import staged
from cabtrace.sources.tables import create_df_from_columns

_GRID_SIZE = 384
_GRID_TASKS = 4
_RESTARTS = 3
_MAX_GRID_ITERATIONS = 60

# Maximum distance between a converged centroid and the mean of its assigned pings.
_CONVERGENCE_TOLERANCE_KM = 0.05

# Round means to about a centimetre so floating-point summation order does not affect the result.
_DECIMALS = 7


@dataclass(frozen=True)
class ServiceArea:
    """An inclusive bounding box, small enough for a planar distance approximation."""

    west: float
    south: float
    east: float
    north: float
    km_per_lon: float
    km_per_lat: float

    def contains(self) -> Column:
        return col("lon").between(self.west, self.east) & col("lat").between(
            self.south, self.north
        )

    @property
    def scale(self) -> np.ndarray:
        return np.array([self.km_per_lon, self.km_per_lat])


def place_stands(
    pings: DataFrame,
    area: ServiceArea,
    num_stands: int = 20,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 100,
) -> DataFrame:
    """Return stands numbered west to east, each with its ping count and mean squared distance.

    Returns fewer than ``num_stands`` only if there are too few distinct positions. Raises
    ``RuntimeError`` if the centroids do not converge within ``max_iterations``.
    """
    points = pings.filter(area.contains()).select("lon", "lat")
    centroids, clusters = _init_centroids_on_grid(points, area, num_stands, seed), []
    for iteration in count():
        if not centroids:
            break
        if iteration == max_iterations:
            raise RuntimeError(f"the stands did not settle in {max_iterations} passes")
        clusters = _assign_clusters(points, area, sorted(set(centroids)))
        centroids = _next_centroids(clusters, area, num_stands)
    return create_df_from_columns(
        pings.sparkSession,
        "stand int, lon double, lat double, pings bigint, mean_square_km2 double",
        range(1, len(clusters) + 1),
        *(
            [cluster[name] for cluster in clusters]
            for name in ("lon", "lat", "pings", "mean_square")
        ),
    )


def _assign_clusters(
    points: DataFrame, area: ServiceArea, centroids: list[tuple[float, float]]
) -> list[dict]:
    """Assign points to their nearest centroid in one scan and return statistics for each non-empty cluster."""
    squared_distances_sql = ", ".join(
        f"pow((lon - {lon!r}D) * {area.km_per_lon!r}D, 2) + pow((lat - {lat!r}D) * {area.km_per_lat!r}D, 2)"
        for lon, lat in centroids
    )
    assignments = points.selectExpr(
        "*", f"array({squared_distances_sql}) AS squares"
    ).selectExpr(
        "lon",
        "lat",
        "array_min(squares) AS square",
        "array_position(squares, array_min(squares)) AS place",
    )
    cluster_stats = assignments.groupBy("place").agg(
        F.count("*").alias("pings"),
        avg("square").alias("mean_square"),
        avg("lon").alias("mean_lon"),
        avg("lat").alias("mean_lat"),
        F.max("square").alias("max_square"),
        max_by("lon", "square").alias("far_lon"),
        max_by("lat", "square").alias("far_lat"),
    )
    return [
        {
            **row.asDict(),
            "lon": centroids[row.place - 1][0],
            "lat": centroids[row.place - 1][1],
        }
        for row in sorted(cluster_stats.collect())
    ]


def _next_centroids(
    clusters: list[dict], area: ServiceArea, num_stands: int
) -> list[tuple[float, float]]:
    """Return the centroids for the next iteration, or an empty list on convergence."""
    centroids = [(c["lon"], c["lat"]) for c in clusters]
    splittable = sorted(
        (c for c in clusters if c["max_square"] > 0), key=lambda c: -c["max_square"]
    )
    if len(clusters) < num_stands and splittable:
        return centroids + [
            (c["far_lon"], c["far_lat"])
            for c in splittable[: num_stands - len(clusters)]
        ]
    means = np.array([(c["mean_lon"], c["mean_lat"]) for c in clusters])
    shifts = np.linalg.norm((means - centroids) * area.scale, axis=1)
    # Scale the tolerance by RMS distance, since even a small shift is significant in a tight cluster.
    tolerances = np.clip(
        np.sqrt([c["mean_square"] for c in clusters]) / 10,
        10.0**-4,
        _CONVERGENCE_TOLERANCE_KM,
    )
    if (shifts <= tolerances).all():
        return []
    updated_centroids = np.where(
        (shifts > tolerances)[:, None], means.round(_DECIMALS), centroids
    )
    return list(map(tuple, updated_centroids.tolist()))


def _init_centroids_on_grid(
    points: DataFrame, area: ServiceArea, num_stands: int, seed: int
) -> list[tuple[float, float]]:
    """Initialize centroids with weighted k-means on the centres of a fixed grid's non-empty cells."""
    origin = np.array([area.west, area.south])
    step = (np.array([area.east, area.north]) - origin) / _GRID_SIZE
    x, y = (
        floor((col(name) - origin[i]) / step[i]).alias(name)
        for i, name in enumerate(("lon", "lat"))
    )
    cell_km = step * area.scale
    centre = array(
        *((col(name) + 0.5) * float(km) for name, km in zip(("lon", "lat"), cell_km))
    )
    with staged(points.groupBy(x, y).count(), "density") as cells:
        num_cells = cells.count()
        if min(num_stands, num_cells) < 2:
            return [tuple(row) for row in points.orderBy("lon", "lat").take(1)]
        # MLlib samples per partition, so reproducibility requires deterministic partitioning and row order.
        partitioned = cells.repartition(_GRID_TASKS, "lon", "lat").sortWithinPartitions(
            "lon", "lat"
        )
        training_df = partitioned.select(
            array_to_vector(centre).alias("features"), "count"
        )
        kmeans = KMeans(
            k=min(num_stands, num_cells),
            weightCol="count",
            maxIter=_MAX_GRID_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE_KM / 5,
        )
        models = [
            kmeans.setSeed(seed + restart).fit(training_df)
            for restart in range(_RESTARTS)
        ]
    best_centroids = np.array(
        min(
            models, key=lambda model: round(model.summary.trainingCost, 3)
        ).clusterCenters()
    )
    return list(
        map(tuple, (best_centroids / area.scale + origin).round(_DECIMALS).tolist())
    )
