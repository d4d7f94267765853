"""Graph algorithms with zones as nodes and the trips between them as edges.

Trips are first aggregated to at most one row per zone pair, which bounds the size of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, lit, posexplode, when

from cabtrace.operators.quantiles import with_median
from cabtrace.operators.trips import ROUTE_KEYS, with_derived_columns
from cabtrace.operators.zone_map import filter_known_zones
from cabtrace.sources.scratch import materialize_iteration, materialize, release

ZONE_PAIR_KEYS = ["from_locationid", "to_locationid"]

_CHECKPOINT_INTERVAL = 8
_SELF_LOOP_PROBABILITY = 0.25


def route_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` for each observed origin-destination pair of known zones."""
    counts = trips.groupBy(*ROUTE_KEYS).agg(count("*").alias("trips"))
    return materialize(
        filter_known_zones(counts, zones)
        .select(*ROUTE_KEYS, "trips")
        .toDF(*ZONE_PAIR_KEYS, "trips"),
        "routes",
    )


def zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank: the stationary distribution of a random walk over the zones.

    With probability ``damping`` the walk follows an outgoing trip. Otherwise, and always from a dangling
    node, it teleports to a random zone. Teleports go through one virtual node, so each iteration is
    just a join and a sum. Iteration stops when the L1 change in scores between checkpoints is within
    ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be from 0 to below 1")
    routes = route_counts(trips, zones)
    endpoints = routes.select(
        "trips", posexplode(array(*ZONE_PAIR_KEYS)).alias("arriving", "locationid")
    )
    totals = endpoints.groupBy("locationid").agg(
        F.sum(col("trips") * (1 - col("arriving"))).alias("departures"),
        F.sum(col("trips") * col("arriving")).alias("arrivals"),
    )
    totals = materialize(totals, "zone-totals")
    zone_id = col("locationid").cast("long")
    uniform_weight = lit(1 / max(1, totals.count()))
    teleport_node = lit(2**32)
    trip_edges = routes.join(totals, col("from_locationid") == zone_id).select(
        zone_id, "to_locationid", col("trips") / col("departures") * damping
    )
    teleport_in = totals.select(
        zone_id, teleport_node, when(col("departures") > 0, 1 - damping).otherwise(1.0)
    )
    # The teleport node has a self-loop; without it, scores would oscillate in a graph of dangling nodes.
    teleport_out = totals.select(
        teleport_node, zone_id, uniform_weight * (1 - _SELF_LOOP_PROBABILITY)
    )
    self_loop = totals.limit(1).select(
        teleport_node, teleport_node, lit(_SELF_LOOP_PROBABILITY)
    )
    transitions = materialize(
        trip_edges.union(teleport_in)
        .union(teleport_out)
        .union(self_loop)
        .toDF("node", "next", "chance"),
        "steps",
    )

    ranks = materialize(
        totals.select(zone_id.alias("node"), uniform_weight.alias("score")), "ranks"
    )
    delta = 1.0
    while delta > tolerance:
        next_ranks = ranks
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions = transitions.join(next_ranks, "node").groupBy(
                col("next").alias("node")
            )
            next_ranks = contributions.agg(
                F.sum(col("score") * col("chance")).alias("score")
            )
        with_previous = next_ranks.join(
            ranks.selectExpr("node", "score AS earlier"), "node", "left"
        )
        ranks = materialize_iteration(ranks, with_previous, "ranks")
        delta = (
            ranks.selectExpr("sum(abs(score - coalesce(earlier, 0)))").first()[0] or 0
        )
    release(routes, transitions)
    zone_ranks = ranks.filter(col("node") != teleport_node)
    normalised_score = col("score") / zone_ranks.select(F.sum("score")).scalar()
    return totals.join(zone_ranks, col("node") == zone_id).select(
        *totals.columns, normalised_score.alias("score")
    )


def shortest_travel_times(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, breaking ties by fewest hops.

    An edge requires at least ``min_trips`` trips and is weighted by their median duration. Each
    iteration adds one edge to only those paths that the previous iteration improved.
    """
    inter_zone_trips = with_derived_columns(trips).filter(
        "duration_seconds > 0 AND pulocationid != dolocationid"
    )
    histogram = (
        filter_known_zones(inter_zone_trips, zones)
        .groupBy(*ROUTE_KEYS, "duration_seconds")
        .count()
    )
    edges = materialize(
        with_median(histogram, ROUTE_KEYS, "duration_seconds", "direct_seconds")
        .groupBy(*ROUTE_KEYS, "direct_seconds")
        .agg(F.sum("count").alias("trips"))
        .filter(col("trips") >= min_trips)
        .drop("trips")
        .toDF(*ZONE_PAIR_KEYS, "direct_seconds"),
        "links",
    )
    outgoing_edges = edges.toDF("via", "to_locationid", "direct_seconds")
    paths = materialize(
        edges.selectExpr(*ZONE_PAIR_KEYS, "direct_seconds AS seconds", "1 AS links"),
        "chains",
    )
    path_length = 1
    # The paths improved by the last iteration are exactly those with the highest hop count so far.
    while not (frontier := paths.filter(col("links") == path_length)).isEmpty():
        path_length += 1
        candidates = (
            frontier.withColumnRenamed("to_locationid", "via")
            .join(outgoing_edges, "via")
            .filter("from_locationid != to_locationid")
            .selectExpr(*ZONE_PAIR_KEYS, "seconds + direct_seconds AS offer")
        )
        shortest = candidates.unionByName(paths, allowMissingColumns=True).groupBy(
            *ZONE_PAIR_KEYS
        )
        shortest = shortest.agg(
            *(F.min(name).alias(name) for name in ("offer", "seconds", "links"))
        )
        hops = when(
            col("seconds") == least("offer", "seconds"), col("links")
        ).otherwise(path_length)
        paths = materialize_iteration(
            paths,
            shortest.select(
                *ZONE_PAIR_KEYS,
                least("offer", "seconds").alias("seconds"),
                hops.alias("links"),
            ),
            "chains",
        )
    return paths.join(edges, ZONE_PAIR_KEYS, "left")
