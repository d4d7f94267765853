"""Community detection for service districts: groups of zones with a high share of internal trips.

The objective is weighted modularity. The gain from moving a zone with strength k between two communities
is twice the difference in ``link - k * total``, where ``link`` is its edge weight to the community and
``total`` is the community's strength excluding the zone, all normalized by the total strength of all zones.

The Louvain algorithm is implemented with joins. Starting from the boroughs, it alternates between moving
individual zones and merging communities.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from cabtrace.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from cabtrace.operators.zone_map import zone_names
from cabtrace.plans.network import ZONE_PAIR_KEYS, route_counts
from cabtrace.sources.scratch import materialize, release


def zone_communities(
    trips: DataFrame, zones: DataFrame, seed: int = DEFAULT_SEED, min_gain: float = 5e-9
) -> DataFrame:
    """Return each zone's ``community``, labelled by its lowest zone ID, and the overall ``modularity``.

    The modularity is at least that of grouping by borough, and no move of a single zone or a whole
    community increases it by more than ``min_gain``.
    """
    routes = route_counts(trips, zones).filter(
        col(ZONE_PAIR_KEYS[0]) != col(ZONE_PAIR_KEYS[1])
    )
    edges = _sum_edge_weights(
        routes.union(routes.select(*reversed(ZONE_PAIR_KEYS), "trips")).toDF(
            "node", "other", "weight"
        )
    )
    total_weight = edges.select(F.sum("weight")).first()[0] or 1
    min_node = F.min("node").over(Window.partitionBy("community"))
    boroughs = _node_strengths(edges).join(
        zone_names(zones).toDF("node", "community", "zone"), "node"
    )
    initial = boroughs.select("node", "strength", min_node.alias("community"))

    communities, modularity, _ = _settle(edges, initial, total_weight, seed, min_gain)
    while True:
        lookups = [
            communities.select("node", "community").toDF(end, f"{end}_group")
            for end in ("node", "other")
        ]
        community_edges = (
            edges.join(lookups[0], "node")
            .join(lookups[1], "other")
            .select("node_group", "other_group", "weight")
        )
        merged_edges = _sum_edge_weights(community_edges.toDF(*edges.columns))
        singletons = _node_strengths(merged_edges).withColumn("community", col("node"))
        merged, _, changed = _settle(
            merged_edges.filter("node != other"),
            singletons,
            total_weight,
            seed,
            min_gain,
        )
        if not changed:
            release(edges, merged_edges, merged)
            break
        remapped = communities.join(
            merged.selectExpr("node AS community", "community AS joined"), "community"
        )
        previous = communities
        initial = remapped.selectExpr("node", "strength", "joined AS community")
        communities, modularity, _ = _settle(
            edges, initial, total_weight, seed, min_gain
        )
        release(previous, merged_edges, merged)
    labelled = communities.select(
        col("node").alias("locationid"), "strength", min_node.alias("community")
    )
    return labelled.withColumn("modularity", lit(modularity))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "other").agg(F.sum("weight").alias("weight")), "edges"
    )


def _node_strengths(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("strength"))


def _settle(
    edges: DataFrame,
    communities: DataFrame,
    total_weight: int,
    seed: int,
    min_gain: float,
) -> tuple[DataFrame, float, bool]:
    """Run the Louvain local moving phase until no move gains more than ``min_gain``.

    All improving moves are applied at once. If they conflict, a random half is tried, and so on
    down to the single best move, which always increases modularity.

    Returns the materialized community assignments, their modularity, and whether any node moved.
    """
    current, (modularity, num_candidates, best_node) = _evaluate_moves(
        edges, communities, total_weight, min_gain
    )
    fraction, changed = 1.0, False
    for attempt in count():
        if not num_candidates:
            return current, modularity, changed
        is_sampled = uniform(seeded_hash(seed, "node"), attempt) < (
            fraction if num_candidates * fraction >= 2 else 0
        )
        should_move = (col("gain") > min_gain) & is_sampled | (col("node") == best_node)
        moved = current.withColumn(
            "community", when(should_move, col("target")).otherwise(col("community"))
        )
        trial, stats = _evaluate_moves(
            edges, moved.select("node", "strength", "community"), total_weight, min_gain
        )
        if stats[0] > modularity + min_gain / 2:
            release(current)
            current, (modularity, num_candidates, best_node), changed = (
                trial,
                stats,
                True,
            )
        else:
            release(trial)
            fraction /= 2


def _evaluate_moves(
    edges: DataFrame, communities: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, tuple]:
    """Compute each node's best ``target`` community and its modularity ``gain``.

    Returns the materialized result and a tuple of the current modularity, the number of nodes whose
    gain exceeds ``min_gain``, and the node with the highest gain.
    """
    targets = communities.selectExpr("node AS other", "community AS target")
    own_links = communities.selectExpr("node", "community AS target", "0L AS weight")
    totals = communities.groupBy(col("community").alias("target")).agg(
        F.sum("strength").alias("total")
    )
    candidate_links = (
        edges.join(targets, "other")
        .drop("other")
        .unionByName(own_links)
        .repartition("node")
    )
    links = candidate_links.groupBy("node", "target").agg(F.sum("weight").alias("link"))
    links = links.join(totals, "target").join(communities, "node")

    is_current = col("target") == col("community")
    link, strength, total = (
        col(name) / total_weight for name in ("link", "strength", "total")
    )
    score = 2 * (link - strength * (total - when(is_current, strength).otherwise(0)))
    best_moves = links.groupBy("node", "strength", "community").agg(
        F.max(struct(score, "target"))["target"].alias("target"),
        (F.max(score) - F.max(when(is_current, score))).alias("gain"),
        # Cast to decimal so the modularity does not depend on summation order.
        F.max(when(is_current, link - strength * total))
        .cast("decimal(20, 18)")
        .alias("part"),
    )
    best_moves = materialize(best_moves, "districts")
    summary = coalesce(F.sum("part"), lit(0)).cast("double"), count_if(
        col("gain") > min_gain
    )
    return best_moves, tuple(
        best_moves.select(*summary, F.max(struct("gain", "node"))["node"]).first()
    )
