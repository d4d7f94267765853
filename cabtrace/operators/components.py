"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in a component's size rather than proportional to its diameter.
Joins are broadcast or salted so a high-degree node's edges are not shuffled to a single task.

A *leaf* is a node whose only edge points to a lower ID. Leaves do not affect connectivity, so they are pruned
and assigned a root at the end. This keeps converged components out of the iterations that only a few need.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import materialize_iteration, materialize_keys, release


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node ID in its component, given edges from ``a`` to ``b``.

    Root nodes have no output row. Each distinct value of ``keys`` is treated as a separate graph.
    """
    links = edges.filter("a != b").select(
        *keys, greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize_keys(links.distinct(), "components")
    steps = cycle([_small_star, _large_star])
    history = []
    while not (lowest := _find_internal_nodes(links, keys)).isEmpty():
        history.append((links, lowest))
        links = materialize_keys(
            next(steps)(links, lowest, keys).distinct(), "components"
        )
    release(lowest)
    for previous_links, lowest in reversed(history):
        leaves = join_lookup(
            previous_links,
            lowest.drop("lowest"),
            [*keys, "node"],
            "left_anti",
            ["root"],
        )
        resolved_leaves = _propagate_roots(
            leaves, links.withColumnRenamed("root", "lowest"), keys
        )
        links = materialize_iteration(links, resolved_leaves.union(links), "components")
        release(previous_links, lowest)
    return links


def _large_star(links: DataFrame, lowest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's higher-ID, non-leaf neighbours to its minimum neighbour."""
    internal_links = join_lookup(
        links, lowest.drop("lowest"), [*keys, "node"], "semi", ["root"]
    )
    return _propagate_roots(internal_links, lowest, keys)


def _propagate_roots(
    links: DataFrame, lowest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = join_lookup(
        links,
        lowest.withColumnRenamed("node", "root"),
        [*keys, "root"],
        "left",
        ["node"],
    )
    return joined.select(*keys, "node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, lowest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each non-leaf node and its lower-ID neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(links, lowest, [*keys, "node"], "inner", ["root"])
    return joined.select(*keys, source_node.alias("node"), col("lowest").alias("root"))


def _find_internal_nodes(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-leaf nodes that have a lower-ID neighbour, with their minimum neighbour as ``lowest``."""
    endpoints = links.select(
        *keys, "root", posexplode(array("root", "node")).alias("points", "id")
    )
    node_stats = endpoints.groupBy(*keys, col("id").alias("node")).agg(
        F.min(when(col("points") == 1, col("root"))).alias("lowest"),
        count("*").alias("n"),
    )
    return materialize_keys(
        node_stats.filter("lowest IS NOT NULL AND n > 1").drop("n"), "lowest"
    )
