"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors on a random hyperplane, and vectors near the plane go to both children.
The trees are fitted on a bounded sample, and every vector is routed through all of them. Vectors within
a leaf are compared by exact cosine similarity. A pair that shares several leaves is counted only in the
first, which gives exact link counts without materializing the pairs.
"""

import math
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from cabtrace.llm.arrays import lengths_to_offsets, run_offsets
from cabtrace.llm.batches import Columns, with_computed_columns, map_cells, quoted
from cabtrace.llm.linking import replicate_to_tile_pairs, spanning_forest, assign_tile
from cabtrace.llm.projection_trees import PATH_BITS, ForestConfig, ProjectionTrees
from cabtrace.operators.components import connected_components
from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import materialize, materialize_keys, release

_DIGEST_COLUMNS = ["digest_1", "digest_2"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    forest: ForestConfig = ForestConfig(),
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates by linking vectors with a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of links to other rows), ``component_id`` (the lowest id
    in the connected component) and ``kept`` (whether the row has that id) for each input row.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different dimensions, or rows with a null id, which are kept with a null
    ``component_id``. Duplicate rows link to each other. Other columns are ignored, and empty input
    returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < forest.recall < 1):
        raise ValueError("threshold and recall must be between 0 and 1")
    rows = vectors.select(
        col("vec_id").cast("long"), quoted(vector_col).alias("vector")
    )
    # These functions support codegen, unlike lambdas. With a null element and no match, array_contains is null.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (
        ~array_contains("vector", math.nan)
        & (min_value > -math.inf)
        & (max_value < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    digests = {
        name: when(is_valid, xxhash64(lit(name), "vector")) for name in _DIGEST_COLUMNS
    }
    rows = rows.withColumns(digests)
    points = (
        rows.dropna(subset=_DIGEST_COLUMNS)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    points = materialize(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )

    trees = _fit_trees(points, threshold, forest)
    pass_results = [
        _compare_leaves(points, threshold, trees, tree_ids, forest.tile_size)
        for tree_ids in batched(range(trees.count), forest.trees_per_pass)
    ]
    matches = reduce(DataFrame.union, pass_results)
    roots = connected_components(
        matches.select(col("node").alias("a"), col("lowest").alias("b"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        points.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .filter("links > 0 OR copies > 1")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = materialize_keys(
        linked.select(
            *_DIGEST_COLUMNS,
            "first_id",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links")
        ),
        "linked",
    )
    canonical_ids = materialize_keys(
        linked.groupBy("root").agg(F.min("first_id").alias("leader")), "leaders"
    )
    assignments = materialize_keys(
        join_lookup(linked, canonical_ids, ["root"], "inner", _DIGEST_COLUMNS),
        "verdicts",
    )
    release(points, *pass_results, roots, linked, canonical_ids)

    component_id = coalesce("leader", "vec_id")
    return join_lookup(
        rows.drop("vector"), assignments, _DIGEST_COLUMNS, "left", ["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fit_trees(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> ProjectionTrees:
    """Sample distinct vectors by digest and fit the trees on those with the most common dimension."""
    count = points.count()
    if not count:
        return forest.fit(np.ones((1, 1)), 1, threshold)
    candidates = points.filter(
        pmod(_DIGEST_COLUMNS[0], lit(max(1, count // forest.sample_size))) == 0
    )
    sample = (
        candidates.orderBy(_DIGEST_COLUMNS[1])
        .limit(forest.sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    lengths = sample.value_lengths().to_numpy()
    return forest.fit(
        _normalize_vectors(sample.filter(lengths == np.bincount(lengths).argmax())),
        count,
        threshold,
    )


def _compare_leaves(
    points: DataFrame,
    threshold: float,
    trees: ProjectionTrees,
    numbers: tuple[int, ...],
    tile_size: int,
) -> DataFrame:
    """Return the ``links`` count and ``lowest`` reachable node for each linked ``node`` in each cell."""
    route = partial(_find_leaves, trees, numbers)
    routed = with_computed_columns(
        points,
        [col("vector")],
        route,
        "leaves array<bigint>",
        ["node", "copies", "vector"],
    )
    routed = materialize(routed, "routed")
    members = routed.withColumn("leaf", explode("leaves")).drop("leaves")
    members = members.withColumn("group", xxhash64("leaf", size("vector")))
    num_tiles = ceil(F.count("*") / tile_size).alias("tiles")
    oversized_groups = materialize_keys(
        members.groupBy("group").agg(num_tiles).filter("tiles > 1"), "crowded"
    )
    members = join_lookup(
        members, oversized_groups, ["group"], "left", ["node"]
    ).fillna(1, ["tiles"])
    cells = replicate_to_tile_pairs(members, assign_tile(col("tiles")), col("tiles"))
    cells = cells.select("cell", "side", "leaf", "node", "copies", "vector")
    compare = partial(_compare_cells, threshold, trees)
    matches = materialize(
        map_cells(cells, compare, "node bigint, links bigint, lowest bigint"), "found"
    )
    release(routed, oversized_groups)
    return matches


def _normalize_vectors(column: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision."""
    matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_leaves(
    trees: ProjectionTrees, numbers: tuple[int, ...], column: pa.Array
) -> Columns:
    """Return each vector's leaf ids in the trees selected by ``numbers``."""
    lengths = column.value_lengths().to_numpy()
    assignments = []
    for dimensions in np.unique(lengths):
        indices = np.flatnonzero(lengths == dimensions)
        unit_vectors = _normalize_vectors(column.take(indices))
        for tree_id in numbers:
            rows, leaves = trees.leaves(unit_vectors, tree_id)
            assignments.append((indices[rows], leaves))
    rows, leaves = map(np.concatenate, zip(*assignments))
    return [
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), leaves[np.argsort(rows)]
        )
    ]


def _compare_cells(
    threshold: float, trees: ProjectionTrees, rows: pa.RecordBatch
) -> Columns:
    cells = (
        rows[start:end] for start, end in pairwise(run_offsets(rows["cell"].to_numpy()))
    )
    return [
        *map(
            np.concatenate,
            zip(*(_compare_cell(threshold, trees, cell) for cell in cells)),
        )
    ]


def _compare_cell(
    threshold: float, trees: ProjectionTrees, rows: pa.RecordBatch
) -> Columns:
    unit_vectors = _normalize_vectors(rows["vector"])
    sides = rows["side"].to_numpy()
    if sides.any():
        split = np.searchsorted(sides, 1)
        adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
        adjacency[:split, split:] = (
            unit_vectors[:split] @ unit_vectors[split:].T >= threshold
        )
    else:
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    linked_rows, adjacency = _deduplicate_leaf_links(
        trees, rows["leaf"][0].as_py(), unit_vectors, adjacency
    )
    nodes = rows["node"].to_numpy()[linked_rows]
    copies = rows["copies"].to_numpy()[linked_rows]
    if not len(nodes):
        return nodes, nodes, nodes
    cell_ids = np.zeros(len(nodes), np.int64)
    roots = spanning_forest(
        cell_ids, sides[linked_rows], nodes, lambda left, right: adjacency[left, right]
    )
    return nodes, (adjacency | adjacency.T) @ copies, roots


def _deduplicate_leaf_links(
    trees: ProjectionTrees,
    leaf_id: int,
    unit_vectors: np.ndarray,
    adjacency: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop links that also occur in a leaf with a lower id, and return the remaining rows and links.

    Linked rows are rerouted one tree at a time, stopping early if no links remain. This avoids
    shuffling the full leaf list with every copy of a vector.
    """
    linked_rows, adjacency = _filter_linked_rows(
        np.arange(len(unit_vectors)), adjacency
    )
    for tree_id in range((leaf_id >> PATH_BITS) + 1):
        if not len(linked_rows):
            break
        rows, leaves = trees.leaves(unit_vectors[linked_rows], tree_id)
        earlier_leaves, columns = np.unique(
            leaves[leaves < leaf_id], return_inverse=True
        )
        membership = np.zeros((len(linked_rows), len(earlier_leaves)), np.float32)
        membership[rows[leaves < leaf_id], columns] = 1
        linked_rows, adjacency = _filter_linked_rows(
            linked_rows, adjacency & (membership @ membership.T == 0)
        )
    return linked_rows, adjacency


def _filter_linked_rows(
    rows: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_link = adjacency.any(axis=0) | adjacency.any(axis=1)
    return rows[has_link], adjacency[has_link][:, has_link]
