"""Find connected components of similar members in groups of any size, without enumerating all pairs.

Each group is split into tiles that fit in one task. The first pass links each tile independently, along
with a few anchors replicated to every tile of the group. This connects a large group of duplicates in
linear time. The second pass compares the *unmatched* members, those outside their group's main component,
against every tile of the group. Every pair in a group is therefore either compared or already connected,
and only a spanning forest is ever written.

A chain of borderline-similar members is left unmatched by the first pass. If the caller provides *buckets*
that cover all candidate pairs, these members are compared per bucket, in time that grows with chain length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from cabtrace.llm.batches import Columns, map_cells
from cabtrace.operators.components import connected_components
from cabtrace.operators.joins import broadcast_if_small, join_lookup
from cabtrace.sources.scratch import materialize_keys, release

# Takes two equal-length arrays of row indices and returns a mask of the similar pairs.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ANCHORS = 8
# Target rows per tile when members are small, so a large group of duplicates is spread over many tasks.
_TILE_ROWS = 256
# Approximate cost of shuffling and preparing one replica of a member, measured in comparisons.
_COPY_COST = 32


def find_connected_components(
    members: DataFrame,
    payloads: DataFrame,
    build_comparator: Callable[[pa.RecordBatch], Comparison],
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return each ``node`` with the ``root`` of its component. Roots have no row of their own.

    ``members`` has ``node``, ``group``, and that group's ``size`` and number of ``tiles``. ``payloads``
    has, per ``node``, the columns that ``build_comparator`` needs to compare the rows of a batch. If
    ``buckets`` (``node``, ``group``) is given, only pairs that share a bucket are guaranteed to be compared.
    """

    def compute_batch_edges(batch: pa.RecordBatch) -> Columns:
        labels = batch["label"].to_numpy()
        min_labels = spanning_forest(
            batch["cell"].to_numpy(),
            batch["side"].to_numpy(),
            labels,
            build_comparator(batch),
        )
        return np.unique(
            np.column_stack([labels, min_labels])[labels != min_labels], axis=0
        ).T

    def find_edges(cells: DataFrame, node_payloads: DataFrame) -> DataFrame:
        joined = cells.select("cell", "side", "node", "label").join(
            node_payloads, "node"
        )
        return map_cells(joined, compute_batch_edges, "a bigint, b bigint")

    members = members.withColumn("weight", col("tiles") / col("size"))
    members = members.withColumn(
        "tiles", greatest("tiles", ceil(col("size") / _TILE_ROWS))
    )
    assigned_tile = assign_tile(col("tiles"))
    is_anchor = pmod(xxhash64("group", "node"), "size") < _ANCHORS
    target_tiles = when(is_anchor, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(assigned_tile)
    )
    tiles = members.withColumn("tile", explode(target_tiles)).withColumns(
        {"cell": xxhash64("group", "tile"), "side": lit(0), "label": col("node")}
    )
    roots = connected_components(find_edges(tiles, payloads))

    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return roots
    labelled = multi_tile_members.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    labelled = materialize_keys(
        labelled.select("node", "label", "group", "weight"), "labelled"
    )
    plans = materialize_keys(_plan_comparisons(labelled, ["group"]), "plans")
    if plans.isEmpty():
        release(labelled, plans)
        return roots
    if (
        buckets is not None
        and not plans.filter(f"strays > {_TILE_ROWS} OR stray_tiles > 1").isEmpty()
    ):
        labelled, plans = _use_buckets_if_cheaper(labelled, plans, buckets)
    nodes = materialize_keys(labelled.select("node").distinct(), "nodes")
    required_payloads = payloads.join(broadcast_if_small(nodes), "node", "semi")
    cross_edges = materialize_keys(
        find_edges(_build_unmatched_cells(labelled, plans), required_payloads),
        "bridges",
    )
    release(labelled, plans, nodes)
    if cross_edges.isEmpty():
        return roots
    merged_roots = connected_components(cross_edges.union(roots))
    release(roots, cross_edges)
    return merged_roots


def with_root_rows(roots: DataFrame) -> DataFrame:
    """Add a self-referencing row for each root to the result of `find_connected_components`."""
    return roots.union(roots.select(col("root").alias("node"), "root").distinct())


def assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def replicate_to_tile_pairs(
    members: DataFrame, tile: Column, partners: Column
) -> DataFrame:
    """Replicate each member to one ``cell`` per pairing of its tile with the group's first ``partners`` tiles.

    ``side`` is 1 for the higher-numbered tile of a pair. A cell that pairs a tile with itself has one side.
    """
    replicas = members.withColumn("tile", tile).withColumn(
        "other", explode(sequence(lit(0), partners - 1))
    )
    cell = xxhash64("group", least("tile", "other"), greatest("tile", "other"))
    return replicas.withColumns(
        {"cell": cell, "side": (col("tile") > col("other")).cast("int")}
    )


def _plan_comparisons(labelled: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the ``main`` label, tile counts and estimated cost (``work``) per group with unmatched members.

    ``strays`` counts the unmatched members, and ``weight`` is the fraction of a tile that one member fills.
    A group that fits in one tile has no main label. ``roster`` is a hash of the group's membership.
    """
    label_counts = labelled.groupBy(*group_keys, "weight", "label").agg(
        count("*").alias("count"), bit_xor(xxhash64("node")).alias("roster")
    )
    group_stats = label_counts.groupBy(*group_keys, "weight").agg(
        F.max(struct("count", "label")).alias("top"),
        F.sum("count").alias("size"),
        bit_xor("roster").alias("roster"),
    )
    weight, size = col("weight"), col("size")
    is_large = (size > _TILE_ROWS) | (size * weight > 1)
    num_main = when(is_large, col("top.count")).otherwise(0)
    num_unmatched = size - num_main
    unmatched_tiles = ceil(num_unmatched * weight)
    # All unmatched members are replicated to each main tile, so avoid making main tiles smaller than that set.
    main_tiles = ceil(
        num_main * greatest(weight, 1 / greatest(num_unmatched, lit(_TILE_ROWS)))
    )
    num_replicas = (
        size.cast("double") * unmatched_tiles
        + num_unmatched.cast("double") * main_tiles
    )
    return group_stats.filter("top.count < size").select(
        *group_keys,
        "roster",
        when(is_large, col("top.label")).alias("main"),
        num_unmatched.alias("strays"),
        unmatched_tiles.alias("stray_tiles"),
        main_tiles.alias("main_tiles"),
        (
            num_replicas * _COPY_COST + num_unmatched * (num_main + num_unmatched / 2)
        ).alias("work"),
    )


def _use_buckets_if_cheaper(
    labelled: DataFrame, plans: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace ``labelled`` and ``plans``, splitting a group into its buckets where that costs less."""
    bucketed = labelled.withColumnRenamed("group", "whole").join(
        buckets.select("node", "group"), "node"
    )
    bucketed = materialize_keys(
        bucketed.withColumn("group", xxhash64("whole", "group")), "parts"
    )
    bucket_plans = _plan_comparisons(bucketed, ["whole", "group"]).dropDuplicates(
        ["whole", "roster"]
    )
    bucket_plans = materialize_keys(bucket_plans, "plans")
    bucket_costs = bucket_plans.groupBy(col("whole").alias("group")).agg(
        F.sum("work").alias("part_work")
    )
    unsplit_plans = materialize_keys(
        plans.join(bucket_costs, "group").filter("work <= part_work"), "intact"
    )
    split_plans = join_lookup(
        bucket_plans,
        unsplit_plans.selectExpr("group AS whole"),
        ["whole"],
        "left_anti",
        ["group"],
    )
    members = materialize_keys(labelled.unionByName(bucketed.drop("whole")), "labelled")
    combined_plans = materialize_keys(
        unsplit_plans.drop("part_work").unionByName(split_plans.drop("whole")), "plans"
    )
    release(labelled, plans, bucketed, bucket_plans, unsplit_plans)
    return members, combined_plans


def _build_unmatched_cells(labelled: DataFrame, plans: DataFrame) -> DataFrame:
    """Build cells that compare each planned group's unmatched members with each other and its main component."""
    members = join_lookup(
        labelled, plans.drop("roster", "strays", "work"), ["group"], "inner", ["node"]
    )
    is_unmatched = ~col("label").eqNullSafe(col("main"))
    unmatched_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    tile = when(is_unmatched, assign_tile(unmatched_tiles)).otherwise(
        unmatched_tiles + assign_tile(main_tiles)
    )
    return replicate_to_tile_pairs(
        members, tile, unmatched_tiles + when(is_unmatched, main_tiles).otherwise(0)
    )


def spanning_forest(
    cells: np.ndarray, sides: np.ndarray, labels: np.ndarray, is_similar: Comparison
) -> np.ndarray:
    """Return each row's minimum label reachable within its cell through similar rows and equal labels.

    Rows must be sorted by cell and side. Each iteration takes the next probe row of every cell and compares
    it with the later rows, or with the other side, skipping rows that it is already connected to.
    """
    cell_offsets = run_offsets(cells)
    probes, ends = cell_offsets[:-1], cell_offsets[1:]
    last_probes = ends - np.diff(lengths_to_offsets(sides)[cell_offsets]) - 1
    two_sided = last_probes < ends - 1
    label_codes = np.unique(labels, return_inverse=True)[1]
    component_ids = np.unique(
        offsets_to_segment_ids(cell_offsets) << 32 | label_codes, return_inverse=True
    )[1]

    active = probes <= last_probes
    while active.any():
        probes, last_probes, ends, two_sided = (
            values[active] for values in (probes, last_probes, ends, two_sided)
        )
        starts = np.where(two_sided, last_probes, probes) + 1
        left = np.repeat(probes, ends - starts)
        right = ranges(starts, ends - starts)
        disconnected = component_ids[left] != component_ids[right]
        left = left[disconnected]
        right = right[disconnected]
        matched = is_similar(left, right) if len(left) else np.zeros(0, bool)
        if matched.any():
            component_map = np.arange(len(component_ids))
            component_map[component_ids[right[matched]]] = component_ids[left[matched]]
            component_ids = component_map[component_ids]
        active = (probes < last_probes) & (two_sided | np.isin(probes, left[~matched]))
        probes = probes + 1

    min_labels = np.full(len(component_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, component_ids, labels)
    return min_labels[component_ids]
