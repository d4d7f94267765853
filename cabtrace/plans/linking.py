"""Reconstruct rides from the serving table's anonymous positions using motion continuity.

Fare and tip are constant within a ride but not unique to it, so positions are linked by motion:

1. Within a small grid cell and time block, positions that move smoothly over consecutive seconds
   form a *fragment*. This only requires sorting, which stays distributed even for skewed cells.
2. Each fragment's tail is extrapolated at its last velocity and linked to the fragment that starts
   at the predicted position: first over gaps of seconds, then over gaps of minutes. Only endpoints
   with the same fare and tip that extrapolate to the same place and time are compared.
3. Each connected component of the links is a ride.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    hypot,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    radians,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabtrace.functions.clock import MINUTE, SECOND_MS
from cabtrace.functions.draws import seeded_hash
from cabtrace.functions.geo import (
    METRES_PER_DEGREE,
    grid_cell,
    is_valid_position,
    haversine_metres,
)
from cabtrace.functions.numbers import floor_div, floor_to
from cabtrace.operators.components import connected_components
from cabtrace.operators.expand import explode_range, estimate_task_count
from cabtrace.operators.joins import join_salted
from cabtrace.operators.ordered import with_row_number
from cabtrace.operators.proximity import (
    CUBE_KEYS,
    cube_columns,
    explode_neighbour_cubes,
)
from cabtrace.sources.scratch import materialize

_MAX_METRES_PER_SECOND = 60.0

# Maximum change in a taxi's step (its displacement per second) between consecutive seconds.
_MAX_DEVIATION_METRES = 4.0

_CELLS_PER_DEGREE = 128
_BLOCK_SECONDS = 10 * MINUTE
_AXES = ("lat", "lon")
_STEP_COLUMNS = ("step_lat", "step_lon")


@dataclass(frozen=True)
class _LinkSearchConfig:
    """Settings to search ``seconds`` ahead, at multiples of ``tick``, for a fragment head within ``metres``.

    ``preference`` is the candidate sort order, using ``gap`` (elapsed time) and ``swerve`` (velocity change).
    """

    seconds: int
    tick: int
    metres: float
    preference: tuple[str, ...]


_SHORT_GAP_SEARCH = _LinkSearchConfig(4, 1, _MAX_METRES_PER_SECOND, ("gap", "swerve"))
_LONG_GAP_SEARCH = _LinkSearchConfig(15 * MINUTE, 15, 250.0, ("swerve", "gap"))


def link_positions(positions: DataFrame) -> DataFrame:
    """Add a ``ride_id`` to every row. Duplicate rows get the same ID.

    The ID is null for rows without a valid position and for unlinked rows, such as those with an
    incorrect timestamp or location. The result does not depend on how the rows are partitioned.
    """
    keyed = (
        positions.groupBy(*positions.columns)
        .agg(count("*").alias("copies"))
        .withColumn("money", seeded_hash(0, "fare_amount", "tip_amount"))
        .withColumn("at", floor_div("timestamp", SECOND_MS))
        .withColumn("sighting", seeded_hash(0, "money", "at", *_AXES))
    )
    keyed = materialize(keyed, "distinct-positions")
    observations = (
        keyed.filter(is_valid_position())
        .select("sighting", "money", "at", *_AXES)
        .distinct()
    )
    fragment_members = materialize(_with_fragments(observations), "fragment-members")
    fragments = materialize(_summarise_fragments(fragment_members), "fragments")

    short_gap_links = materialize(
        _find_mutual_best_links(fragments, fragments, _SHORT_GAP_SEARCH), "near-links"
    )
    long_gap_links = _find_mutual_best_links(
        *_find_unlinked_ends(fragments, short_gap_links), _LONG_GAP_SEARCH
    )
    links = materialize(short_gap_links.unionByName(long_gap_links), "links")

    linked_nodes = links.select(explode(array("a", "b")).alias("node"))
    ride_nodes = linked_nodes.union(
        fragments.filter("head_at < tail_at").select("fragment")
    ).distinct()
    rides = ride_nodes.join(connected_components(links), "node", "left").select(
        col("node").alias("fragment"), coalesce("root", "node").alias("ride_id")
    )
    labels = fragment_members.select("sighting", "fragment").join(rides, "fragment")
    # Duplicates were collapsed to a count to avoid hot keys, and are expanded again only after the join.
    labelled = keyed.join(labels, "sighting", "left").select(
        *positions.columns, "ride_id", "copies"
    )
    num_tasks = estimate_task_count(positions, lit(1))
    return explode_range(labelled, lit(0), "copies", "copy", num_tasks).drop(
        "copies", "copy"
    )


def summarise_rides(linked_positions: DataFrame) -> DataFrame:
    """Aggregate the output of `link_positions` to one row per ride, counting its fare and tip once.

    ``lost_seconds`` is the number of seconds with no position between the ride's start and end.
    """
    ride_positions = linked_positions.filter(isnotnull("ride_id")).withColumn(
        "at", floor_div("timestamp", SECOND_MS)
    )
    rides = ride_positions.groupBy("ride_id", "fare_amount", "tip_amount").agg(
        F.min("timestamp").alias("start_ms"),
        F.max("timestamp").alias("end_ms"),
        *(min_by(axis, "at").alias(f"start_{axis}") for axis in _AXES),
        *(max_by(axis, "at").alias(f"end_{axis}") for axis in _AXES),
        count("*").alias("positions"),
        (F.max("at") - F.min("at") + 1 - count_distinct("at")).alias("lost_seconds"),
    )
    return rides.withColumns(
        {
            "straight_metres": haversine_metres(
                "start_lat", "start_lon", "end_lat", "end_lon"
            ),
            "total_profit": col("fare_amount") + col("tip_amount"),
        }
    )


def _with_fragments(observations: DataFrame) -> DataFrame:
    """Add a ``fragment`` ID and each observation's displacement from the previous one in its fragment.

    When taxis with the same fare and tip share a cell, each second's positions are sorted and given a
    row number, ``lane``. If two taxis swap order, the discontinuity in their steps ends both fragments.
    """
    cell_key = xxhash64("money", *grid_cell(_CELLS_PER_DEGREE))
    keyed = observations.withColumns({"spot": cell_key, "place": struct(*_AXES)})
    numbered = with_row_number(keyed, ["spot", "at"], "place", "lane")

    # Each lane has at most one row per second, so the block length bounds this window even in dense cells.
    lane_window = Window.partitionBy(
        "spot", "lane", floor_div("at", _BLOCK_SECONDS)
    ).orderBy("at")
    is_consecutive = lag("at").over(lane_window) == col("at") - 1
    with_steps = numbered.withColumns(
        {
            step: when(is_consecutive, col(axis) - lag(axis).over(lane_window))
            for step, axis in zip(_STEP_COLUMNS, _AXES)
        }
    )

    def matches_adjacent_step(offset_fn) -> Column:
        deltas = (
            col(step) - offset_fn(step).over(lane_window) for step in _STEP_COLUMNS
        )
        return _step_length_metres(*deltas) <= _MAX_DEVIATION_METRES

    is_valid_speed = (
        _step_length_metres(*map(col, _STEP_COLUMNS)) <= _MAX_METRES_PER_SECOND
    )
    is_continuous = coalesce(
        is_valid_speed & (matches_adjacent_step(lag) | matches_adjacent_step(lead)),
        lit(False),
    )
    fragment_start_id = last(when(~col("continues"), col("sighting")), ignorenulls=True)
    return with_steps.withColumn("continues", is_continuous).select(
        *observations.columns,
        fragment_start_id.over(
            lane_window.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("fragment"),
        *(when(col("continues"), col(step)).alias(step) for step in _STEP_COLUMNS),
    )


def _summarise_fragments(fragment_members: DataFrame) -> DataFrame:
    """Return the time, position and velocity (degrees per second) at each fragment's ``head`` and ``tail``."""
    step_time = when(isnotnull(_STEP_COLUMNS[0]), col("at"))
    aggregations = []
    for endpoint, agg_fn, agg_by_fn in (
        ("head", F.min, min_by),
        ("tail", F.max, max_by),
    ):
        aggregations.append(agg_fn("at").alias(f"{endpoint}_at"))
        aggregations += [
            agg_by_fn(axis, "at").alias(f"{endpoint}_{axis}") for axis in _AXES
        ]
        aggregations += [
            agg_by_fn(step, step_time).alias(f"{endpoint}_{step}")
            for step in _STEP_COLUMNS
        ]
    return fragment_members.groupBy("money", "fragment").agg(*aggregations)


def _find_mutual_best_links(
    predecessors: DataFrame, successors: DataFrame, config: _LinkSearchConfig
) -> DataFrame:
    """Return links from fragment ``a`` to fragment ``b``, with their implied velocity, where each
    fragment is the other's best candidate."""
    gap = col("gap")
    steps = {
        step: expr(f"try_divide(head_{axis} - tail_{axis}, gap)")
        for step, axis in zip(_STEP_COLUMNS, _AXES)
    }
    deviations = (
        _step_length_metres(
            *(col(step) - col(f"{endpoint}_{step}") for step in _STEP_COLUMNS),
            lat="head_lat",
        )
        for endpoint in ("tail", "head")
    )
    # Two single-observation fragments have no velocity to compare, so they must be nearby and one second apart.
    deviation = coalesce(greatest(*deviations), when(gap == 1, _MAX_DEVIATION_METRES))
    speed = _step_length_metres(*map(col, _STEP_COLUMNS), lat="head_lat")
    candidates = (
        _find_candidate_pairs(predecessors, successors, config)
        .withColumn("gap", col("head_at") - col("tail_at"))
        .filter(gap > 0)
        .withColumns(steps)
        .filter(speed <= _MAX_METRES_PER_SECOND)
        .filter(
            (deviation <= 2 * _MAX_DEVIATION_METRES)
            & (deviation * gap <= config.metres)
        )
        .select(
            "a",
            "b",
            *_STEP_COLUMNS,
            gap,
            F.round(deviation, 1).alias("swerve"),
            speed.alias("speed"),
        )
    )
    sort_keys = [*config.preference, "speed", "a", "b"]
    ranks = {
        f"{side}_rank": row_number().over(Window.partitionBy(side).orderBy(*sort_keys))
        for side in "ab"
    }
    return (
        candidates.withColumns(ranks)
        .filter("a_rank = 1 AND b_rank = 1")
        .select("a", "b", *_STEP_COLUMNS)
    )


def _find_candidate_pairs(
    predecessors: DataFrame, successors: DataFrame, config: _LinkSearchConfig
) -> DataFrame:
    """Extrapolate tails forward and heads backward, and pair those that are close at the same tick."""
    first_tick, last_tick = (
        floor_to(col("tail_at") + offset, config.tick) for offset in (1, config.seconds)
    )
    ticks = explode(sequence(first_tick, last_tick, lit(config.tick)))
    tails = _extrapolate_endpoint(predecessors.withColumn("tick", ticks), "tail", "a")
    heads = _extrapolate_endpoint(
        successors.withColumn("tick", floor_to("head_at", config.tick)), "head", "b"
    )
    cube_size = 4 * config.metres
    head_cubes = explode_neighbour_cubes(heads, config.metres, cube_size).drop(*_AXES)
    tail_cubes = tails.withColumns(cube_columns(cube_size)).drop(*_AXES)
    return join_salted(
        tail_cubes, head_cubes, ["money", "tick", *CUBE_KEYS], "inner", ["a"]
    )


def _extrapolate_endpoint(
    fragments: DataFrame, endpoint: str, id_alias: str
) -> DataFrame:
    """Return one endpoint of each fragment, with ``lat`` and ``lon`` linearly extrapolated to ``tick``."""
    elapsed = col("tick") - col(f"{endpoint}_at")
    coordinates = (
        (
            col(f"{endpoint}_{axis}")
            + coalesce(f"{endpoint}_{step}", lit(0.0)) * elapsed
        ).alias(axis)
        for step, axis in zip(_STEP_COLUMNS, _AXES)
    )
    endpoint_columns = (
        column for column in fragments.columns if column.startswith(f"{endpoint}_")
    )
    return fragments.select(
        "money",
        "tick",
        col("fragment").alias(id_alias),
        *endpoint_columns,
        *coordinates,
    )


def _find_unlinked_ends(
    fragments: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments with no successor and those with no predecessor, where their velocity is known.

    A single-observation fragment has no velocity of its own, so it uses that of the link at its other end.
    """

    def find_unlinked(endpoint: str, link_key: str, opposite_key: str) -> DataFrame:
        unlinked = fragments.join(
            links.select(col(link_key).alias("fragment")), "fragment", "left_anti"
        )
        joined = unlinked.join(
            links.drop(link_key).withColumnRenamed(opposite_key, "fragment"),
            "fragment",
            "left",
        )
        steps = {
            f"{endpoint}_{step}": coalesce(f"{endpoint}_{step}", step)
            for step in _STEP_COLUMNS
        }
        return joined.withColumns(steps).dropna(subset=list(steps))

    return find_unlinked("tail", "a", "b"), find_unlinked("head", "b", "a")


def _step_length_metres(
    delta_lat: Column, delta_lon: Column, lat: str = "lat"
) -> Column:
    """Convert a small displacement in degrees to its length in metres."""
    return hypot(delta_lat, delta_lon * cos(radians(lat))) * METRES_PER_DEGREE
