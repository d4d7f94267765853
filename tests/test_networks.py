"""Test the graph jobs against reference implementations of standard algorithms."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr
from support import FRIDAY_EVENING, make_df, collect_rows, select, make_trip, make_zone

from cabtrace import schemas
from cabtrace.operators import components
from cabtrace.operators.components import connected_components
from cabtrace.plans import capacity, districts, network
from cabtrace.queries import trip_reports
from cabtrace.queries.folder import DataFolder

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])


def count_trips_by_route(data_dir: str) -> Counter:
    rows = select(
        data_dir, "SELECT pulocationid, dolocationid FROM known_history"
    ).to_pylist()
    return Counter(tuple(row.values()) for row in rows)


def make_trips_and_zones(spark, routes: list[tuple[int, int, int]]):
    """Build trip and zone DataFrames from (origin, destination, duration in seconds) tuples."""
    trips = [
        make_trip(n, seconds, pulocationid=a, dolocationid=b)
        for n, (a, b, seconds) in enumerate(routes)
    ]
    zones = [
        make_zone(n, n, None, f"Borough {n % 2}")
        for n in {n for route in routes for n in route[:2]}
    ]
    return make_df(spark, trips, schemas.TRIP), make_df(spark, zones, schemas.ZONE)


def assert_matches_pagerank(
    result_df, route_counts: Counter, damping: float = 0.85
) -> None:
    rows = collect_rows(result_df, "locationid")
    index_by_zone = {row["locationid"]: n for n, row in enumerate(rows)}
    adjacency = np.zeros((len(rows), len(rows)))
    for (a, b), count in route_counts.items():
        adjacency[index_by_zone[a], index_by_zone[b]] = count
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = damping * np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(rows)
    )
    scores = np.linalg.solve(
        np.eye(len(rows)) - transitions.T, np.full(len(rows), (1 - damping) / len(rows))
    )
    assert [row["score"] for row in rows] == pytest.approx(scores, rel=1e-8)
    assert [row["departures"] for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row["arrivals"] for row in rows] == adjacency.sum(axis=0).tolist()


@PARAMETRIZE_DATA_DIRS
def test_flow_rank_matches_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_pagerank(
        trip_reports.zone_flow_rank(spark, data_dir), count_trips_by_route(data_dir)
    )


def test_pagerank_handles_dangling_and_source_nodes(spark):
    routes = [
        (1, 2, 9),
        (1, 2, 9),
        (2, 1, 9),
        (2, 3, 9),
        (4, 4, 9),
        (4, 1, 9),
        (5, 3, 9),
    ]
    result_df = network.zone_pagerank(*make_trips_and_zones(spark, routes), damping=0.2)
    assert_matches_pagerank(
        result_df, Counter(route[:2] for route in routes), damping=0.2
    )


def floyd_warshall(edges: dict[tuple, int]) -> dict[tuple, tuple]:
    zones = sorted({n for pair in edges for n in pair})
    cost = np.full((len(zones), len(zones)), np.inf)
    for (a, b), seconds in edges.items():
        cost[zones.index(a), zones.index(b)] = seconds * 1_000 + 1
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return {
        (a, b): (*divmod(int(cost[i, j]), 1_000), edges.get((a, b)))
        for (i, a), (j, b) in product(enumerate(zones), repeat=2)
        if a != b and np.isfinite(cost[i, j])
    }


def collect_by_zone_pair(df) -> dict[tuple, tuple]:
    return {tuple(row[:2]): tuple(row[2:]) for row in df.collect()}


@PARAMETRIZE_DATA_DIRS
def test_travel_times_match_floyd_warshall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = select(
        data_dir,
        """SELECT pulocationid AS a, dolocationid AS b, quantile_disc(d, 0.5) AS seconds FROM known_history
           WHERE d > 0 AND pulocationid != dolocationid GROUP BY 1, 2 HAVING count(*) >= 3""",
    )
    expected = floyd_warshall(
        {(row["a"], row["b"]): row["seconds"] for row in edges.to_pylist()}
    )
    assert (
        collect_by_zone_pair(trip_reports.zone_travel_times(spark, data_dir))
        == expected
    )


def test_travel_times_handle_long_paths_and_break_ties_by_hop_count(spark):
    edges = {(n, n + 1): 10 for n in range(20)} | {
        (0, 2): 20,
        (0, 20): 500,
        (20, 18): 7,
    }
    routes = [(a, b, seconds) for (a, b), seconds in edges.items()] * 3 + [
        (5, 9, 1)
    ] * 2
    assert collect_by_zone_pair(
        network.shortest_travel_times(*make_trips_and_zones(spark, routes))
    ) == floyd_warshall(edges)


def assert_valid_communities(
    result_df, route_counts: Counter, boroughs: dict[int, str]
) -> float:
    rows = collect_rows(result_df, "locationid")
    zones = [row["locationid"] for row in rows]
    weights = np.zeros((len(zones), len(zones)))
    for (a, b), count in route_counts.items():
        if a != b:
            weights[zones.index(a), zones.index(b)] += count
    weights += weights.T
    strength = weights.sum(axis=1)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(strength, strength) / total_weight
    ) / total_weight

    def compute_modularity(labels: list) -> float:
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    labels = [row["community"] for row in rows]
    modularity = compute_modularity(labels)
    assert [row["strength"] for row in rows] == strength.tolist() and strength.min() > 0
    assert [row["modularity"] for row in rows] == pytest.approx(
        [modularity] * len(rows), abs=1e-9
    )
    assert all(label == zones[labels.index(label)] for label in labels)
    assert modularity >= compute_modularity([str(boroughs[n]) for n in zones]) - 1e-12
    for n, label in product(range(len(zones)), set(labels)):
        assert (
            compute_modularity([*labels[:n], label, *labels[n + 1 :]])
            <= modularity + 1e-8
        )
    return modularity


@PARAMETRIZE_DATA_DIRS
def test_communities_are_valid_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = collect_rows(DataFolder(spark, data_dir).zones, "feature_id")
    boroughs = {row["locationid"]: row["borough"] for row in reversed(features)}
    result_df = trip_reports.zone_communities(spark, data_dir)
    assert_valid_communities(result_df, count_trips_by_route(data_dir), boroughs)
    assert collect_rows(result_df, "locationid") == collect_rows(
        trip_reports.zone_communities(spark, data_dir), "locationid"
    )


def test_community_detection_finds_cliques_spanning_boroughs(spark):
    cliques = [
        (a, b, 9)
        for first in (0, 3)
        for a, b in product(range(first, first + 3), repeat=2)
    ]
    routes = [*cliques, (2, 3, 9)]
    result_df = districts.zone_communities(*make_trips_and_zones(spark, routes))
    assert_valid_communities(
        result_df, Counter(route[:2] for route in routes), {n: n % 2 for n in range(6)}
    )
    assert [row["community"] for row in collect_rows(result_df, "locationid")] == [
        0,
        0,
        0,
        3,
        3,
        3,
    ]


def test_converged_components_are_excluded_from_later_iterations(spark, monkeypatch):
    edge_counts = []

    def record_edge_counts(step):
        return lambda df, *args: edge_counts.append(df.count()) or step(df, *args)

    for name in ("_small_star", "_large_star"):
        monkeypatch.setattr(
            components, name, record_edge_counts(getattr(components, name))
        )
    edges_df = spark.range(1, 1_000).selectExpr(
        "id AS a", "IF(id < 8, id - 1, 7 + id % 2) AS b"
    )
    expected = [(n, 0 if n < 8 or n % 2 == 0 else 8) for n in range(1, 1_000) if n != 8]
    assert (
        sorted(map(tuple, connected_components(edges_df.filter("a != 8")).collect()))
        == expected
    )
    assert len(edge_counts) > 2 and sum(edge_counts) < 1_100


def test_connected_components_handles_long_paths_and_star_graph(spark):
    nodes = random.Random(1).sample(range(-5_000, 5_000), 900)
    paths = (nodes[:500], nodes[500:502], nodes[502:700])
    star = nodes[700:]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [
        (star[0], n) for n in star
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], "a bigint, b bigint"
    )
    expected = {
        n: min(component)
        for component in (*paths, star)
        for n in component
        if n != min(component)
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def reference_minimum_fleet_size(trips: list[dict], same_vendor: bool) -> int:
    """Return the trip count minus the size of a maximum bipartite matching, found by augmenting paths."""
    successors = [
        [
            n
            for n, next_trip in enumerate(trips)
            if next_trip["pulocationid"] == trip["dolocationid"]
            and 0 <= next_trip["pickup"] - trip["dropoff"] <= 1_800
            and (not same_vendor or next_trip["vendorid"] == trip["vendorid"])
        ]
        for trip in trips
    ]
    matching: dict[int, int] = {}

    def try_augment(trip_index: int, visited: set) -> bool:
        for successor in successors[trip_index]:
            if successor not in visited:
                visited.add(successor)
                if successor not in matching or try_augment(
                    matching[successor], visited
                ):
                    matching[successor] = trip_index
                    return True
        return False

    return len(trips) - sum(try_augment(n, set()) for n in range(len(trips)))


@PARAMETRIZE_DATA_DIRS
def test_minimum_fleet_size_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trips_by_day = defaultdict(list)
    query = """SELECT DISTINCT tpep_pickup_datetime::DATE AS day, vendorid, pickup, dropoff, pulocationid,
                      dolocationid FROM known_history WHERE d > 0"""
    for trip in select(data_dir, query).to_pylist():
        trips_by_day[trip["day"]].append(trip)
    expected = [
        (
            day,
            len(trips),
            reference_minimum_fleet_size(trips, False),
            reference_minimum_fleet_size(trips, True),
        )
        for day, trips in trips_by_day.items()
    ]
    assert sorted(
        map(tuple, trip_reports.minimum_fleet_size(spark, data_dir).collect())
    ) == sorted(expected)


def test_minimum_fleet_size_allows_idle_time_of_0_to_30_minutes_inclusive(spark):
    pickup_offsets = [0, 60, 1_920, 3_781]
    trips = [
        make_trip(n, 60, FRIDAY_EVENING + timedelta(seconds=n), dolocationid=1)
        for n in pickup_offsets
    ]
    fleet_df = capacity.minimum_fleet_size(
        make_df(spark, trips, schemas.TRIP),
        make_df(spark, [make_zone(1, 1, None)], schemas.ZONE),
    )
    assert fleet_df.first().vehicles == 2


def test_communities_merge_when_no_single_zone_move_improves_modularity(spark):
    # Each borough is half of a community, so modularity only improves if the whole borough moves.
    pairs = [(0, 2), (1, 3), (4, 6), (5, 7)]
    routes = [(a, b, 9) for a, b in pairs * 3] + [
        (a, b, 9) for a, b in [(0, 1), (2, 3), (4, 5), (6, 7)] * 2
    ]
    trips_df, zones_df = make_trips_and_zones(spark, routes)
    relabelled_zones_df = zones_df.withColumn(
        "borough", expr("CAST(locationid DIV 4 * 2 + locationid % 2 AS string)")
    )
    rows = collect_rows(
        districts.zone_communities(trips_df, relabelled_zones_df), "locationid"
    )
    assert [row["community"] for row in rows] == [0, 0, 0, 0, 4, 4, 4, 4]
