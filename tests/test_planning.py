"""Test drift, gridded demand, fleet rebalancing and track archiving against reference computations."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from support import (
    box,
    make_df,
    multipolygon,
    polygon,
    collect_rows,
    select,
    make_trip,
    make_zone,
)

from cabtrace import schemas
from cabtrace.functions.geo import METRES_PER_DEGREE
from cabtrace.plans import demand_grid, drift, empty_moves, track_archive
from cabtrace.queries import trip_reports, upkeep

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])

DERIVED_COLUMN_SQL = {
    "duration": "floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))",
    "pickup_hour": "hour(tpep_pickup_datetime)",
}


@PARAMETRIZE_DATA_DIRS
def test_drift_matches_reference_psi(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns_sql = ", ".join(
        f"{DERIVED_COLUMN_SQL.get(name, name)} AS {name}"
        for name in drift.NUMERIC_FEATURES + drift.CATEGORICAL_FEATURES
    )
    tables = [
        select(data_dir, f"SELECT {columns_sql} FROM {name}").to_pydict()
        for name in ("trips", "trip_history")
    ]
    rows = collect_rows(upkeep.monthly_file_drift(spark, data_dir))
    assert len(rows) == 20
    for row in rows:
        current, baseline = (table[row["feature"]] for table in tables)
        if row["feature"] in drift.NUMERIC_FEATURES:
            current, baseline = (
                [v if v is not None and math.isfinite(v) else None for v in sample]
                for sample in (current, baseline)
            )
            sorted_baseline = sorted(value for value in baseline if value is not None)
            bin_edges = [
                sorted_baseline[-(-k * len(sorted_baseline) // 10) - 1]
                for k in range(1, 10)
                if sorted_baseline
            ]
            current, baseline = (
                [
                    v if v is None else sum(edge < v for edge in bin_edges)
                    for v in sample
                ]
                for sample in (current, baseline)
            )
        histograms, bins = (Counter(current), Counter(baseline)), {*current, *baseline}
        proportions = [
            [(hist[b] + 0.5) / (hist.total() + 0.5 * len(bins)) for hist in histograms]
            for b in bins
        ]
        psi = pytest.approx(sum((a - b) * math.log(a / b) for a, b in proportions))
        assert tuple(row.values())[1:] == (
            len(bins),
            histograms[0][None],
            histograms[1][None],
            psi,
        )


def test_grid_demand_is_area_weighted(spark):
    triangle = [[0, 0], [2, 0], [0, 2], [0, 0]]
    geometry_with_hole = multipolygon(
        [box(-2, 0, 0, 1), box(-0.75, 0.25, -0.25, 0.75)], [box(0, 0, 0.5, 0.5)]
    )
    zones_df = make_df(
        spark,
        [
            make_zone(1, 1, polygon(triangle)),
            make_zone(2, 2, geometry_with_hole),
            make_zone(3, 3, None),
        ],
        schemas.ZONE,
    )
    trips_df = make_df(
        spark,
        [
            make_trip(1),
            make_trip(2, None, dolocationid=3),
            make_trip(3, pulocationid=None),
        ],
        schemas.TRIP,
    )
    actual = {
        (row.cell_x, row.cell_y): row[2:]
        for row in demand_grid.demand_on_grid(trips_df, zones_df, 1).collect()
    }
    expected = {
        (0, 0): (1, 0.25),
        (1, 0): (0.5, 0),
        (0, 1): (0.5, 0),
        (-2, 0): (0, 1),
        (-1, 0): (0, 0.75),
    }
    assert actual == {cell: pytest.approx(demand) for cell, demand in expected.items()}


def test_grid_preserves_total_demand(spark, sample_dir):
    count_query = (
        "SELECT count(*) FROM trip_history WHERE {} IN (SELECT locationid FROM centres)"
    )
    expected = [
        select(sample_dir, count_query.format(name))[0][0].as_py()
        for name in ("pulocationid", "dolocationid")
    ]
    totals_df = trip_reports.zone_demand_on_grid(spark, sample_dir).selectExpr(
        "sum(pickups)", "sum(dropoffs)"
    )
    assert list(totals_df.first()) == pytest.approx(expected)


SIDE = st.lists(st.integers(1, 2), min_size=1, max_size=4)


@settings(max_examples=100, deadline=None)
@given(SIDE, SIDE, st.integers(0, 1_000))
def test_min_cost_flow_matches_brute_force(supply, demand, seed):
    costs = (
        np.random.default_rng(seed)
        .integers(0, 9, (len(supply), len(demand)))
        .astype(float)
    )
    flow = empty_moves.solve_min_cost_flow(np.array(supply), np.array(demand), costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) <= supply).all()
        and (flow.sum(axis=0) <= demand).all()
    )
    unit_costs = np.repeat(np.repeat(costs, supply, axis=0), demand, axis=1)
    unit_costs = unit_costs if len(unit_costs) <= unit_costs.shape[1] else unit_costs.T
    assignments = np.array([*permutations(range(unit_costs.shape[1]), len(unit_costs))])
    assert (flow.sum(), (flow * costs).sum()) == (
        len(unit_costs),
        unit_costs[range(len(unit_costs)), assignments].sum(axis=1).min(),
    )


@PARAMETRIZE_DATA_DIRS
def test_fleet_rebalancing_matches_surplus_to_deficit_each_hour(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    known_zone_filter = "IN (SELECT locationid FROM centres)"
    trips = select(
        data_dir,
        f"""SELECT date_trunc('hour', tpep_pickup_datetime)::TIMESTAMP AS left_at, pulocationid,
                   date_trunc('hour', tpep_dropoff_datetime)::TIMESTAMP AS came_at, dolocationid
            FROM trip_history WHERE left_at IS NOT NULL AND came_at IS NOT NULL
                AND pulocationid {known_zone_filter} AND dolocationid {known_zone_filter}""",
    )
    balance_by_hour = defaultdict(Counter)
    for pickup_hour, origin, dropoff_hour, destination in zip(
        *trips.to_pydict().values()
    ):
        balance_by_hour[pickup_hour][origin] -= 1
        balance_by_hour[dropoff_hour][destination] += 1
    for move in collect_rows(trip_reports.plan_fleet_rebalancing(spark, data_dir)):
        balance = balance_by_hour[move["hour_start"]]
        balance[move["from_locationid"]] -= move["taxis"]
        balance[move["to_locationid"]] += move["taxis"]
        assert (
            move["taxis"] > 0
            and balance[move["from_locationid"]] >= 0 >= balance[move["to_locationid"]]
        )
    assert not any(+balance and -balance for balance in balance_by_hour.values())


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-8, 8), st.integers(-8, 8)), min_size=1, max_size=10)
)
def test_simplify_track_retains_fewest_points_within_tolerance(steps):
    coords_m = np.cumsum(steps, axis=0).astype(float)

    def is_within_tolerance(indices, tolerance):
        interpolated = np.column_stack(
            [
                np.interp(range(len(coords_m)), indices, axis[indices])
                for axis in coords_m.T
            ]
        )
        return np.linalg.norm(interpolated - coords_m, axis=1).max() <= tolerance

    indices = track_archive.simplify_track(*(coords_m / METRES_PER_DEGREE).T, 5.0)
    last = len(steps) - 1
    assert (indices[0], indices[-1]) == (0, last) and is_within_tolerance(indices, 5.0)
    assert len(indices) < 3 or not any(
        is_within_tolerance([0, *interior, last], 4.97)
        for interior in combinations(range(1, last), len(indices) - 3)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=12, max_size=60
    ),
    st.data(),
)
def test_interior_points_lower_bound_never_exceeds_retained_count(steps, data):
    coords_deg = np.cumsum(steps, axis=0) / METRES_PER_DEGREE
    first = data.draw(st.integers(0, 5))
    last = len(steps) - data.draw(st.integers(1, 5))
    interior = [
        index
        for index in track_archive.simplify_track(*coords_deg.T, 5.0)
        if first < index < last
    ]
    assert track_archive.interior_points_lower_bound(
        *coords_deg[first : last + 1].T, 5.0
    ) <= len(interior)


def test_blockwise_simplification_stays_within_3x_optimal_point_count(
    spark, tmp_path, monkeypatch
):
    time = np.arange(1_000.0)
    rng = np.random.default_rng(0)
    # The last track is a parked taxi. Its jitter is only within tolerance of a segment between its two noise-free points.
    jitter = np.where(np.isin(time, (3, 996)), 0, 4.8 * (-1) ** time)
    tracks_m = [
        (3 * time, 4 * time),
        (9 * np.minimum(time, 437), 9 * np.maximum(time, 437)),
        (9 * np.minimum(time, 400), 9 * np.maximum(time, 400)),
        (5 * time, (time / 130) ** 2),
        rng.normal(size=(2, 1_000)).cumsum(axis=1).cumsum(axis=1),
        rng.normal(scale=3, size=(2, 1_000)),
        (jitter, 0 * time),
    ]
    tracks = np.array(tracks_m) / METRES_PER_DEGREE
    start = datetime(2025, 5, 2, tzinfo=UTC)
    rows = [
        {
            "vendor_id": vendor,
            "timestamp": start + timedelta(seconds=second),
            "lat": lat,
            "lon": lon,
        }
        for vendor, track in enumerate(tracks)
        for second, (lat, lon) in enumerate(track.T.tolist())
    ]
    original_thin = track_archive._TrackSimplifier.thin
    vendors_by_block_size = {}

    def spy_thin(simplifier, df, block):
        vendors_by_block_size[block] = {row["vendor_id"] for row in df.collect()}
        return original_thin(simplifier, df, block)

    monkeypatch.setattr(track_archive._TrackSimplifier, "thin", spy_thin)
    archived_rows = collect_rows(
        track_archive.archive_tracks(
            make_df(spark, rows, schemas.PING), str(tmp_path), block=100
        )
    )
    counts = Counter(row["vendor_id"] for row in archived_rows)
    assert [counts[vendor] for vendor in range(3)] == [
        2,
        3,
        3,
    ] and vendors_by_block_size[800] == {6}
    assert sum(1 + row["dropped_after"] for row in archived_rows) == len(rows)
    for vendor, track in enumerate(tracks):
        assert counts[vendor] <= 3 * len(track_archive.simplify_track(*track, 5.0))


def test_archive_retains_corners_endpoints_and_timestamp_ties(
    spark, tmp_path, monkeypatch
):
    start = datetime(2025, 5, 2, 23, tzinfo=UTC)
    points = [
        (second, min(second, 5_000) / 10**4, max(second - 5_000, 0) / 10**4)
        for second in range(9_000)
    ]
    points += [points[7], (8_000, 1.0, 1.0), (9_001, 2.0, 2.0), (9_000, None, 2.0)]
    rows = [
        {"timestamp": start + timedelta(seconds=s), "lat": lat, "lon": lon}
        for s, lat, lon in points
    ]
    pings_df = make_df(spark, rows, schemas.PING)
    archived_rows = collect_rows(
        track_archive.archive_tracks(pings_df, str(tmp_path)), "timestamp", "lat"
    )
    actual = [
        ((row["timestamp"] - start).seconds, row["dropped_after"])
        for row in archived_rows
    ]
    assert actual == [
        (0, 4_999),
        (5_000, 2_998),
        (7_999, 0),
        (8_000, 0),
        (8_000, 0),
        (8_001, 997),
        (8_999, 0),
        (9_001, 0),
    ]

    original_redraw = track_archive.redraw
    monkeypatch.setattr(
        track_archive,
        "redraw",
        lambda archive_df: original_redraw(archive_df.filter("dropped_after != 997")),
    )
    with pytest.raises(track_archive.ArchiveToleranceError):
        track_archive.archive_tracks(pings_df, str(tmp_path))


@PARAMETRIZE_DATA_DIRS
def test_archive_accounts_for_every_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    select_clause = f"SELECT DISTINCT {', '.join(track_archive.GROUP)}, floor(epoch(timestamp)), lat, lon"
    rows = collect_rows(upkeep.compress_ping_tracks(spark, data_dir))
    assert sum(1 + row["dropped_after"] for row in rows) == len(
        select(data_dir, f"{select_clause} FROM valid_pings")
    )
