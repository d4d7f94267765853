"""Tests for linking positions into rides, checked against ground-truth ride IDs."""

import math
import random
from collections import Counter, defaultdict

import pytest
from support import assert_same_rows, make_df, collect_rows

from cabtrace import schemas
from cabtrace.plans.linking import link_positions, summarise_rides
from cabtrace.queries import position_reports
from cabtrace.queries.folder import DataFolder
from cabtrace.session import session_settings


def make_ride_pings(
    rng: random.Random,
    true_id: int,
    start_second: int,
    duration_seconds: int,
    turn: float = 0.0,
) -> list[dict]:
    """Generate pings for a fixed-fare ride. Store its true ID in total_profit, which linking ignores."""
    lat = 40.65 + rng.random() / 200
    lon = -44.0 + rng.random() / 200
    heading = rng.uniform(0, 2 * math.pi)
    step = rng.uniform(2e-5, 1.2e-4)
    rows = []
    for second in range(start_second, start_second + duration_seconds):
        heading += turn
        lat = lat + step * math.sin(heading)
        lon = lon + step * math.cos(heading)
        amounts = {
            "fare_amount": 9.8,
            "tip_amount": None,
            "total_profit": float(true_id),
        }
        rows.append(
            {
                "lat": lat,
                "lon": lon,
                "timestamp": second * 1_000 + rng.randrange(1_000),
                **amounts,
            }
        )
    return rows


def count_linked_pings(spark, rows: list[dict]) -> dict[float, Counter]:
    counts_by_true_id = defaultdict(Counter)
    for row in collect_rows(link_positions(make_df(spark, rows, schemas.POSITION))):
        counts_by_true_id[row["total_profit"]][row["ride_id"]] += 1
    return counts_by_true_id


def test_separates_concurrent_same_fare_rides_across_data_gaps(spark):
    rng = random.Random(2)
    rows = [
        row
        for n in range(40)
        for row in make_ride_pings(rng, n, rng.randrange(60), rng.randrange(500, 900))
    ]
    rows = [
        row
        for row in rows
        if row["timestamp"] // 60_000 not in (2, 5, 6) and rng.random() > 0.01
    ]
    counts_by_true_id = count_linked_pings(spark, rows + rng.sample(rows, 2_000))
    best_matches = [counts.most_common(1)[0] for counts in counts_by_true_id.values()]
    assert len({ride_id for ride_id, _ in best_matches} - {None}) == 40
    assert sum(count for _, count in best_matches) > 0.995 * (len(rows) + 2_000)


def test_links_curved_trajectories_and_leaves_outliers_unlinked(spark):
    rng = random.Random(4)
    curved_ride = make_ride_pings(rng, 1, 0, 700, turn=0.03)
    later_ride = make_ride_pings(rng, 2, 5_000, 2)
    outliers = [
        {"lat": None},
        {"lat": 999.0},
        {"lat": 0.0, "lon": 0.0},
        {"timestamp": 10**9},
    ]
    counts_by_true_id = count_linked_pings(
        spark,
        curved_ride
        + later_ride
        + [curved_ride[50] | outlier | {"total_profit": 0.0} for outlier in outliers],
    )
    assert counts_by_true_id[0.0] == {None: 4}
    assert [list(counts_by_true_id[n].values()) for n in (1.0, 2.0)] == [[700], [2]]
    assert len({*counts_by_true_id[1.0], *counts_by_true_id[2.0], None}) == 3


def test_preserves_all_rows_with_one_location_per_ride_per_second(spark, sample_dir):
    result = position_reports.link_positions_into_rides(spark, sample_dir)
    assert_same_rows(result.drop("ride_id"), DataFolder(spark, sample_dir).positions)
    linked = (
        result.toPandas()
        .dropna(subset="ride_id")
        .assign(second=lambda df: df.timestamp // 1_000)
    )
    assert (
        len(linked) > 0.97 * result.count()
        and len(linked) > 50 * linked.ride_id.nunique()
    )
    assert linked.groupby(["ride_id", "second"]).lat.nunique().max() == 1


def test_aggregates_ride_into_one_summary_row(spark):
    rows = [
        row | {"tip_amount": 2.0}
        for row in make_ride_pings(random.Random(6), 1, 0, 300)
    ]
    input_rows = rows[:100] + rows[160:] + rows[:5] + [rows[0] | {"lat": None}]
    (summary,) = collect_rows(
        summarise_rides(link_positions(make_df(spark, input_rows, schemas.POSITION)))
    )
    first, last = rows[0], rows[-1]
    north = last["lat"] - first["lat"]
    east = (last["lon"] - first["lon"]) * math.cos(math.radians(40.65))
    assert (summary["start_ms"], summary["end_ms"]) == (
        first["timestamp"],
        last["timestamp"],
    )
    assert (summary["positions"], summary["lost_seconds"], summary["total_profit"]) == (
        245,
        60,
        11.8,
    )
    assert summary["straight_metres"] == pytest.approx(
        math.hypot(north, east) * 111_195, rel=0.001
    )


def test_linking_is_independent_of_shuffle_partition_count(spark):
    rng = random.Random(8)
    rows = [
        row for true_id in range(12) for row in make_ride_pings(rng, true_id, 0, 300)
    ]
    positions = make_df(spark, rows, schemas.POSITION)
    results = []
    for num_partitions in ("1", "23"):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, settings):
            results.append(link_positions(positions).toArrow())
    assert_same_rows(*results)
    ping_counts = Counter(
        (row["total_profit"], row["ride_id"]) for row in results[0].to_pylist()
    )
    assert (
        len({ride_id for _, ride_id in ping_counts}) == 12
        and list(ping_counts.values()) == [300] * 12
    )
