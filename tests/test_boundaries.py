"""Test reports on boundary values against hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest
from support import (
    FRIDAY_EVENING,
    box,
    make_df,
    polygon,
    collect_rows,
    make_trip,
    make_zone,
)

from cabtrace import schemas
from cabtrace.plans import availability, capacity, feed_health, revenue, tracks

# One degree of a great circle on a sphere of radius 6,371 km.
METRES_PER_DEGREE = 111_194.926_644_558_73
MIDNIGHT = datetime(2025, 5, 3, tzinfo=UTC)
ZONES = [
    make_zone(1, 1, polygon(box(-1, -1, 1, 1))),
    make_zone(2, 2, polygon(box(1, -1, 3, 1)), None),
]


def values(df, *sort_columns):
    return [tuple(row.values()) for row in collect_rows(df, *sort_columns)]


def at(offset_seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=offset_seconds)


def pings(spark, rows):
    """Build pings with null tips from (seconds after midnight, vendor ID, lat, lon) tuples."""
    common_fields = {"day_of_week": 6, "fare_amount": 10.0}
    records = [
        {"timestamp": at(s), "vendor_id": v, "lat": lat, "lon": lon, **common_fields}
        for s, v, lat, lon in rows
    ]
    return make_df(spark, records, schemas.PING)


def positions(spark, rows):
    return make_df(
        spark,
        [{"timestamp": ms, "lat": lat, "lon": lon} for ms, lat, lon in rows],
        schemas.POSITION,
    )


def test_finds_feed_gaps_over_one_minute_within_and_across_days(spark):
    timestamps = [
        -1,
        59_999,
        59_999,
        120_000,
        86_340_000,
        86_400_000,
        86_460_001,
        3 * 86_400_000,
    ]
    assert values(
        feed_health.feed_gaps(
            positions(spark, [(ms, None, None) for ms in timestamps])
        ),
        "last_seen_ms",
    ) == [
        (59_999, 120_000, 60_001, 1),
        (120_000, 86_340_000, 86_220_000, 1_436),
        (86_400_000, 86_460_001, 60_001, 0),
        (86_460_001, 259_200_000, 172_739_999, 2_878),
    ]


def test_poolable_trips_match_within_five_minutes_and_break_ties_by_lowest_id(spark):
    offsets = {9: 0, 5: 300.9, 3: 600, 4: 901, 6: 3_450, 7: 3_750, 8: 3_750}
    trips = [
        make_trip(n, pickup=FRIDAY_EVENING + timedelta(seconds=offset))
        for n, offset in offsets.items()
    ]
    trips += [
        make_trip(1, fare_amount=-10.0),
        make_trip(2, dolocationid=1),
        make_trip(10, dolocationid=None),
        make_trip(11, dolocationid=None),
    ]
    result = capacity.poolable_trips(
        make_df(spark, trips, schemas.TRIP), make_df(spark, ZONES, schemas.ZONE)
    )
    assert values(result, "trip_id") == [
        (3, 1, 5, 300),
        (5, 2, 3, 300),
        (6, 2, 7, 300),
        (7, 2, 8, 0),
        (8, 2, 7, 0),
        (9, 1, 5, 300),
    ]


def test_track_spans_midnight_and_splits_on_one_missing_second(spark):
    rows = [
        (-1, None, 0.0, 0.0),
        (0, None, 0.0, 0.0),
        (0, None, 0.0, 0.0),
        (0, None, 0.5, 0.0),
        (1, None, None, 0.0),
    ]
    result = tracks.rebuild_tracks(
        pings(spark, [*rows, (3, None, 91.0, 0.0), (2, 4, 0.0, 0.0)])
    )
    assert values(result, "start_time") == [
        (None, 6, 10.0, None, at(-1), at(1), 5, 2, None),
        (4, 6, 10.0, None, at(2), at(2), 1, 1, None),
        (None, 6, 10.0, None, at(3), at(3), 1, 0, None),
    ]


def test_speed_grid_assigns_segments_to_start_hour_and_cell(spark):
    metres = {-1: 0, 0: 41, 1: 83, 3: 90, 4: 91}
    rows = [
        (second, 1, north / METRES_PER_DEGREE, -1e-9)
        for second, north in metres.items()
    ] + [(4, 1, 5.0, 5.0)]
    expected_kmh = pytest.approx(147.6)
    assert values(tracks.speed_grid(pings(spark, rows)), "hour") == [
        (-1, 0, 0, 1, 1, None, None),
        (-1, 0, 23, 1, 0, expected_kmh, expected_kmh),
    ]


def test_zone_transitions_require_different_zones_in_consecutive_seconds(spark):
    transition_rows = [
        (second, vendor, 0.0, lon)
        for vendor in (None, 7)
        for second, lon in ((-1, 0.5), (0, 1.5))
    ]
    other_rows = [
        (1, 7, 0.0, 0.5),
        (2, 7, 0.0, 9.0),
        (3, 7, 0.0, 1.5),
        (5, 7, 0.0, 0.5),
    ]
    result = tracks.zone_transitions(
        pings(spark, transition_rows + other_rows), make_df(spark, ZONES, schemas.ZONE)
    )
    assert values(result, "from_locationid") == [
        (1, 2, 2, 1, at(0), at(0)),
        (2, 1, 1, 1, at(1), at(1)),
    ]


def test_watermark_loss_counts_only_messages_beyond_allowed_lateness(spark):
    # (partition, offset, event time). The fourth row is excluded because its event time is after sent_at.
    rows = [
        (0, 1, 100_000),
        (0, 2, 95_000),
        (0, 10**6, 94_999),
        (0, 3, 4 * 10**12),
        (1, 5, 0),
        (0, 4, 100_000),
    ]
    records = [
        {
            "partition_id": p,
            "message_offset": offset,
            "sent_at": MIDNIGHT,
            "value": f'{{"timestamp": {ms}}}',
        }
        for p, offset, ms in rows
    ]
    result = feed_health.compute_watermark_loss(
        make_df(spark, records, schemas.TOPIC_RECORD), (0, 5, 30)
    )
    assert values(result, "allowance_seconds") == [
        (0, 5, 2, 0.4),
        (5, 5, 1, 0.2),
        (30, 5, 0, 0.0),
    ]


def test_nearest_taxis_breaks_ties_by_coordinates_and_respects_radius(spark):
    step = 2.0**-10
    inside = 2_999.9 / METRES_PER_DEGREE
    outside = 3_000.1 / METRES_PER_DEGREE
    rows = [
        (300_999, step, 0.0),
        (300_000, -step, 0.0),
        (300_001, -step, 0.0),
        (301_000, 0.0, 0.0),
    ]
    rows += [(600_000, inside, 0.0), (600_000, outside, 0.0)]
    result = availability.nearest_taxis(
        positions(spark, rows), make_df(spark, ZONES, schemas.ZONE)
    )
    assert values(result, "snapshot_ms", "rank") == [
        (300_000, 1, 1, -step, 0.0, pytest.approx(108.588_8)),
        (300_000, 1, 2, step, 0.0, pytest.approx(108.588_8)),
        (600_000, 1, 1, inside, 0.0, pytest.approx(2_999.9)),
    ]


def test_crowding_requires_neighbour_within_fifty_metres_in_same_second(spark):
    observations = [
        (0, 0),
        (999, 49.99),
        (500, 100),
        (1_000, 100),
        (60_000, 0),
        (60_001, 0),
    ]
    result = availability.taxi_crowding(
        positions(
            spark, [(ms, north / METRES_PER_DEGREE, 0.0) for ms, north in observations]
        )
    )
    assert values(result, "minute_ms") == [(0, 4, 2, 0.5), (60_000, 1, 0, 0.0)]


def test_profit_is_prorated_across_hours_driven(spark):
    pickup = FRIDAY_EVENING - timedelta(seconds=1)
    trips = [
        make_trip(1, 5, pickup, vendorid=None),
        make_trip(2, 1, pickup, vendorid=None, fare_amount=-10.0),
        make_trip(3, 0),
    ]
    assert values(
        revenue.revenue_by_hour_driven(make_df(spark, trips, schemas.TRIP)),
        "hour_start",
    ) == [
        (None, datetime(2025, 5, 2, 20), 2, 2, 2.5, 7.5),
        (None, datetime(2025, 5, 2, 21), 1, 4, 10.0, 0.0),
    ]


def test_revenue_rollup_handles_null_amounts_and_boroughs(spark):
    month_start = datetime(2025, 5, 1)
    trips = [
        make_trip(1, pickup=month_start - timedelta(microseconds=1)),
        make_trip(2, pickup=month_start, pulocationid=2, tip_amount=None),
        make_trip(3, pulocationid=9),
    ]
    result = revenue.revenue_rollup(
        make_df(spark, trips, schemas.TRIP), make_df(spark, ZONES, schemas.ZONE)
    )
    assert values(result, "level", "month") == [
        ("borough", "2025-04", "North", None, 1, 10.0, 2.5, 12.5),
        ("borough", "2025-05", "(none)", None, 1, 10.0, None, None),
        ("month", "2025-04", None, None, 1, 10.0, 2.5, 12.5),
        ("month", "2025-05", None, None, 1, 10.0, None, None),
        ("total", None, None, None, 2, 20.0, 2.5, 12.5),
        ("zone", "2025-04", "North", 1, 1, 10.0, 2.5, 12.5),
        ("zone", "2025-05", "(none)", 2, 1, 10.0, None, None),
    ]
