"""Synthetic dataset with a high proportion of edge cases.

Values are drawn from small pools so that ties, duplicates and boundary values occur far more often
than in real data. The malformed JSON is intentional.
"""

import json
import math
import random
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

from support import (
    TABLE_SCHEMAS,
    box,
    multipolygon,
    polygon,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import schemas

WEST, SOUTH = -44.06, 40.64
EVENING_MS = 1_749_247_200_000

_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    0.0,
    -10.0,
    -10.0,
    5_000.0,
    *[10.0, 10.0, 12.35, 20.0, 40.0] * 3,
]
_OUTLIER_COORDINATES = [
    (None, None),
    (40.65, None),
    (math.nan, WEST),
    (999.0, -999.0),
    (0.0, 0.0),
    (WEST, SOUTH),
    (90.0, 10.0),
    (89.9999, -170.0),
    (10.0, 180.0),
    (10.0, -179.9998),
    (-85.0, -180.0),
    (40.65, math.inf),
]


def _grid_box(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    """Build a rectangle from offsets relative to (WEST, SOUTH), in hundredths of a degree."""
    return box(
        WEST + west / 100, SOUTH + south / 100, WEST + east / 100, SOUTH + north / 100
    )


def zones() -> list[dict]:
    triangle = [
        [WEST + 0.0213, SOUTH + 0.021],
        [WEST + 0.047, SOUTH + 0.023],
        [WEST + 0.031, SOUTH + 0.0437],
    ]
    return [
        make_zone(
            9, 1, polygon(_grid_box(0, 0, 2.01, 2.03), _grid_box(0.5, 0.5, 1.13, 1.21))
        ),
        make_zone(2, 2, polygon(_grid_box(2.01, 0, 4.07, 2.03)[::-1]), "north "),
        make_zone(
            3,
            2,
            multipolygon([_grid_box(0, 3, 1, 4.11)], [_grid_box(5, 0, 6.3, 1)]),
            "South",
        ),
        make_zone(4, 3, polygon([*triangle, triangle[0]]), None),
        make_zone(5, 4, polygon(_grid_box(0.6, 0.6, 1.01, 1.07)), "Süd"),
        make_zone(6, 0, polygon(_grid_box(3.3, 1.1, 4.9, 2.7))),
        make_zone(7, 5, None),
        make_zone(8, 6, polygon(_grid_box(1, 1, 1, 2))),
        make_zone(1, None, polygon(_grid_box(0, 0, 7, 7))),
        make_zone(10, 7, '{"type": "Polygon", "coordinates": [[[1, 2], [3'),
        make_zone(11, 8, '{"type": "Point", "coordinates": [1, 2]}'),
    ]


def zone_files() -> list[dict]:
    def make_feature(
        properties, geometry: str | None = polygon(_grid_box(0, 0, 1, 1))
    ) -> dict:
        return {
            "type": "Feature",
            "properties": properties,
            "geometry": json.loads(geometry or "null"),
        }

    def make_collection(*features) -> str:
        return json.dumps({"features": features, "type": "FeatureCollection"})

    location_ids = [1, "2", "007", -3, "-3", 1.5, 2**31, "n/a", None, True, " 4", [4]]
    valid_geojson = make_collection(
        make_feature({"LocationID": 3, "zone": "Älvé", "borough": 7}),
        make_feature({"LocationID": 3}),
    )
    contents = [
        make_collection(
            *(
                make_feature({"LocationID": value, "zone": f"z{value}"})
                for value in location_ids
            )
        ),
        make_collection(
            make_feature({"locationid": 4}),
            make_feature(None, None),
            None,
            5,
            make_feature([1]),
            make_feature({"LocationID": 1}, zones()[2]["geometry"]),
        ),
        valid_geojson,
        make_collection(
            make_feature({"LocationID": 3, "borough": "Late"}, zones()[10]["geometry"])
        ),
        valid_geojson[:-1],
        valid_geojson + "{}",
        f"[{valid_geojson}]",
        valid_geojson.replace("FeatureCollection", "featurecollection"),
        make_collection(),
        "",
        None,
    ]
    received_days = [3, 3, 2, 1, *[9] * 7]
    return [
        {
            "file_id": i,
            "file_name": f"{i}.geojson",
            "received_at": datetime(2025, 6, day),
            "content": content,
        }
        for i, (day, content) in enumerate(zip(received_days, contents))
    ]


def trips(rng: random.Random, count: int) -> list[dict]:
    start_times = [
        datetime(2025, 5, 2, 22, 2, 30),
        datetime(2025, 5, 2, 23, 57),
        datetime(2025, 5, 9, 21, 59),
        datetime(2025, 3, 9, 1, 58),
        datetime(2025, 11, 2, 0, 58),
        datetime(2025, 4, 30, 23, 59),
        datetime(1969, 12, 31, 23, 58),
    ]
    durations_seconds = [
        None,
        -30,
        0,
        0.2,
        1,
        14,
        59,
        60,
        61,
        *[299, 300, 301, 420, 600] * 3,
        1_800,
        3_600,
    ]
    location_ids = [None, 99, 0, 3, 4, 5, 6, *[1, 2] * 6]
    rows = []
    for _ in range(count):
        pickup_time = rng.choice(start_times) + timedelta(
            seconds=rng.choice([0, 0, 0.9, 1, 60, 300, 301, 600, 2_100, 2_101])
        )
        rows.append(
            make_trip(
                0,
                rng.choice(durations_seconds),
                None if rng.random() < 0.03 else pickup_time,
                vendorid=rng.choice([None, 1, 1, 2]),
                pulocationid=rng.choice(location_ids),
                dolocationid=rng.choice(location_ids),
                fare_amount=rng.choice(_AMOUNTS),
                tip_amount=rng.choice([None, math.nan, -1.0, 0.0, 0.0, 2.0, 2.0, 2.47]),
                trip_distance=rng.choice(
                    [None, math.nan, -1.0, 0.0, 1.2, 1.2, 3.5, 1e300]
                ),
                store_and_fwd_flag=rng.choice([None, "N", "n"]),
            )
        )
    rows += [
        make_trip(0, duration, start_times[0])
        for duration in (21_600, 21_601, 86_399, 86_400, 175_000)
    ]
    rows += [
        {**row, "fare_amount": -row["fare_amount"]}
        for row in rng.sample(rows, 40) * 2
        if row["fare_amount"]
    ]
    rows += (
        rng.sample(rows, 40)
        + [make_trip(0, 30), make_trip(0, 30, fare_amount=-10.0), make_trip(0, 30)] * 30
    )
    trip_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [{**row, "trip_id": trip_id} for row, trip_id in zip(rows, trip_ids)]


def generate_ride_events(rng: random.Random, start_seconds: list[int]) -> list[dict]:
    """Generate GPS events with zone crossings, stops, jumps, time gaps and colliding vendors and amounts."""
    rows = []
    for _ in range(45):
        epoch_second = rng.choice(start_seconds) + rng.choice([0, 0, 3, 40])
        lat = SOUTH + rng.random() * 0.045
        lon = WEST + rng.random() * 0.06
        step_degrees = rng.choice([0.0, 1e-4, -2e-4, 3e-4, 2e-3])
        fare = rng.choice(_AMOUNTS)
        tip = rng.choice([None, 0.0, 2.0])
        ride = {
            "vendor_id": rng.choice([None, 1, 2]),
            "fare_amount": fare,
            "tip_amount": tip,
        }
        profit = None if None in (fare, tip) else fare + tip
        for i in range(rng.choice([1, 20, 70, 90])):
            epoch_second += rng.choice([1] * 40 + [0, 2, 30, 31, 61])
            coords = (
                rng.choice(_OUTLIER_COORDINATES)
                if rng.random() < 0.06
                else (lat + i * step_degrees / 3, lon + i * step_degrees)
            )
            reported_profit = profit if rng.random() > 0.02 else rng.choice([None, 1.0])
            rows.append(
                {
                    **ride,
                    "second": epoch_second,
                    "lat": coords[0],
                    "lon": coords[1],
                    "total_profit": reported_profit,
                }
            )
    concurrent_outliers = [
        {**rows[0], "second": start_seconds[0], "lat": y, "lon": x}
        for y, x in _OUTLIER_COORDINATES
    ]
    return rows + concurrent_outliers


def pings(rng: random.Random) -> list[dict]:
    friday_seconds = EVENING_MS // 1_000 - 7 * 86_400
    rows = []
    start_seconds = [
        friday_seconds + 150,
        friday_seconds + 150,
        friday_seconds - 30,
        friday_seconds + 7_170,
        friday_seconds - 86_400,
        -40,
    ]
    for row in generate_ride_events(rng, start_seconds):
        event_time = datetime(1970, 1, 1) + timedelta(seconds=row["second"])
        time_fields = {
            "hour": event_time.hour,
            "minute": event_time.minute,
            "second": event_time.second,
            "day_of_week": 6,
        }
        if rng.random() < 0.04:
            time_fields |= rng.choice(
                [
                    {"hour": 25},
                    {"second": 60},
                    {"second": -1},
                    {"day_of_week": 0},
                    {"day_of_week": 7},
                ]
            )
        rows.append(
            {
                **row,
                **time_fields,
                "timestamp": event_time,
                "microsecond": rng.choice([0, 17, 999_999, 1_000_000]),
            }
        )
    return rows + rng.sample(rows, 50) + [rows[0]] * 200


def positions(rng: random.Random) -> list[dict]:
    evening_seconds = EVENING_MS // 1_000
    start_seconds = [
        evening_seconds - 20,
        evening_seconds - 20,
        evening_seconds + 270,
        evening_seconds + 880,
        evening_seconds - 86_400,
        evening_seconds - 5 * 86_400,
        -50,
    ]
    rows = [
        {**row, "timestamp": row["second"] * 1_000 + rng.choice([0, 0, 500, 999])}
        for row in generate_ride_events(rng, start_seconds)
    ]
    rows += [
        {**rows[0], "timestamp": 1_748_908_800_000 + offset_ms}
        for offset_ms in (-1, 0, 60_000, 120_001)
    ]
    return rows + rng.sample(rows, 50) + [rows[1]] * 200


INVALID_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{oops",
    '[{"timestamp": 1}]',
    '{"timestamp": 1',
    '{"timestamp": 1}}',
    '{"timestamp": 1} {"timestamp": 2}',
    '{"timestamp": 1}]',
    '{"timestamp": 1,}',
    "{'timestamp': 1}",
    "{timestamp: 1}",
    '{"timestamp": 01}',
    '{"timestamp": NaN}',
    '{"timestamp": 1, "other": -Infinity}',
    '{"timestamp": 1, "note": "a\ttab"}',
    "{}",
    '{"Timestamp": 1}',
    '{"timestamp": null}',
    '{"timestamp": "1"}',
    '{"timestamp": -0.5}',
    '{"timestamp": 4102444800000}',
    '{"timestamp": true}',
    '{"device": {"timestamp": 1}}',
    '{"timestamp": "x", "lat": "x"}',
    '{"timestamp": 1, "lat": "1.5"}',
    '{"timestamp": 1, "lat": ""}',
    '{"timestamp": 1, "lon": [1]}',
    '{"timestamp": 1, "fare_amount": {"amount": 1}}',
    '{"timestamp": 1, "tip_amount": false}',
    '{"timestamp": 1, "vendor_id": 1.0}',
    '{"timestamp": 1, "vendor_id": 2147483648}',
    '{"timestamp": 1, "day_of_week": 6e0}',
]
EDGE_CASE_MESSAGES = [
    '{"timestamp": 0}',
    ' {\n"timestamp" : 4102444799999.9 }\r\n',
    '{"lat": 1e1, "timestamp": 1.7492472E12}',
    '{"timestamp": 1749247200000, "vendor_id": -2147483648, "lat": null, "LAT": "x", "lon": 12}',
    '{"timestamp": 5.5, "note": "\\"lat\\": NaN, }", "device": {"lat": "x", "cells": [{}, 2]}}',
]


def messages(rng: random.Random) -> list[dict]:
    evening_seconds = EVENING_MS // 1_000
    events = []
    start_seconds = [
        evening_seconds - 40,
        evening_seconds + 20,
        evening_seconds + 20,
        evening_seconds + 3_560,
        evening_seconds + 7_150,
        90_000,
    ]
    for row in generate_ride_events(rng, start_seconds):
        row["timestamp"] = row.pop("second") * 1_000 + rng.choice([0, 0, 0.75, 999.999])
        field_names = [
            "vendor_id",
            "timestamp",
            "lat",
            "lon",
            "day_of_week",
            "fare_amount",
            "tip_amount",
            "total_profit",
        ]
        if rng.random() < 0.1:
            rng.shuffle(field_names)
        payload = json.dumps({name: row.get(name, 6) for name in field_names})
        events += [(row["timestamp"], payload)] * rng.choice([1, 1, 1, 2])
    events.sort(
        key=lambda event: event[0] + rng.choice([0, 0, 0, 5_000, 61_000, 4_000_000])
    )
    for payload in INVALID_MESSAGES + EDGE_CASE_MESSAGES * 2:
        events.insert(rng.randrange(len(events)), (EVENING_MS, payload))
    offsets, rows = {0: 0, 1: 131_000, 7: 2**40}, []
    for event_ms, payload in events:
        partition = rng.choice([0, 1, 1, 7])
        offsets[partition] += rng.choice([1] * 60 + [2, 5, 200_000])
        sent_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=int(event_ms) + rng.choice([-1, 0, 1_500, 1_500, 70_000])
        )
        rows.append(
            {
                "partition_id": partition,
                "message_offset": offsets[partition],
                "sent_at": sent_at,
                "value": payload,
            }
        )
    return rows


def served_positions(rng: random.Random, records: list[dict]) -> list[dict]:
    """Simulate a faulty consumer that drops some parseable messages and duplicates others."""
    rows = []
    for record in records:
        with suppress(
            AttributeError, TypeError, ValueError, OverflowError, RecursionError
        ):
            fields = json.loads(record["value"])
            row = {
                name: None if fields.get(name) is None else float(fields[name])
                for name in schemas.POSITION.names
            }
            if 0 <= row["timestamp"] < 2**42:
                rows += [row | {"timestamp": int(row["timestamp"])}] * rng.choice(
                    [0, 1, 1, 1, 2]
                )
    return rows


def export_runs() -> list[dict]:
    base_time = datetime(2025, 6, 6, 22, 3)
    offsets_seconds = [0, 17, 59.999, 60, -60, 7 * 86_400, 86_400, -180, 7_030]
    launch_times = [
        base_time + timedelta(seconds=offset) for offset in offsets_seconds
    ] + [None]
    return [
        {"run_id": i, "launched_at": launched_at, "attempt": 1}
        for i, launched_at in enumerate(launch_times)
    ]


def write_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    trip_history = trips(rng, 500)
    monthly_trips = trips(rng, 120) + [
        {**row, "trip_id": i} for i, row in enumerate(trip_history[:30])
    ]
    tables = {
        "trips": monthly_trips,
        "trip_history": trip_history,
        "zones": zones(),
        "zone_files": zone_files(),
        "pings": pings(rng),
        "export_runs": export_runs(),
        "gps_messages": messages(rng),
        "gps_positions": positions(rng),
    }
    tables["served_positions"] = (
        served_positions(rng, tables["gps_messages"]) + tables["gps_positions"][::9]
    )
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)
