"""Test densification of trips into pings."""

import json
import logging
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from support import (
    FRIDAY_EVENING,
    make_arrow_table,
    box,
    multipolygon,
    polygon,
    select,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import schemas
from cabtrace.operators.pings import slice_minute
from cabtrace.queries import steps
from cabtrace.sources.tables import read_trips, stream_trips
from cabtrace.sources.zone_files import read_zones

# Zones 1 and 2 are small enough that a trip from 1 to 2 runs from (0, 0) to (8, 4), to three decimal places.
ZONES = [
    make_zone(10, 1, polygon(box(0, 0, 1e-4, 1e-4))),
    make_zone(20, 2, multipolygon([box(8, 4, 8.0001, 4.0001)])),
    make_zone(30, 3, polygon(box(1, 1, 2, 2))),
    make_zone(31, 3, polygon(box(3, 3, 4, 4))),
    make_zone(40, 4, None),
]
CASES = {
    "normal": make_trip(1),
    "one second": make_trip(2, 1),
    "no duration": make_trip(3, 0),
    "negative": make_trip(4, -30),
    "no drop-off": make_trip(5, None),
    "no pickup": make_trip(6, pickup=None),
    "fractions": make_trip(7, 0.2, FRIDAY_EVENING + timedelta(seconds=0.9)),
    "midnight": make_trip(8, 4, datetime(2025, 5, 2, 23, 59, 58)),
    "two days": make_trip(9, 172_800),
    "clock change": make_trip(10, 3_720, datetime(2025, 3, 9, 1, 59)),
    "no tip": make_trip(11, tip_amount=None),
    "refund": make_trip(12, fare_amount=-10.0, tip_amount=0.0),
    "unknown zone": make_trip(13, pulocationid=99),
    "null zone": make_trip(14, dolocationid=None),
    "one end repeated": make_trip(15, 1, pulocationid=3),
    "both ends repeated": make_trip(16, 1, pulocationid=3, dolocationid=3),
    "no shape": make_trip(17, dolocationid=4),
    "before 1970": make_trip(18, 2, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    return (
        write_table(input_dir / "trips.parquet", list(CASES.values()), schemas.TRIP),
        write_table(input_dir / "zones.parquet", ZONES, schemas.ZONE),
    )


def _column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


@pytest.mark.parametrize("numbered", ["a.parquet", "z.parquet"])
def test_generated_ids_are_stable_across_mixed_schemas_paths_and_streaming(
    spark, tmp_path, numbered
):
    def collect_ids(df) -> list[int]:
        return sorted(row.trip_id for row in df.select("trip_id").collect())

    source_dir = tmp_path / "trips"
    copy_dir = tmp_path / "somewhere else" / "copy"
    for directory in (source_dir, copy_dir):
        directory.mkdir(parents=True)
        pq.write_table(
            make_arrow_table([make_trip(7)], schemas.TRIP), directory / numbered
        )
        pq.write_table(
            make_arrow_table([make_trip(None)] * 20, schemas.METER_RECORD),
            directory / "m.parquet",
        )
    trip_ids = collect_ids(read_trips(spark, str(source_dir)))
    assert (
        len(set(trip_ids)) == 21
        and 7 in trip_ids
        and trip_ids == collect_ids(read_trips(spark, str(copy_dir)))
    )
    assert set(trip_ids) - {7} == set(
        collect_ids(read_trips(spark, str(copy_dir / "m.parquet")))
    )
    writer = (
        stream_trips(spark, str(source_dir))
        .writeStream.format("memory")
        .queryName("arrived")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_ids(spark.table("arrived")) == trip_ids


def test_read_zones_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "zones.geojson").write_text(
        '{"type": "FeatureCollection", "features": ['
    )
    with pytest.raises(ValueError, match="FeatureCollection"):
        read_zones(spark, str(tmp_path / "zones.geojson"))
