"""Test the storage footprint of pings and messages."""

from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from support import (
    FRIDAY_EVENING,
    box,
    list_data_files,
    polygon,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import schemas
from cabtrace.plans import end_to_end
from cabtrace.queries import steps
from cabtrace.queries.folder import DataFolder
from cabtrace.streaming.batches import StreamConfig
from cabtrace.streaming.densify import densify_trip_stream

# Synthetic trips between two city blocks, with five distinct durations, all within one hour.
TRIPS = [
    make_trip(
        n,
        500 + 37 * (n % 5),
        FRIDAY_EVENING + timedelta(seconds=7 * n),
        fare_amount=5 + n / 10,
    )
    for n in range(300)
]
ZONES = [
    make_zone(1, 1, polygon(box(-73.99, 40.72, -73.98, 40.73))),
    make_zone(2, 2, polygon(box(-73.97, 40.75, -73.96, 40.76))),
]
PING_COUNT = sum(500 + 37 * (n % 5) for n in range(300))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> DataFolder:
    data_dir = tmp_path_factory.mktemp("rides")
    write_table(data_dir / "trips.parquet" / "part-0.parquet", TRIPS, schemas.TRIP)
    write_table(data_dir / "zones.parquet", ZONES, schemas.ZONE)
    return DataFolder(spark, str(data_dir))


def bytes_per_ping(directory: Path) -> float:
    return (
        sum((directory / name).stat().st_size for name in list_data_files(directory))
        / PING_COUNT
    )


def read_value_runs(directory: Path, column: str) -> list[list]:
    """Return each file's column values in storage order, collapsing consecutive duplicates."""
    values_per_file = (
        pq.ParquetFile(directory / name).read([column])[column].to_pylist()
        for name in list_data_files(directory)
    )
    return [[value for value, _ in groupby(values)] for values in values_per_file]


def test_intermediate_messages_are_compressed(spark, data, tmp_path):
    summary_df = end_to_end.trips_to_serving_table(
        spark,
        data.path("trips"),
        data.path("zones"),
        str(tmp_path),
        FRIDAY_EVENING.date(),
        [21],
    )
    assert summary_df.groupBy().sum("positions").first()[0] == PING_COUNT
    assert bytes_per_ping(tmp_path / "messages") < 40


def test_fraction_column_compresses_across_equal_duration_trips(spark, data, tmp_path):
    interpolated_df = steps.interpolate_position(
        spark, str(Path(data.path("trips")).parent)
    )
    interpolated_df.select("fraction").write.mode("overwrite").parquet(str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == PING_COUNT
    assert bytes_per_ping(tmp_path) < 1


def test_streaming_output_stays_within_size_limit(spark, data, tmp_path):
    store_dir = tmp_path / "pings"
    stream_config = StreamConfig(str(tmp_path / "progress"))
    densify_trip_stream(
        spark, data.path("trips"), data.zones, str(store_dir), stream_config
    ).awaitTermination()
    assert spark.read.parquet(str(store_dir)).count() == PING_COUNT
    assert bytes_per_ping(store_dir) < 17


def test_streaming_output_is_clustered_by_five_minute_window_and_trip(
    spark, data, tmp_path
):
    store_dir = tmp_path / "pings"
    stream_config = StreamConfig(str(tmp_path / "progress"))
    densify_trip_stream(
        spark, data.path("trips"), data.zones, str(store_dir), stream_config
    ).awaitTermination()
    assert spark.read.parquet(str(store_dir)).count() == PING_COUNT
    # No trip is long enough to span more than four five-minute windows.
    assert sum(map(len, read_value_runs(store_dir, "trip_id"))) <= 4 * len(TRIPS)
    for minutes in read_value_runs(store_dir, "minute"):
        windows = [minute // 5 for minute in minutes]
        assert windows == sorted(windows)


def test_pings_from_different_weeks_are_not_interleaved(spark, tmp_path):
    # Synthetic trips in the same five-minute window on four consecutive Fridays.
    trips = [
        make_trip(n, 200, FRIDAY_EVENING + timedelta(weeks=n % 4), fare_amount=n % 4)
        for n in range(80)
    ]
    write_table(tmp_path / "trips.parquet", trips, schemas.TRIP)
    write_table(tmp_path / "zones.parquet", ZONES, schemas.ZONE)
    steps.project_pings(spark, str(tmp_path)).write.parquet(str(tmp_path / "pings"))
    assert spark.read.parquet(str(tmp_path / "pings")).count() == 80 * 200
    assert read_value_runs(tmp_path / "pings", "fare_amount") == [[0, 1, 2, 3]]
