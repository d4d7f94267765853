"""Test zone map caching across jobs and lookups in maps too large to broadcast."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from support import (
    FRIDAY_EVENING,
    box,
    list_data_files,
    make_df,
    polygon,
    collect_rows,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import cli, schemas
from cabtrace.operators.joins import BROADCAST_LIMIT_SETTING
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.operators.zone_map import materialize_with_map_cache
from cabtrace.session import session_settings
from cabtrace.sources.files import Location
from cabtrace.sources.tables import create_df_from_columns

FEATURES = [
    make_zone(1, 1, polygon(box(0, 0, 1, 1))),
    make_zone(2, 2, polygon(box(0.9, 0, 2, 1))),
]


@pytest.fixture
def zones(spark):
    return make_df(spark, FEATURES, schemas.ZONE)


def test_map_cache_is_keyed_by_map_content_and_name(spark, zones, tmp_path):
    modified_df = make_df(
        spark, [FEATURES[0], make_zone(2, 2, polygon(box(1, 0, 2, 1)))], schemas.ZONE
    )
    reordered_df = make_df(spark, FEATURES[::-1], schemas.ZONE)
    jobs = [
        (zones, "index"),
        (reordered_df, "index"),
        (modified_df, "index"),
        (zones, "other"),
    ]
    cached_dfs = [
        materialize_with_map_cache(spark.range(size), *job, str(tmp_path))
        for size, job in enumerate(jobs, 1)
    ]
    assert [df.count() for df in cached_dfs] == [1, 1, 3, 4]


def test_incomplete_cache_entry_is_ignored(spark, zones, tmp_path, monkeypatch):
    materialize_with_map_cache(spark.range(1), zones, "index", str(tmp_path))
    cached_files = list_data_files(tmp_path)
    monkeypatch.setattr(Location, "is_complete", lambda _: False)
    assert (
        materialize_with_map_cache(
            spark.range(2), zones, "index", str(tmp_path)
        ).count()
        == 2
    )
    assert list_data_files(tmp_path) == cached_files


def test_concurrent_jobs_use_first_published_cache_entry(
    spark, zones, tmp_path, monkeypatch
):
    def publish_after_competing_job(staging: Location, target: Location) -> None:
        monkeypatch.undo()
        materialize_with_map_cache(spark.range(1), zones, "index", str(tmp_path))
        staging.publish_as(target)

    monkeypatch.setattr(Location, "publish_as", publish_after_competing_job)
    assert (
        materialize_with_map_cache(
            spark.range(2), zones, "index", str(tmp_path)
        ).count()
        == 1
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_cli_commands_share_map_cache_directory(spark, tmp_path):
    trips_path = write_table(tmp_path / "trips.parquet", [make_trip(1)], schemas.TRIP)
    zones_path = write_table(tmp_path / "zones.parquet", FEATURES, schemas.ZONE)
    points = [{"lat": 0.5, "lon": lon} for lon in (0.5, 0.95, 1.5, 3.0)]
    pings_path = write_table(tmp_path / "pings.parquet", points, schemas.PING)
    cache_args = ["--prepared-maps", f"{tmp_path}/maps"]
    time_args = ["--at", FRIDAY_EVENING.isoformat()]

    cli.main(
        [
            "locate-minute",
            trips_path,
            zones_path,
            f"{tmp_path}/minute",
            *time_args,
            *cache_args,
        ]
    )
    located_rows = collect_rows(spark.read.parquet(f"{tmp_path}/minute"), "seq")
    assert [row["seq"] for row in located_rows] == [0, 1, 2, 3] and 0 <= located_rows[
        0
    ]["lon"] <= 1

    cli.main(["assign-zones", pings_path, zones_path, f"{tmp_path}/first", *cache_args])
    cached_files = list_data_files(tmp_path / "maps")
    cli.main(
        ["assign-zones", pings_path, zones_path, f"{tmp_path}/second", *cache_args]
    )
    assert list_data_files(tmp_path / "maps") == cached_files
    assigned_rows = collect_rows(spark.read.parquet(f"{tmp_path}/second"), "lon")
    assert [row["locationid"] for row in assigned_rows] == [1, 1, 2, None]


def test_zone_lookup_spreads_skewed_location_across_partitions(spark, zones):
    lon = np.tile([0.95, 0.95, 1.5, 7.0], 8_000)
    points_df = create_df_from_columns(
        spark, "lon double, lat double", lon, np.full(len(lon), 0.5)
    ).repartition(32)
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        rows = collect_rows(
            ZoneIndex(zones).locate(points_df).withColumn("task", spark_partition_id())
        )
    assert Counter(row["locationid"] for row in rows) == {
        1: 16_000,
        2: 8_000,
        None: 8_000,
    }
    assert (
        max(Counter(row["task"] for row in rows if row["locationid"] == 1).values())
        < 16_000 / 3
    )
