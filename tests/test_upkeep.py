"""Test the on-disk output of the maintenance jobs."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import array_contains, col, explode, lit, sequence
from support import assert_same_rows, list_data_files, collect_rows, select

from cabtrace import schemas
from cabtrace.operators.zone_map import with_shapes
from cabtrace.plans import (
    dashboards,
    maintenance,
    ping_upkeep,
    trip_archive,
    trip_quality,
    zone_upkeep,
)
from cabtrace.queries.folder import DataFolder
from cabtrace.session import session_settings
from cabtrace.sources import scratch
from cabtrace.sources.files import Location
from cabtrace.sources.serving_table import ServingTable
from cabtrace.sources.tables import read_pings, read_trips
from cabtrace.sources.zone_files import read_zone_documents, read_zones

CUTOFF_MS = 1_748_908_800_000


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def list_data_dirs(path: Path) -> set[str]:
    return {str(Path(name).parent) for name in list_data_files(path)}


def test_unreadable_zone_files_are_reported(spark, data, tmp_path):
    loaded_df = zone_upkeep.load_zone_files(data.zone_files, str(tmp_path))
    assert (
        loaded_df.schema["multipolygon"].dataType.simpleString()
        == "array<array<array<array<double>>>>"
    )
    reasons = {
        row.file_id: row.reason
        for row in spark.read.parquet(str(tmp_path / "unreadable")).collect()
    }
    assert reasons == {
        4: "not_json",
        5: "not_json",
        6: "not_json",
        7: "not_a_feature_collection",
        9: "empty",
        10: "empty",
    }


def test_zone_files_load_from_directory(spark, data, tmp_path):
    (tmp_path / "in").mkdir()
    for row in data.zone_files.filter("content != ''").collect():
        (tmp_path / "in" / row.file_name).write_text(row.content)
    from_dir_df = zone_upkeep.load_zone_files(
        read_zone_documents(spark, str(tmp_path / "in")), str(tmp_path / "a")
    )
    from_table_df = zone_upkeep.load_zone_files(data.zone_files, str(tmp_path / "b"))
    assert_same_rows(from_dir_df.drop("file_id"), from_table_df.drop("file_id"))


def test_merge_zone_updates_writes_valid_map_and_is_idempotent(spark, data, tmp_path):
    zone_upkeep.merge_zone_updates(data.zones, data.zone_files, str(tmp_path / "once"))
    merged_df = read_zones(spark, str(tmp_path / "once" / "zones"))
    assert merged_df.count() == merged_df.select("feature_id").distinct().count()
    areas = collect_rows(
        with_shapes(merged_df).filter("locationid IN (0, 1, 7)"), "locationid"
    )
    assert [row["area"] for row in areas] == pytest.approx([2.56e-4, 2.41e-4, 1e-4])
    snapshot = merged_df.toArrow()
    zone_upkeep.merge_zone_updates(merged_df, data.zone_files, str(tmp_path / "once"))
    assert_same_rows(read_zones(spark, str(tmp_path / "once" / "zones")), snapshot)


def test_every_trip_is_written_unchanged_to_clean_or_quarantine_table(
    spark, data, tmp_path
):
    status_df = trip_quality.validate_trips(
        data.trips, data.zones, date(2025, 5, 17), str(tmp_path)
    )
    clean_df, quarantine_df = (
        read_trips(spark, str(tmp_path / f"table={name}"))
        for name in ("clean", "quarantine")
    )
    assert_same_rows(clean_df.union(quarantine_df), data.trips)
    assert_same_rows(
        clean_df.select("trip_id"), status_df.filter("status = 'ok'").select("trip_id")
    )
    assert (
        spark.read.parquet(str(tmp_path / "table=quarantine"))
        .select("status")
        .distinct()
        .count()
        == 8
    )


def test_remove_refunded_drops_only_matched_charge_refund_pairs(spark, data, tmp_path):
    pairs = (
        trip_quality.remove_refunded(data.history, str(tmp_path))
        .dropna(subset="charge_trip_id")
        .collect()
    )
    cancelled_ids = [
        trip_id
        for pair in pairs
        for trip_id in (pair.refund_trip_id, pair.charge_trip_id)
    ]
    assert len(set(cancelled_ids)) == len(cancelled_ids) > 0
    assert_same_rows(
        read_trips(spark, str(tmp_path)),
        data.history.filter(~col("trip_id").isin(cancelled_ids)),
    )


def test_archive_merge_appends_only_missing_trips_after_partial_run(
    spark, data, awkward_dir, tmp_path
):
    archive_path = str(tmp_path)
    trip_archive.create_archive(data.history, archive_path)
    original_files = list_data_files(tmp_path)
    # Simulate a run that was interrupted after inserting one month.
    trip_archive.merge_into_archive(
        data.trips.filter("month(tpep_pickup_datetime) = 3"), archive_path
    )
    for _ in range(2):
        trip_archive.create_archive(data.history, archive_path)
        report = collect_rows(trip_archive.merge_into_archive(data.trips, archive_path))
    assert sum(row["inserted"] for row in report) == 0
    assert original_files.items() <= list_data_files(tmp_path).items()
    assert {"month=unknown", "month=1969-12", "month=2025-05"} <= list_data_dirs(
        tmp_path / "trips"
    )
    expected_query = """SELECT * FROM trip_history UNION ALL
                SELECT * FROM trips WHERE trip_id IN (
                    SELECT arg_min(trip_id, (is_new, trip_id)) FROM (
                        SELECT *, false AS is_new FROM trip_history UNION ALL SELECT *, true FROM trips)
                    GROUP BY {} HAVING min(is_new))""".format(
        ", ".join(schemas.METER_RECORD.names)
    )
    assert_same_rows(
        trip_archive.read_archive(spark, archive_path).drop("month"),
        select(awkward_dir, expected_query),
    )


def test_repartitioning_overwrites_entire_ping_store(spark, data, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        ping_upkeep.partition_ping_store(data.pings, str(tmp_path))
        ping_upkeep.partition_ping_store(data.pings.filter("hour = 21"), str(tmp_path))
    assert {
        partition_dir.split("/")[1] for partition_dir in list_data_dirs(tmp_path)
    } == {"hour=21"}
    assert_same_rows(read_pings(spark, str(tmp_path)), data.pings.filter("hour = 21"))


def test_repartitioning_rejects_overwriting_its_input_path(spark, data, tmp_path):
    path = str(tmp_path / "ping store")
    ping_upkeep.partition_ping_store(data.pings, path)
    with pytest.raises(ValueError, match="read from it"):
        ping_upkeep.partition_ping_store(read_pings(spark, path), path)
    for _ in range(2):
        ping_upkeep.partition_ping_store(
            read_pings(spark, path), str(tmp_path / "ping")
        )
    assert_same_rows(read_pings(spark, path), data.pings)


def test_invalid_pings_are_quarantined_with_failed_checks(spark, data, tmp_path):
    ping_upkeep.validate_ping_store(data.pings, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path))
    null_position_df = quarantine_df.filter(
        array_contains("failed_checks", "null_position")
    )
    exploded_df = null_position_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    assert_same_rows(
        exploded_df.select(*schemas.PING.names),
        data.pings.filter("lat IS NULL OR lon IS NULL"),
    )


def test_tiles_are_partitioned_by_zoom(data, tmp_path):
    dashboards.write_tile_pyramid(data.positions, str(tmp_path))
    assert list_data_dirs(tmp_path) == {f"zoom={zoom}" for zoom in range(10, 17)}


def test_compaction_is_sorted_idempotent_and_atomic(spark, data, tmp_path, monkeypatch):
    table = ServingTable(spark, str(tmp_path))
    maintenance.compact_into(data.positions, table, CUTOFF_MS)
    expected_df = data.positions.filter(col("timestamp") >= CUTOFF_MS).distinct()
    for name in table.read().inputFiles():
        timestamps = spark.read.parquet(name).toArrow()["timestamp"].to_pylist()
        assert (
            timestamps == sorted(timestamps)
            and f"day_ms={timestamps[0] - timestamps[0] % 86_400_000}/" in name
        )

    def fail_publish(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_as", fail_publish)
        maintenance.compact(table, 2 * CUTOFF_MS)
    assert_same_rows(table.read().drop("day_ms"), expected_df)

    rerun_report = collect_rows(maintenance.compact(table, CUTOFF_MS))
    assert all(row["rows_before"] == row["rows_after"] for row in rerun_report)
    assert_same_rows(table.read().drop("day_ms"), expected_df)


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = urlsplit(scratch.get_checkpoint_dir(spark)).path
    with scratch.staged(spark.range(3), "test") as staged_df:
        files = [Path(urlsplit(name).path) for name in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(
            path.is_relative_to(checkpoint_dir) for path in files
        )
    assert not any(path.exists() for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
