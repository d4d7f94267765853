"""Tests for serving table repair, compaction and column backfills alongside concurrent appends."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from support import assert_same_rows, list_data_files, make_df, collect_rows
from test_serving import DAY_MS, positions, records, collect_timestamps

from cabtrace import schemas
from cabtrace.operators.joins import BROADCAST_LIMIT_SETTING
from cabtrace.plans import maintenance, reconcile
from cabtrace.queries import sql
from cabtrace.session import session_settings
from cabtrace.sources.files import Location
from cabtrace.sources.messages import MessageFolder
from cabtrace.sources.serving_table import ServingTable
from cabtrace.streaming.batches import StreamConfig
from cabtrace.streaming.ingest import ingest_events

# Each job and its expected output timestamps, given a table with timestamps 1, DAY_MS and DAY_MS.
JOBS = {
    "repair": (
        lambda spark, table: reconcile.repair(
            records(spark, DAY_MS, DAY_MS + 1), table, 0
        ),
        [DAY_MS, DAY_MS + 1],
    ),
    "compact": (lambda spark, table: maintenance.compact(table, DAY_MS), [DAY_MS]),
    "merge": (lambda spark, table: table.compact(), [1, DAY_MS, DAY_MS]),
    "widen": (
        lambda spark, table: maintenance.backfill_fleet_columns(
            records(spark, DAY_MS), table
        ),
        [1, DAY_MS, DAY_MS],
    ),
}


def messages(spark, *events: tuple):
    """Build topic records from (timestamp, vendor_id) pairs."""
    values = (
        json.dumps({"timestamp": ts, "vendor_id": vendor_id, "day_of_week": 6})
        for ts, vendor_id in events
    )
    return make_df(spark, [{"value": value} for value in values], schemas.TOPIC_RECORD)


def count_fleet_rows(table: ServingTable) -> Counter:
    return Counter(
        (row.timestamp, row.vendor_id, row.status) for row in table.read().collect()
    )


def inject_concurrent_write(monkeypatch, concurrent_write) -> None:
    """Run a concurrent write after the next commit reads the latest version but before it publishes."""
    original_publish = Location.publish_as

    def publish_after_concurrent_write(staged: Location, target: Location) -> None:
        monkeypatch.setattr(Location, "publish_as", original_publish)
        concurrent_write()
        original_publish(staged, target)

    monkeypatch.setattr(Location, "publish_as", publish_after_concurrent_write)


@pytest.mark.parametrize("name", JOBS)
def test_maintenance_preserves_concurrently_appended_batch(
    spark, tmp_path, monkeypatch, name
):
    job, expected_timestamps = JOBS[name]
    table = ServingTable(spark, str(tmp_path))
    late_timestamps = [1, DAY_MS, DAY_MS, 2 * DAY_MS]
    table.append(positions(spark, 1, DAY_MS, DAY_MS), 0)
    table.register("racing")
    inject_concurrent_write(
        monkeypatch, lambda: table.append(positions(spark, *late_timestamps), 1)
    )
    job(spark, ServingTable(spark, str(tmp_path)))
    assert (
        collect_timestamps(spark.table("racing"))
        == collect_timestamps(table.read())
        == sorted(expected_timestamps + late_timestamps)
    )
    assert table.batch == 1


def test_append_commits_exactly_once_after_write_conflict(spark, tmp_path, monkeypatch):
    table = ServingTable(spark, str(tmp_path))
    table.append(positions(spark, 1, 1), 0)
    inject_concurrent_write(monkeypatch, lambda: maintenance.compact(table, 0))
    table.append(positions(spark, 1, 2), 1)
    inject_concurrent_write(monkeypatch, lambda: table.append(positions(spark, 3), 2))
    table.append(positions(spark, 3), 2)
    assert (
        collect_timestamps(table.read()) == [1, 1, 2, 3]
        and len(table.outdated_folders()) == 1
    )


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    barrier = Barrier(6)

    def try_create_files(writer_id: int) -> list[bool]:
        targets = [Location(spark, f"{tmp_path}/{name}") for name in range(15)]
        return [
            barrier.wait() >= 0 and target.create_text(str(writer_id))
            for target in targets
        ]

    with ThreadPoolExecutor(barrier.parties) as pool:
        for name, outcomes in enumerate(
            zip(*pool.map(try_create_files, range(barrier.parties)))
        ):
            assert sum(outcomes) == 1 and (tmp_path / str(name)).read_text() == str(
                outcomes.index(True)
            )


def test_failed_maintenance_run_is_logged_and_retried(caplog):
    termination_results = iter([False, False, True])
    divisors = [1, 1, 0]
    stream = SimpleNamespace(awaitTermination=lambda _: next(termination_results))
    maintenance.run_alongside_stream(stream, lambda: 1 / divisors.pop(), 1)
    assert not divisors and caplog.text.count("Maintenance failed") == 1


def test_repair_skips_records_not_yet_consumed_by_stream(spark, tmp_path):
    source = MessageFolder(str(tmp_path / "in"))
    path = str(tmp_path / "table")
    stream_config = StreamConfig(str(tmp_path / "progress"))
    table = ServingTable(spark, path)
    for ts in (1, 2):
        source.publish(records(spark, ts))
        report = reconcile.repair_from_consumed_records(
            spark, source, stream_config.path, table, 0
        )
        assert report.filter("inserted + removed > 0").isEmpty()
        ingest_events(spark, source, path, stream_config).awaitTermination()
    assert collect_timestamps(table.read()) == [1, 2]


def test_repair_compares_only_affected_day_partitions(spark, tmp_path, monkeypatch):
    table = ServingTable(spark, str(tmp_path))
    compared_timestamps = []
    original_counted = reconcile._counted
    table.append(positions(spark, 1, 1, DAY_MS, 2 * DAY_MS, 3 * DAY_MS, 4 * DAY_MS - 1))

    def counted_spy(source_df, serving_df, added):
        compared_timestamps.extend(collect_timestamps(serving_df))
        return original_counted(source_df, serving_df, added)

    monkeypatch.setattr(reconcile, "_counted", counted_spy)
    report = reconcile.repair(
        records(spark, DAY_MS + 5), table, complete_from_ms=4 * DAY_MS - 1
    )
    assert compared_timestamps == [DAY_MS, 3 * DAY_MS, 4 * DAY_MS - 1]
    assert collect_timestamps(table.read()) == [
        1,
        1,
        DAY_MS,
        DAY_MS + 5,
        2 * DAY_MS,
        3 * DAY_MS,
    ]
    assert [tuple(row.values()) for row in collect_rows(report, "day_ms")] == [
        (0, 2, 0, 0, 2),
        (DAY_MS, 1, 1, 0, 2),
        (2 * DAY_MS, 1, 0, 0, 1),
        (3 * DAY_MS, 2, 0, 1, 1),
    ]


def test_timestamp_filter_skips_data_in_other_day_partitions(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path))
    table.append(positions(spark, DAY_MS - 1, DAY_MS, 2 * DAY_MS - 1, 2 * DAY_MS))
    table.register("ranged")
    # Corrupt the other partitions' Parquet pages but keep their footers, so reading their rows fails.
    for path in (
        tmp_path / name
        for name in list_data_files(tmp_path)
        if f"day_ms={DAY_MS}/" not in name
    ):
        content = path.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(b"\xff" * footer_offset + content[footer_offset:])
        path.with_name(f".{path.name}.crc").unlink()
    in_range_df = spark.sql(
        f"SELECT * FROM ranged WHERE timestamp >= {DAY_MS} AND timestamp < {2 * DAY_MS}"
    )
    assert collect_timestamps(in_range_df) == [DAY_MS, 2 * DAY_MS - 1]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.table("ranged").collect()


def test_compaction_rewrites_only_changed_day_partitions(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path))
    maintenance.compact_into(
        positions(spark, 1, 9, DAY_MS, DAY_MS, 2 * DAY_MS), table, 0
    )
    compacted_files = table.read([DAY_MS]).inputFiles()
    table.append(positions(spark, 2 * DAY_MS))
    report = [
        tuple(row.values())
        for row in collect_rows(maintenance.compact(table, 5), "day_ms")
    ]
    assert report == [(0, 2, 1, 0, 1), (DAY_MS, 1, 0, 0, 1), (2 * DAY_MS, 2, 0, 1, 1)]
    assert table.read([DAY_MS]).inputFiles() == compacted_files
    version = table.latest().number
    table.compact()
    assert table.latest().number == version
    with pytest.raises(ValueError, match="already has rows"):
        maintenance.compact_into(positions(spark, 1), table, 0)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_backfill_marks_rows_as_filled_ambiguous_or_unmatched(
    spark, tmp_path, broadcast_limit
):
    table = ServingTable(spark, str(tmp_path))
    table.append(
        positions(spark, *[1] * 500, 2, 3, 4, 5).union(positions(spark, 1, lat=-0.0))
    )
    source_df = messages(
        spark, (1, 7), (1, 7), (2, 7), (2, 8), (3, 7), (3, None), (4, None), (6, 7)
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        maintenance.backfill_fleet_columns(source_df, table)
    null_vendor_rows = [
        (2, "ambiguous"),
        (3, "ambiguous"),
        (4, "filled"),
        (5, "unmatched"),
        (1, "unmatched"),
    ]
    assert count_fleet_rows(table) == {(1, 7, "filled"): 500} | {
        (ts, None, status): 1 for ts, status in null_vendor_rows
    }
    assert str(table.read().filter("lat = 0").first().lat) == "-0.0"


def test_backfill_preserves_existing_query_results_and_completes_on_rerun(
    spark, tmp_path
):
    table = ServingTable(spark, str(tmp_path))
    table.append(positions(spark, 1, DAY_MS))
    table.register("narrow")
    rows_before = spark.table("narrow").toArrow()
    with pytest.raises(ConnectionError), table.rewriting() as transaction:
        maintenance.backfill_fleet_columns(messages(spark, (1, 7)), transaction)
        assert_same_rows(spark.table("narrow"), rows_before)
        raise ConnectionError("stopped")
    assert "status" not in table.read().columns and not table.outdated_folders()

    maintenance.backfill_fleet_columns(messages(spark, (1, 7), (DAY_MS, 8)), table)
    assert_same_rows(spark.table("narrow"), rows_before)
    table.append(positions(spark, 2))
    maintenance.backfill_fleet_columns(messages(spark, (2, 9)), table)
    assert count_fleet_rows(table) == {
        (1, 7, "filled"): 1,
        (2, 9, "filled"): 1,
        (DAY_MS, 8, "filled"): 1,
    }
    files_before = list_data_files(tmp_path)
    maintenance.backfill_fleet_columns(messages(spark, (1, 3)), table)
    assert list_data_files(tmp_path) == files_before


def test_ingestion_repair_and_compaction_preserve_backfilled_columns(spark, tmp_path):
    source = MessageFolder(str(tmp_path / "in"))
    path = str(tmp_path / "table")
    table = ServingTable(spark, path)
    table.append(positions(spark, 1, 2, 20, 20))
    maintenance.backfill_fleet_columns(messages(spark, (1, 7), (20, 8)), table)
    source.publish(messages(spark, (2, 5)))
    ingest_events(
        spark, source, path, StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    with table.rewriting() as transaction:
        report = reconcile.repair(
            messages(spark, (2, 5), (20, 8), (30, 9)), transaction, 10
        )
        maintenance.compact(transaction, 0)
    assert tuple(report.first()) == (0, 5, 1, 1, 5)
    assert count_fleet_rows(table) == {
        (*row, "filled"): 1 for row in ((1, 7), (2, 5), (20, 8), (30, 9))
    }
