"""Test the serving table lifecycle: one-time registration, partition pruning, compaction and repair."""

import re
from datetime import UTC, date, datetime

import pytest
from support import (
    assert_same_rows,
    list_data_files,
    make_df,
    get_physical_plan,
    collect_rows,
)

from cabtrace import schemas
from cabtrace.plans import dashboards, maintenance, reconcile
from cabtrace.sources.files import Location
from cabtrace.sources.serving_table import ServingTable, between

DAY_MS = 86_400_000


def positions(spark, *timestamps: int, **fields):
    return make_df(
        spark, [{"timestamp": ts, **fields} for ts in timestamps], schemas.POSITION
    )


def records(spark, *timestamps: int):
    return make_df(
        spark,
        [{"value": f'{{"timestamp": {ts}.7}}'} for ts in timestamps],
        schemas.TOPIC_RECORD,
    )


def collect_timestamps(df) -> list[int]:
    return sorted(row.timestamp for row in df.collect())


def test_registered_table_reflects_appends_and_compaction_with_snapshot_isolation(
    spark, tmp_path
):
    ServingTable(spark, str(tmp_path)).register("live")
    writer = ServingTable(spark, str(tmp_path))
    snapshots = [spark.sql("SELECT * FROM live")]
    for batch_id in range(3):
        writer.append(positions(spark, batch_id, DAY_MS + batch_id), batch_id)
        snapshots.append(spark.sql("SELECT * FROM live"))
    writer.compact()
    assert writer.batch == 2 and len(writer.read().inputFiles()) <= 6
    assert collect_timestamps(spark.table("live")) == [
        0,
        1,
        2,
        DAY_MS,
        DAY_MS + 1,
        DAY_MS + 2,
    ]
    maintenance.compact(writer, DAY_MS)
    assert collect_timestamps(spark.table("live")) == [DAY_MS, DAY_MS + 1, DAY_MS + 2]
    assert [df.count() for df in snapshots] == [0, 2, 4, 6]


def test_time_range_filter_prunes_day_partitions(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path))
    table.append(positions(spark, DAY_MS - 1, DAY_MS, 2 * DAY_MS - 1, 2 * DAY_MS))
    table.register("pruned")
    # Corrupt the other day partitions so that any query that scans them fails.
    for name in list_data_files(tmp_path):
        if "write=_columns" not in name and f"day_ms={DAY_MS}/" not in name:
            (tmp_path / name).write_bytes(b"not a Parquet file")
    for df in (table.read(), spark.table("pruned")):
        assert collect_timestamps(between(df, DAY_MS, 2 * DAY_MS)) == [
            DAY_MS,
            2 * DAY_MS - 1,
        ]
        now = datetime(1970, 1, 2, 22, tzinfo=UTC)
        viewport = dashboards.Viewport(0, 0, 1, 1)
        heatmap_df = dashboards.live_heatmap(df, viewport, now)
        assert heatmap_df.collect() == []
        for query in (heatmap_df, dashboards.fleet_timeseries(df, date(1970, 1, 2))):
            assert re.search(
                r"PartitionFilters: \[[^\]]*day_ms", get_physical_plan(query)
            )


def test_serving_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    positions(spark, 1).write.parquet(str(tmp_path), mode="append")
    with pytest.raises(FileExistsError):
        ServingTable(spark, str(tmp_path))


def test_reconcile_classifies_discrepancies(spark):
    topic_df = records(spark, 1, 1, 60_000, 60_001, 60_001, 119_999)
    serving_df = positions(spark, 1, 1, 60_001, 119_999, 119_999, 119_999).union(
        positions(spark, 60_000, tip_amount=0.0)
    )
    assert [
        tuple(row.values())
        for row in collect_rows(reconcile.reconcile(topic_df, serving_df), "minute_ms")
    ] == [
        (0, 2, 2, 0, 0, 0, True),
        (60_000, 4, 5, 2, 2, 1, False),
    ]


def test_repair_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    table = ServingTable(spark, str(tmp_path))
    initial_timestamps = [5, 5, DAY_MS, 2 * DAY_MS, 2 * DAY_MS, 3 * DAY_MS]
    table.append(positions(spark, *initial_timestamps))
    topic_df = records(spark, 5, DAY_MS, DAY_MS + 1, 2 * DAY_MS)
    unaffected_files = [
        name for name in table.read().inputFiles() if "day_ms=0/" in name
    ]

    def fail_publish(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_as", fail_publish)
        reconcile.repair(topic_df, table, 2 * DAY_MS)
    assert collect_timestamps(table.read()) == initial_timestamps

    report = [
        tuple(row.values())
        for row in collect_rows(reconcile.repair(topic_df, table, 2 * DAY_MS), "day_ms")
    ]
    assert report == [
        (0, 2, 0, 0, 2),
        (DAY_MS, 1, 1, 0, 2),
        (2 * DAY_MS, 2, 0, 1, 1),
        (3 * DAY_MS, 1, 0, 1, 0),
    ]
    assert_same_rows(
        table.read().drop("day_ms"),
        positions(spark, 5, 5, DAY_MS, DAY_MS + 1, 2 * DAY_MS),
    )
    assert set(unaffected_files) <= set(table.read().inputFiles())
    files_before = list_data_files(tmp_path)
    assert (
        reconcile.repair(topic_df, table, 2 * DAY_MS)
        .filter("inserted + removed > 0")
        .isEmpty()
    )
    assert list_data_files(tmp_path) == files_before
