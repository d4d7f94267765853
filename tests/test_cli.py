"""Test running individual pipeline stages from the CLI."""

import re
from datetime import datetime

import pytest
from support import (
    assert_same_rows,
    box,
    polygon,
    run_sql,
    make_trip,
    write_table,
    make_zone,
)

from cabtrace import cli, schemas
from cabtrace.queries import sql
from cabtrace.queries.catalog import get_all_queries
from cabtrace.sources.messages import KafkaTopic, MessageFolder
from cabtrace.sources.serving_table import ServingTable


def test_each_stage_consumes_upstream_output(spark, tmp_path, capsys):
    trips_path = write_table(
        tmp_path / "trips.parquet", [make_trip(1, 90), make_trip(2, 20)], schemas.TRIP
    )
    zone_rows = [make_zone(n, n, polygon(box(n, 0, n + 1, 1))) for n in (1, 2)]
    zones_path = write_table(tmp_path / "zones.parquet", zone_rows, schemas.ZONE)
    store_dir, messages_dir, table_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("store", "in", "table", "progress")
    )
    cli.main(["densify", trips_path, zones_path, store_dir, "--seed", "7"])
    for timestamp in ("2026-01-02T21:00:59", "2026-01-02T16:01-05:00"):
        cli.main(["export-minute", store_dir, messages_dir, "--at", timestamp])
        cli.main(["ingest", messages_dir, table_dir, checkpoint_dir])
    cli.main(["compact", table_dir])
    cli.main(["repair", messages_dir, table_dir, "2026-01-01T00:00"])
    cli.main(
        ["sql", table_dir, "SELECT count(*), min(timestamp) div 1000 FROM gpsdata"]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|110|0|0|110|" in stdout and "|110|1767387600|" in stdout


def test_incremental_export_and_end_to_end_commands(spark, tmp_path, capsys):
    trips_path = write_table(
        tmp_path / "trips" / "may.parquet", [make_trip(1, 90)], schemas.TRIP
    )
    zones_path = write_table(
        tmp_path / "zones.parquet",
        [make_zone(n, n, None) for n in (1, 2)],
        schemas.ZONE,
    )
    export_run = {"launched_at": datetime(2025, 6, 6, 21, 1, 5)}
    runs_path = write_table(
        tmp_path / "runs.parquet", [export_run, export_run], schemas.EXPORT_RUN
    )
    out = str(tmp_path / "out")

    def count_rows(subdir: str) -> int:
        return spark.read.parquet(f"{out}/{subdir}").count()

    def count_serving_rows(subdir: str) -> int:
        return ServingTable(spark, f"{out}/{subdir}").read().count()

    cli.main(
        [
            "densify-daily",
            trips_path,
            zones_path,
            f"{out}/daily",
            "--redo",
            "2025-05-02",
        ]
    )
    cli.main(
        [
            "densify-stream",
            str(tmp_path / "trips"),
            zones_path,
            f"{out}/streamed",
            f"{out}/read",
        ]
    )
    assert count_rows("daily/pings") == count_rows("streamed") == 90
    cli.main(["export-schedule", runs_path, f"{out}/streamed", f"{out}/minutes"])
    assert count_rows("minutes/*/messages") == 30
    cli.main(["export-week", f"{out}/daily/pings", "2025-06-01", f"{out}/week"])
    cli.main(
        [
            "ingest",
            f"{out}/week",
            f"{out}/table",
            f"{out}/progress",
            "--dead-letters",
            f"{out}/dead",
        ]
    )
    assert (count_serving_rows("table"), count_rows("dead")) == (90, 0)
    cli.main(["all-stages", trips_path, zones_path, f"{out}/all", "2025-06-06", "21"])
    assert (
        count_serving_rows("all/positions") == 90
        and "1749243600" in capsys.readouterr().out
    )


def test_run_command_writes_query_output(spark, awkward_dir, tmp_path):
    cli.main(["run", "feed_gaps", awkward_dir, "--output", str(tmp_path / "gaps")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")),
        run_sql(awkward_dir, sql.statement("feed_gaps")),
    )


def test_list_command_prints_every_query_with_its_docstring(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        f"{name:30} {query.__doc__}" in stdout and query.__doc__
        for name, query in get_all_queries().items()
    )


@pytest.mark.parametrize(
    "address, expected",
    [
        ("kafka://a:9092,b:9092/positions", KafkaTopic("a:9092,b:9092", "positions")),
        (
            "hdfs:///dumps/topic.parquet/",
            MessageFolder("hdfs:///dumps/topic.parquet/", "parquet"),
        ),
        ("messages", MessageFolder("messages")),
    ],
)
def test_parses_transport_addresses(address, expected):
    assert cli.transport(address) == expected
