"""Tests for incremental compaction, which must not rewrite a whole day partition each time it grows."""

import math

import pytest
from support import make_df

from cabtrace import schemas
from cabtrace.functions.clock import DAY_MS
from cabtrace.plans import maintenance
from cabtrace.sources.serving_table import ServingTable


def positions(spark, timestamps):
    rows = [
        {"timestamp": ts, "lat": math.sin(ts), "lon": math.cos(ts)} for ts in timestamps
    ]
    return make_df(spark, rows, schemas.POSITION).coalesce(1)


def test_large_run_is_not_rewritten_and_its_duplicates_are_still_detected(
    spark, tmp_path
):
    table = ServingTable(spark, str(tmp_path / "table"), retention_seconds=0)
    timestamps = [*range(5_000)]
    table.register("merged_positions")
    table.append(positions(spark, timestamps))
    table.compact(small_run_bytes=0)
    (large_run_folder,) = table.latest().folders_of()

    for batch in ([7, 5_001], [5_002, DAY_MS]):
        table.append(positions(spark, batch))
        table.compact(small_run_bytes=0)
        timestamps += batch
    assert [folder == large_run_folder for *_, folder in table.latest().sizes(0)] == [
        False,
        True,
    ]
    assert table.latest().kinds() == {"0": {"merged"}, str(DAY_MS): {"merged"}}
    actual_timestamps = spark.sql("SELECT timestamp FROM merged_positions").toArrow()[
        "timestamp"
    ]
    assert sorted(actual_timestamps.to_pylist()) == sorted(timestamps)
    assert table.outdated_folders() == []

    duplicates_by_day = {
        row.day_ms: row.duplicates for row in maintenance.compact(table, 0).collect()
    }
    assert duplicates_by_day == {0: 1, DAY_MS: 0}
