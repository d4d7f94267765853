"""Test block-wise operators against naive implementations, using small blocks to exercise boundaries."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    repeat,
    row_number,
    spark_partition_id,
)
from support import assert_same_rows, make_df, get_physical_plan, collect_rows

from cabtrace.operators.expand import explode_range, split_intervals
from cabtrace.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
    join_lookup,
)
from cabtrace.operators.ordered import (
    range_partition_and_sort,
    merge_runs,
    with_halo,
    with_row_number,
)
from cabtrace.operators.sweep import levels
from cabtrace.session import session_settings

RANGES = [(0, 3), (-5, 9_000), (4_095, 4_097), (7, 7), (7, 2), (None, 4), (4, None)]


@pytest.fixture(scope="module")
def ranges(spark):
    rows = [
        {"id": n, "start": start, "stop": stop}
        for n, (start, stop) in enumerate(RANGES)
    ]
    return make_df(spark, rows, "id int, start bigint, stop bigint")


@pytest.fixture(scope="module")
def points(spark):
    """Return random points, about half of which have a null key."""
    rng = random.Random(0)
    rows = [
        {
            "id": n * n - 999,
            "key": rng.choice([None, None, 1, 2]),
            "at": rng.randrange(-400, 400),
        }
        for n in range(900)
    ]
    return make_df(spark, rows, "id bigint, key int, at bigint")


@pytest.mark.parametrize("tasks", [None, 3])
def test_explode_range(ranges, tasks):
    actual = sorted(
        (row.id, row.n)
        for row in explode_range(ranges, "start", "stop", "n", tasks).collect()
    )
    assert actual == [
        (n, value) for n, bounds in enumerate(RANGES[:5]) for value in range(*bounds)
    ]


def test_split_intervals(ranges):
    parts = collect_rows(
        split_intervals(ranges, "start", "stop", 4_096), "id", "part_start"
    )
    assert [
        (row["period_start"], row["part_start"], row["part_stop"]) for row in parts
    ] == [
        (0, 0, 3),
        (-4_096, -5, 0),
        (0, 0, 4_096),
        (4_096, 4_096, 8_192),
        (8_192, 8_192, 9_000),
        (0, 4_095, 4_096),
        (4_096, 4_096, 4_097),
    ]


def test_halo_covers_full_window_frame_of_each_row(points):
    def count_in_window(*partition_cols: str):
        return count("*").over(
            Window.partitionBy(*partition_cols).orderBy("at").rangeBetween(-7, 3)
        )

    blockwise_df = with_halo(points, "at", 5, back=7, ahead=3).withColumn(
        "n", count_in_window("key", "block")
    )
    assert_same_rows(
        blockwise_df.filter("is_own").select("id", "n"),
        points.select("id", count_in_window("key").alias("n")),
    )


def test_row_numbers_continue_across_blocks(spark, points):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(points, ["key"], "id", "n")
    expected_row_number = (
        row_number().over(Window.partitionBy("key").orderBy("id")).cast("long")
    )
    assert_same_rows(
        numbered_df.select("id", "n"),
        points.select("id", expected_row_number.alias("n")),
    )


@pytest.mark.parametrize("gap, width", [(1, 4), (3, 10), (6, 2)])
def test_runs_merge_across_blocks(points, gap, width):
    expected = []
    for key, rows in groupby(collect_rows(points, "key", "at"), lambda row: row["key"]):
        runs = []
        for position in (row["at"] for row in rows):
            if runs and position - runs[-1][-1] <= gap:
                runs[-1].append(position)
            else:
                runs.append([position])
        expected += [
            {"key": key, "first": run[0], "last": run[-1], "n": len(run)}
            for run in runs
        ]
    intervals_df = points.selectExpr("key", "at AS first", "at AS last", "1 AS n")
    assert (
        collect_rows(
            merge_runs(intervals_df, ["key"], gap, width, {"n": "sum"}), "key", "first"
        )
        == expected
    )


def test_levels_counts_active_intervals(points):
    intervals_df = points.withColumn("stop", col("at") + pmod("id", lit(9)) + 1)
    expected = Counter(
        (row.key, t) for row in intervals_df.collect() for t in range(row.at, row.stop)
    )
    segments = (
        levels(intervals_df, ["key"], "at", "stop", {"open": lit(1)})
        .filter("open > 0")
        .collect()
    )
    assert {
        (row.key, t): row.open for row in segments for t in range(row.since, row.until)
    } == expected


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (1_000, False)])
def test_broadcast_depends_on_measured_size(spark, length, is_broadcast):
    lookup_df = spark.range(10).withColumn("name", repeat(lit("x"), length))
    settings = {
        BROADCAST_LIMIT_SETTING: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        plan = get_physical_plan(
            spark.range(100).join(broadcast_if_small(lookup_df), "id")
        )
    assert ("Broadcast" in plan) == is_broadcast
    assert spark.conf.get(BROADCAST_LIMIT_SETTING, None) is None


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark, skewed, how):
    lookup_df = skewed.filter("id % 2 = 0").groupBy("key").count()
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how, ["id"])
        assert_same_rows(joined_df, join_null_safe(skewed, lookup_df, ["key"], how))
        assert max_partition_share(joined_df) < 0.3


def test_duplicate_sort_keys_can_span_range_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sorted_df = range_partition_and_sort(skewed.select("key"), "key")
        assert max_partition_share(sorted_df) < 0.2
        assert sorted_df.collect() == skewed.select("key").orderBy("key").collect()
