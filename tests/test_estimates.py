"""Test that sketches and samples stay within their stated error bounds."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from support import assert_same_rows, make_df, collect_rows, select

from cabtrace import schemas
from cabtrace.plans import coverage, ping_upkeep
from cabtrace.queries import position_reports, trip_reports, upkeep
from cabtrace.queries.folder import DataFolder

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])


@PARAMETRIZE_DATA_DIRS
def test_approx_fare_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = select(
        data_dir,
        """SELECT pulocationid, list(fare_amount) AS fares FROM trip_history
           WHERE pulocationid IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
           GROUP BY 1 ORDER BY 1""",
    )
    estimates = collect_rows(
        trip_reports.approx_fare_quantiles(spark, data_dir), "pulocationid"
    )
    for row, zone in zip(estimates, exact.to_pylist(), strict=True):
        fares = np.array(zone["fares"])
        assert (row["trips"], row["min_fare"], row["max_fare"]) == (
            len(fares),
            fares.min(),
            fares.max(),
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in fares
            assert (
                (fares < row[name]).mean() - 0.002
                <= quantile
                <= (fares <= row[name]).mean() + 0.002
            )


@PARAMETRIZE_DATA_DIRS
def test_approx_cells_covered_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = select(
        data_dir,
        """SELECT ['hour', 'day', NULL, 'week'][grouping(day_of_week, hour) + 1] AS level, day_of_week, hour,
                  count(*) AS pings, count(DISTINCT (floor(lon * 8192), floor(lat * 8192))) AS cells
           FROM valid_pings GROUP BY ROLLUP (day_of_week, hour) ORDER BY ALL""",
    )
    estimates = collect_rows(
        position_reports.approx_cells_covered(spark, data_dir),
        "level",
        "day_of_week",
        "hour",
    )
    assert estimates == [
        row | {"cells": pytest.approx(row["cells"], rel=0.02, abs=1)}
        for row in exact.to_pylist()
    ]


def test_stored_sketches_merge_without_double_counting(spark, tmp_path):
    def write_sketch(start_id: int):
        pings = spark.range(start_id, start_id + 300_000).selectExpr(
            "1 AS day_of_week",
            "0 AS hour",
            "(id % 1000) / 8192 AS lon",
            "(id div 1000) / 8192 AS lat",
        )
        return coverage.write_hourly_coverage(pings, str(tmp_path / str(start_id)))

    week = (
        coverage.estimate_cells_covered(write_sketch(0).union(write_sketch(200_000)))
        .filter("level = 'week'")
        .first()
    )
    assert (week.pings, week.cells) == (600_000, pytest.approx(500_000, rel=0.02))


@PARAMETRIZE_DATA_DIRS
def test_stratified_sample_takes_up_to_100_input_rows_per_hour(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample = upkeep.sample_pings_by_hour(spark, data_dir)
    pings = DataFolder(spark, data_dir).pings
    stratum_totals = sample.groupBy("day_of_week", "hour", "stratum_rows").agg(
        count("*").alias("drawn"), F.sum("weight").alias("weight")
    )
    expected_sql = """SELECT day_of_week, hour, count(*) AS stratum_rows, least(count(*), 100) AS drawn,
                       count(*)::DOUBLE AS weight FROM pings GROUP BY 1, 2"""
    assert_same_rows(stratum_totals, select(data_dir, expected_sql))
    assert sample.select(*schemas.PING.names).exceptAll(pings).isEmpty()
    assert_same_rows(ping_upkeep.sample_by_hour(pings.repartition(5)), sample)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    def make_ping(hour: int, vendor: int, microsecond: int) -> dict:
        time_fields = {
            "timestamp": datetime(2025, 5, 1),
            "day_of_week": 1,
            "hour": hour,
        }
        return {**time_fields, "vendor_id": vendor, "microsecond": microsecond}

    # Per hour, vendor 1 has 500 copies of one row, vendor 2 has 10 copies each of 50 rows,
    # and vendor 3 has 500 distinct rows.
    rows = [
        make_ping(hour, vendor, n % cardinality)
        for hour in range(60)
        for n in range(500)
        for vendor, cardinality in enumerate((1, 50, 500), 1)
    ]
    pings = make_df(spark, rows, schemas.PING)
    sample = collect_rows(ping_upkeep.sample_by_hour(pings))
    assert list(Counter(row["vendor_id"] for row in sample).values()) == pytest.approx(
        [2_000] * 3, abs=130
    )
    hourly_counts = Counter(row["hour"] for row in sample if row["vendor_id"] == 1)
    assert 3 < np.std(list(hourly_counts.values())) < 7
    assert (
        not ping_upkeep.sample_by_hour(pings, seed=1)
        .exceptAll(ping_upkeep.sample_by_hour(pings))
        .isEmpty()
    )
