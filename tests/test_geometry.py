"""Tests for point-in-polygon lookups and random points, using ray casting as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import (
    assert_same_rows,
    box,
    make_df,
    multipolygon,
    get_physical_plan,
    polygon,
    collect_rows,
    shape_contains,
    make_zone,
)

from cabtrace import schemas
from cabtrace.functions import geo, geojson
from cabtrace.operators import trapezoids
from cabtrace.operators.joins import BROADCAST_LIMIT_SETTING
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.operators.zone_map import with_shapes, zone_shapes
from cabtrace.session import session_settings
from cabtrace.sources.tables import create_df_from_columns

_COAST = [
    [
        5 + (3 + math.sin(40 * angle)) * math.cos(angle),
        5 + (3 + math.sin(40 * angle)) * math.sin(angle),
    ]
    for angle in np.linspace(0, 2 * math.pi, 2_000)
]
SHAPES = {
    "triangle": polygon([[0, 0], [9, 1], [2, 8], [0, 0]]),
    "reversed L": polygon([[0, 0], [0, 8], [4, 8], [4, 4], [8, 4], [8, 0], [0, 0]]),
    "holed": polygon(box(0, 0, 8, 8), box(1, 1, 3, 7), box(4, 2, 7, 3)[::-1]),
    "islands": multipolygon(
        [box(0, 0, 1, 1)], [box(4, 4, 8, 8), box(5, 5, 7, 7)], [box(5.5, 5.5, 6, 6)]
    ),
    "thin strip": polygon([[0, 0], [0.1, 0], [9.1, 9], [9, 9], [0, 0]]),
    "coast": polygon(_COAST),
    "open ring with heights": polygon([[1, 1, 30], [7, 2, 30], [6, 9, 30]]),
    "bow tie": polygon([[0, 0], [9, 8], [3, 8], [4, 0], [0, 0]]),
    "star": polygon([[5, 9], [7.5, 1], [1, 6], [9, 6.5], [2.5, 1.5], [5, 9]]),
    "overlapping and protruding holes": polygon(
        box(0, 0, 8, 8), box(1, 1, 4, 4), [[3, 3], [9, 2], [5, 6]]
    ),
}
DRAWS = 20_000


def _make_points(spark, lon: np.ndarray, lat: np.ndarray):
    return create_df_from_columns(
        spark, "id bigint, lon double, lat double", np.arange(len(lon)), lon, lat
    )


@pytest.fixture(scope="module")
def zones(spark):
    """Overlapping zones, one per test shape, with the lowest location ID on the last shape."""
    features = [
        make_zone(n, 100 - n, geometry) for n, geometry in enumerate(SHAPES.values())
    ]
    return make_df(
        spark,
        [*features, make_zone(50, 1, None), make_zone(51, 2, polygon(box(1, 1, 1, 5)))],
        schemas.ZONE,
    )


def test_trapezoid_areas_sum_to_valid_shape_area(zones):
    valid_df = zone_shapes(zones.where("feature_id < 7"))
    areas_df = (
        trapezoids.decompose_into_trapezoids(valid_df)
        .groupBy("feature_id")
        .agg(F.sum(trapezoids.trapezoid_area()).alias("area"))
    )
    assert_same_rows(areas_df, valid_df.select("feature_id", "area"))


@pytest.mark.parametrize("broadcast_limit", ["100000000", "0"])
def test_lookup_returns_containing_zone_with_lowest_id(spark, zones, broadcast_limit):
    lon, lat = np.random.default_rng(1).uniform(-1, 10, (2, 30_000))
    expected = np.zeros(len(lon))
    for n, geometry in enumerate(SHAPES.values()):
        expected[shape_contains(geometry, lon, lat)] = 100 - n
    settings = {
        BROADCAST_LIMIT_SETTING: broadcast_limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        located_df = ZoneIndex(zones).locate(_make_points(spark, lon, lat))
        assert ("BroadcastHashJoin" in get_physical_plan(located_df)) == (
            broadcast_limit != "0"
        )
        actual = located_df.toPandas().sort_values("id")
    assert np.array_equal(actual.locationid.fillna(0), expected)


def test_lookup_returns_one_row_per_point_for_boundaries_and_duplicate_features(spark):
    west = polygon(box(0, 0, 1, 2))
    east = polygon(box(1, 0, 2, 1))
    duplicated_west = multipolygon([box(0, 0, 1, 2)], [box(0, 0, 1, 2)])
    zones = make_df(
        spark,
        [
            make_zone(4, 1, west),
            make_zone(3, 1, duplicated_west),
            make_zone(1, 2, east),
        ],
        schemas.ZONE,
    )
    lon = np.array([1, 1, 0.5, 0.5, math.nan, math.inf])
    lat = np.array([0.5, 1, 1, 1, 0.5, 1])
    actual = collect_rows(ZoneIndex(zones).locate(_make_points(spark, lon, lat)), "id")
    assert [row["feature_id"] for row in actual] == [1, None, 3, 3, None, None]


def test_empty_zone_index_matches_no_points(spark):
    index = ZoneIndex(make_df(spark, [make_zone(1, 1, None)], schemas.ZONE))
    assert (
        collect_rows(index.locate(_make_points(spark, np.ones(1), np.ones(1))))[0][
            "locationid"
        ]
        is None
    )


def test_invalid_geometries_have_no_shape(spark):
    # Synthetic GeoJSON, deliberately malformed for this test.
    valid = polygon(box(0, 0, 1, 1))
    malformed = [
        "",
        valid[:-1],
        valid + " x",
        valid.replace('"', "'"),
        valid.replace("Polygon", "polygon"),
        valid.replace("Polygon", "MultiPolygon"),
        valid.replace("[1, 0]", "[1]"),
        valid.replace("[1, 0]", "null"),
        valid.replace("[1, 0]", '["1", 0]'),
        valid.replace("[1, 0]", "[NaN, 0]"),
        valid.replace("[1, 0]", "[1e999, 0]"),
        polygon(box(0, 0, 1, 1), None),
        '{"type": "Polygon"}',
        '{"type": "MultiPolygon", "coordinates": [null]}',
    ]
    degenerate = [polygon(), polygon([]), polygon(box(0, 0, 9e-6, 9e-6))]
    zones = make_df(
        spark,
        [
            make_zone(n, 1, text)
            for n, text in enumerate([valid, *degenerate, *malformed])
        ],
        schemas.ZONE,
    )
    shapes = collect_rows(with_shapes(zones), "feature_id")
    assert [row["has_shape"] for row in shapes] == [True] + [False] * (
        len(degenerate) + len(malformed)
    )
    assert [row["multipolygon"] for row in shapes[1 + len(degenerate) :]] == [
        None
    ] * len(malformed)


def test_polygons_are_normalized_to_multipolygons(spark):
    ring = box(0.0, 0.0, 1.0, 1.0)
    geojson_df = make_df(
        spark, [{"text": polygon(ring)}, {"text": multipolygon([ring])}], "text string"
    )
    assert [
        row[0] for row in geojson_df.select(geojson.multipolygon("text")).collect()
    ] == [[[ring]]] * 2


def test_cell_packing_round_trips_and_preserves_sort_order(spark):
    cells = [
        {"x": x, "y": y}
        for x in (-(2**31), -1, 0, 5)
        for y in (-(2**31), -1, 0, 2**31 - 1)
    ]
    packed_df = make_df(spark, cells, "x int, y int").select(
        geo.pack_cell("x", "y").alias("cell")
    )
    x, y = geo.unpack_cell("cell")
    assert (
        collect_rows(packed_df.orderBy("cell").select(x.alias("x"), y.alias("y")))
        == cells
    )
