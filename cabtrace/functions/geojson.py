"""Parse GeoJSON text into typed columns.

A multipolygon is an array of polygons, a polygon an array of rings (the exterior ring, then its
holes) and a ring an array of planar ``[lon, lat]`` positions. The larger expressions take many
JVM calls to build, so they are cached per column name.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    flatten,
    forall,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from cabtrace.functions import strict_json as json
from cabtrace.functions.numbers import ColumnOrName

# Shapes at or below this area, in square degrees, are degenerate (effectively lines or points).
MIN_SHAPE_AREA = 1e-10


@cache
def collection_features(document: str) -> Column:
    """Extract each feature's JSON from a complete FeatureCollection; return null for other documents."""
    return when(
        json.is_single_object(document),
        json.let(
            json.parse_object(document, "type string, features array<string>"),
            lambda parsed: when(
                parsed["type"] == "FeatureCollection", parsed["features"]
            ),
        ),
    )


@cache
def feature_fields(feature: str) -> Column:
    """Parse a feature into a struct of ``locationid``, ``borough``, ``zone`` and ``geometry`` JSON."""

    def extract_fields(parsed: Column) -> Column:
        properties = parsed["properties"]
        string_id = json.as_string(properties["LocationID"])
        numeric_id = when(string_id.rlike(r"\A[0-9]+\z"), string_id.try_cast("int"))
        return struct(
            coalesce(json.as_int(properties["LocationID"]), numeric_id).alias(
                "locationid"
            ),
            json.as_string(properties["borough"]).alias("borough"),
            json.as_string(properties["zone"]).alias("zone"),
            parsed["geometry"].alias("geometry"),
        )

    schema_ddl = "properties struct<LocationID:variant,borough:variant,zone:variant>, geometry string"
    return json.let(json.parse_object(feature, schema_ddl), extract_fields)


@cache
def multipolygon(geometry: str) -> Column:
    """Parse a Polygon or MultiPolygon as a multipolygon; return null for other types or malformed input."""
    geometry_type = when(
        json.is_single_object(geometry),
        json.parse_object(geometry, "type string")["type"],
    )
    polygons = json.let(
        geometry_type,
        lambda type_name: when(
            type_name == "MultiPolygon", _parse_coordinates(geometry, 4)
        ).when(type_name == "Polygon", array(_parse_coordinates(geometry, 3))),
    )
    return json.let(
        polygons, lambda parsed: when(forall(positions(parsed), _is_point), parsed)
    )


def positions(polygons: ColumnOrName) -> Column:
    """Flatten a multipolygon into its positions, including those that close a ring."""
    return flatten(flatten(polygons))


def bounding_box(polygons: ColumnOrName) -> dict[str, Column]:
    """Return the ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat`` of a multipolygon."""
    lons = transform(positions(polygons), lambda point: point[0])
    lats = transform(positions(polygons), lambda point: point[1])
    return {
        "min_lon": array_min(lons),
        "min_lat": array_min(lats),
        "max_lon": array_max(lons),
        "max_lat": array_max(lats),
    }


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as ``x0, y0, x1, y1`` structs, closing the ring if it is open."""

    def build_edge(point: Column, index: Column) -> Column:
        next_point = ring[(index + 1) % size(ring)]
        return struct(
            point[0].alias("x0"),
            point[1].alias("y0"),
            next_point[0].alias("x1"),
            next_point[1].alias("y1"),
        )

    return transform(ring, build_edge)


@cache
def area(polygons: str) -> Column:
    """Compute the area in square degrees, excluding holes, regardless of winding order."""

    def polygon_area(rings: Column) -> Column:
        return _array_sum(
            transform(
                rings,
                lambda ring, index: _ring_area(ring)
                * when(index == 0, 1).otherwise(-1),
            )
        )

    return _array_sum(transform(polygons, polygon_area))


def _ring_area(ring: Column) -> Column:
    # Measure x from the ring's first position to keep the terms small and limit floating-point error.
    origin_x = ring[0][0]
    shoelace_terms = transform(
        ring_edges(ring),
        lambda e: ((e["x0"] - origin_x) + (e["x1"] - origin_x)) * (e["y1"] - e["y0"]),
    )
    return F.abs(_array_sum(shoelace_terms)) / 2


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _parse_coordinates(geometry: ColumnOrName, depth: int) -> Column:
    parsed = json.parse_object(
        geometry, f"coordinates {'array<' * depth}double{'>' * depth}"
    )
    return json.let(
        parsed, lambda p: when(p[json.CORRUPT_RECORD_FIELD].isNull(), p["coordinates"])
    )


def _is_point(position: Column) -> Column:
    return F.abs(get(position, 0)) + F.abs(get(position, 1)) < float("inf")
