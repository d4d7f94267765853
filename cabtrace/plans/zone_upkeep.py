"""Load, update and audit the zone map."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    flatten,
    isnotnull,
    isnull,
    posexplode,
    rank,
    row_number,
    shiftleft,
    size,
    when,
)

from cabtrace.functions import geojson
from cabtrace.operators.trips import ROUTE_KEYS
from cabtrace.operators.zone_map import with_shapes
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite
from cabtrace.sources.zone_files import (
    explode_features,
    parse_zone_files,
    get_unreadable_files,
)

log = logging.getLogger(__name__)


def load_zone_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the features of GeoJSON files to ``zones`` under ``output_dir``, and return that table.

    Each feature keeps its ``geometry`` text and gains a typed ``multipolygon``, whether the source
    is a Polygon or a MultiPolygon. Files that cannot be parsed are listed in ``unreadable``.
    """
    features = _parse_valid_features(files, output_dir).drop("received_at")
    typed_features = features.withColumn(
        "multipolygon", geojson.multipolygon("geometry")
    )
    return overwrite(typed_features, f"{output_dir}/zones")


def describe_features(features: DataFrame) -> DataFrame:
    """Replace each geometry with its polygon, ring and vertex counts and bounding box, null for non-polygons."""

    def size_or_null(values):
        return when(isnotnull("multipolygon"), size(values))

    counts = {
        "polygons": size_or_null("multipolygon"),
        "rings": size_or_null(flatten("multipolygon")),
        "vertices": size_or_null(geojson.positions("multipolygon")),
    }
    feature_stats = features.withColumns(counts | geojson.bounding_box("multipolygon"))
    return feature_stats.drop("geometry", "multipolygon")


def merge_zone_updates(
    zones: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert GeoJSON files into the map by zone id, write it to ``zones`` and return it.

    Each id takes its features from the latest file that contains it, the single-pass equivalent of
    applying files in arrival order. Features without an id are dropped, and skipped files are
    listed in ``unreadable``. The output table can be used as a zone map.
    """
    current = zones.withColumnRenamed("feature_id", "feature_no")
    updates = _parse_valid_features(files, output_dir).withColumnRenamed(
        "file_id", "source_file_id"
    )
    zone_window = Window.partitionBy("locationid")
    latest_first = zone_window.orderBy(
        desc_nulls_last("received_at"), desc_nulls_last("source_file_id")
    )
    is_existing = isnull("source_file_id")
    action = when(is_existing, "kept").when(
        bool_or(is_existing).over(zone_window), "replaced"
    )
    merged = (
        current.unionByName(updates, allowMissingColumns=True)
        .filter(isnotnull("locationid"))
        .withColumns(
            {"action": action.otherwise("added"), "age": rank().over(latest_first)}
        )
        .filter("age = 1")
    )
    # Feature numbers are not unique across files, so renumber features within each zone id.
    row_num = row_number().over(zone_window.orderBy("feature_no"))
    feature_id = shiftleft(col("locationid").cast("long"), 32) + row_num
    columns = [
        "locationid",
        "feature_no",
        "source_file_id",
        "borough",
        "zone",
        "action",
        "geometry",
    ]
    # Materialize before overwriting, so that the previous merge's output can be this merge's input.
    result = materialize(
        merged.select(feature_id.alias("feature_id"), *columns), "merged-zones"
    )
    return overwrite(result, f"{output_dir}/zones")


def audit_zones(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Report per-feature issues that would duplicate trips, drop them or make sampling difficult.

    ``features_with_id`` above 1 causes join fan-out of its ``pickups`` and ``dropoffs``; without
    ``has_shape`` they get no coordinates; a low ``box_fill`` indicates a thin or fragmented shape.
    """
    trip_counts = (
        trips.select(posexplode(array(*ROUTE_KEYS)).alias("end", "locationid"))
        .groupBy("locationid")
        .agg(
            count_if(col("end") == 0).alias("pickups"),
            count_if(col("end") == 1).alias("dropoffs"),
        )
    )
    feature_counts = zones.groupBy("locationid").agg(
        count("*").alias("features_with_id")
    )
    bbox_area = expr("(max_lon - min_lon) * (max_lat - min_lat)")
    metrics = {
        "area": col("area"),
        "polygons": size("multipolygon"),
        "holes": expr(
            "size(flatten(multipolygon)) - size(filter(multipolygon, p -> size(p) > 0))"
        ),
        "box_fill": col("area") / bbox_area,
    }
    shapes = (
        with_shapes(zones)
        .withColumns(geojson.bounding_box("multipolygon"))
        .select(
            "feature_id",
            "locationid",
            "has_shape",
            *(
                when(col("has_shape"), value).alias(name)
                for name, value in metrics.items()
            ),
        )
    )
    count_cols = ["features_with_id", "pickups", "dropoffs"]
    joined = shapes.join(
        feature_counts.join(trip_counts, "locationid", "left"), "locationid", "left"
    )
    return joined.fillna(0, count_cols).select(
        "feature_id", "locationid", *count_cols, "has_shape", *metrics
    )


def _parse_valid_features(files: DataFrame, output_dir: str) -> DataFrame:
    parsed = materialize(parse_zone_files(files), "zone-files")
    skipped_count = overwrite(
        get_unreadable_files(parsed), f"{output_dir}/unreadable"
    ).count()
    if skipped_count:
        log.warning(
            "Skipped %d zone files; they are listed in %s/unreadable",
            skipped_count,
            output_dir,
        )
    return explode_features(parsed)
