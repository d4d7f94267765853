"""Views of the zone map. A zone id can have several features, and a feature may have no geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, xxhash64

from cabtrace.functions import geojson
from cabtrace.operators.expand import evaluate_once
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.sources.files import Location
from cabtrace.sources.scratch import materialize

# Column prefixes for pickup and drop-off.
TRIP_ENDS = ("pu", "do")

_MAX_GEOMETRY_TASKS = 64


def with_shapes(zones: DataFrame) -> DataFrame:
    """Add each feature's ``multipolygon``, its ``area`` and ``has_shape``.

    The map is small on disk but expensive to process, so it is first repartitioned by feature.
    Later steps that group by feature need no additional shuffle.
    """
    num_partitions = min(
        zones.sparkSession.sparkContext.defaultParallelism, _MAX_GEOMETRY_TASKS
    )
    repartitioned = zones.repartition(num_partitions, "feature_id")
    parsed = evaluate_once(repartitioned, multipolygon=geojson.multipolygon("geometry"))
    with_area = evaluate_once(parsed, area=geojson.area("multipolygon"))
    has_shape = coalesce(col("area") > geojson.MIN_SHAPE_AREA, lit(False))
    return with_area.withColumn("has_shape", has_shape)


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Return the features that have both a zone id and a non-empty geometry."""
    return with_shapes(zones.filter(isnotnull("locationid"))).filter("has_shape")


def materialize_with_map_cache(
    df: DataFrame, zones: DataFrame, cache_name: str, cache_path: str | None
) -> DataFrame:
    """Materialize ``df``, which must depend only on the zone map's ids and geometries.

    If ``cache_path`` is set, the result is cached there, keyed by ``cache_name`` and a digest of the map,
    so later jobs on the same map can reuse it. Tables are published atomically, so jobs can share the cache.
    A table with no success marker, for example after a failed copy, is ignored and left in place.
    """
    if not cache_path:
        return materialize(df, f"zone-{cache_name}")
    digest = F.sum(xxhash64("feature_id", "locationid", "geometry").cast("decimal(20)"))
    cache_dir = Location(zones.sparkSession, cache_path)
    table = cache_dir / f"{cache_name}={zones.select(digest).first()[0]}"
    if not table.exists():
        staging_dir = cache_dir.draft()
        df.write.parquet(staging_dir.path)
        try:
            staging_dir.publish_as(table)
        except FileExistsError:
            staging_dir.discard()
    if not table.is_complete():
        return materialize_with_map_cache(df, zones, cache_name, None)
    return zones.sparkSession.read.schema(df.schema).parquet(table.path)


def zone_bounding_boxes(zones: DataFrame) -> DataFrame:
    """Return the bounding box of each zone id's shapes, with its centre as ``lon`` and ``lat``."""
    features = zone_shapes(zones).withColumns(geojson.bounding_box("multipolygon"))
    boxes = features.groupBy("locationid").agg(
        F.min("min_lon").alias("west"),
        F.min("min_lat").alias("south"),
        F.max("max_lon").alias("east"),
        F.max("max_lat").alias("north"),
    )
    with_centres = boxes.selectExpr(
        "*", "(west + east) / 2 AS lon", "(south + north) / 2 AS lat"
    )
    return materialize(with_centres, "zone-boxes")


def zone_centres(zones: DataFrame) -> DataFrame:
    return zone_bounding_boxes(zones).select("locationid", "lon", "lat")


def zone_names(zones: DataFrame) -> DataFrame:
    """Return the ``borough`` and ``zone`` for each zone id, taken from its feature with the lowest id."""
    return (
        zones.filter(isnotnull("locationid"))
        .groupBy("locationid")
        .agg(*(min_by(name, "feature_id").alias(name) for name in ("borough", "zone")))
    )


def prefix_for_trip_end(lookup: DataFrame, trip_end: str) -> DataFrame:
    """Prefix a zone lookup table's columns for pickup or drop-off, e.g. ``pulocationid``, ``pu_zone``."""
    aliases = {name: f"{trip_end}_{name}" for name in lookup.columns}
    return lookup.withColumnsRenamed({**aliases, "locationid": f"{trip_end}locationid"})


def join_both_ends(
    trips: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a zone lookup table on the pickup and drop-off zone ids, reusing one broadcast for both."""
    lookup = broadcast_if_small(lookup)
    for trip_end in TRIP_ENDS:
        trips = trips.join(
            prefix_for_trip_end(lookup, trip_end), f"{trip_end}locationid", how
        )
    return trips


def filter_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips whose pickup and drop-off zone ids both exist in the map, without duplicating rows."""
    return join_both_ends(trips, zones.select("locationid"), "left_semi")
