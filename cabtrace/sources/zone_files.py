"""Read the zone map from GeoJSON files or a Parquet table of features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, posexplode, trim, when, xxhash64

from cabtrace import schemas
from cabtrace.functions import geojson
from cabtrace.functions.strict_json import is_single_object
from cabtrace.operators.expand import evaluate_once
from cabtrace.sources.tables import read_table

_GEOJSON_SUFFIXES = (".geojson", ".json")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read zone features from a single GeoJSON FeatureCollection file or from a Parquet table."""
    if not str(path).lower().endswith(_GEOJSON_SUFFIXES):
        return read_table(spark, path, schemas.ZONE)
    documents = parse_zone_files(read_zone_documents(spark, path))
    parsed_flags = documents.select(col("features").isNotNull()).limit(2).collect()
    if [row[0] for row in parsed_flags] != [True]:
        raise ValueError(
            f"{path} is not exactly one complete GeoJSON FeatureCollection"
        )
    features = explode_features(documents)
    return features.withColumn("feature_id", col("feature_no").cast("long")).select(
        *schemas.ZONE.names
    )


def read_zone_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, identified by a hash of its file path."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("content"),
    )


def parse_zone_files(files: DataFrame) -> DataFrame:
    """Add a ``features`` array with each feature's JSON text, or null if the file cannot be parsed."""
    return evaluate_once(files, features=geojson.collection_features("content"))


def explode_features(parsed_files: DataFrame) -> DataFrame:
    """Return one row per feature, numbered from 1 within its file, with id, borough, name and geometry."""
    exploded = parsed_files.select(
        "file_id", "received_at", posexplode("features").alias("index", "feature")
    )
    return exploded.select(
        "file_id",
        "received_at",
        (col("index") + 1).alias("feature_no"),
        inline(array(geojson.feature_fields("feature"))),
    )


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that could not be parsed into a feature list, with the failure reason."""
    reason = (
        when(col("content").isNull() | (trim("content") == ""), "empty")
        .when(~is_single_object("content"), "not_json")
        .otherwise("not_a_feature_collection")
    )
    return parsed_files.filter(col("features").isNull()).select(
        "file_id", "file_name", "received_at", reason.alias("reason")
    )
