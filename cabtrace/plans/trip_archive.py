"""The trip archive: a Parquet table under ``trips``, partitioned by pickup month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from cabtrace import schemas
from cabtrace.functions import clock
from cabtrace.operators.joins import broadcast_if_small, join_null_safe
from cabtrace.operators.trips import PICKUP
from cabtrace.sources.files import Location
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import rebalance_for_write, read_table

_ARCHIVE_SCHEMA = StructType([*schemas.TRIP, StructField("month", StringType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/trips", _ARCHIVE_SCHEMA)


def create_archive(history: DataFrame, path: str) -> None:
    """Atomically create the archive from historical trips, unless it already exists."""
    archive_dir = Location(history.sparkSession, path)
    if not (archive_dir / "trips").exists():
        staging_dir = archive_dir.draft()
        # Trips arrive roughly in time order, so each task writes few partitions and no shuffle is needed.
        history.withColumn("month", _pickup_month()).write.partitionBy("month").parquet(
            staging_dir.path
        )
        staging_dir.publish_as(archive_dir / "trips")


def merge_into_archive(trips: DataFrame, path: str) -> DataFrame:
    """Deduplicate and append the records not yet in the archive, and return row counts per month.

    Records are compared on their twenty columns with null-safe equality. Existing files are never
    rewritten, and the merge is idempotent: a rerun, even after an interruption, appends only missing records.
    """
    spark = trips.sparkSession
    record_cols = schemas.METER_RECORD.names
    incoming = trips.withColumn("month", _pickup_month())

    # Prune the archive: a duplicate must be in the same month partition and have the same pickup date.
    day = col(PICKUP).cast("date").alias("day")
    days = materialize(incoming.select("month", day).distinct(), "incoming-days")
    months = [row.month for row in days.select("month").distinct().collect()]
    existing = (
        read_archive(spark, path).filter(col("month").isin(months)).select("*", day)
    )
    existing = join_null_safe(
        existing, broadcast_if_small(days.select("day")), ["day"], "left_semi"
    )

    # Grouping instead of joining lets partial aggregation remove duplicates before the shuffle.
    combined = incoming.withColumn("archived", lit(False)).unionByName(
        existing.drop("day").withColumn("archived", lit(True))
    )
    new_records = (
        combined.groupBy(*record_cols, "month")
        .agg(F.min("trip_id").alias("trip_id"), F.max("archived").alias("archived"))
        .filter("NOT archived")
    )
    inserts = materialize(new_records.select(*_ARCHIVE_SCHEMA.names), "inserts")
    rebalance_for_write(inserts, "month").write.partitionBy("month").mode(
        "append"
    ).parquet(f"{path}/trips")
    return _build_merge_report(read_archive(spark, path), incoming, inserts)


def _build_merge_report(
    archive: DataFrame, incoming: DataFrame, inserts: DataFrame
) -> DataFrame:
    def tag_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select("month", lit(kind).alias("kind"))

    tagged = (
        tag_rows(archive, "stored")
        .union(tag_rows(incoming, "offered"))
        .union(tag_rows(inserts, "new"))
    )
    archive_count, incoming_count, insert_count = (
        count_if(col("kind") == kind) for kind in ("stored", "offered", "new")
    )
    return tagged.groupBy("month").agg(
        (archive_count - insert_count).alias("rows_before"),
        insert_count.alias("inserted"),
        (incoming_count - insert_count).alias("skipped"),
        archive_count.alias("rows_after"),
    )


def _pickup_month() -> Column:
    return coalesce(clock.format_month(col(PICKUP).cast("date")), lit("unknown"))
