"""Table loading, validation and maintenance jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabtrace.functions.clock import to_epoch_ms
from cabtrace.plans import (
    drift,
    feed_health,
    maintenance,
    ping_upkeep,
    reconcile,
    track_archive,
    trip_archive,
    trip_quality,
    zone_upkeep,
)
from cabtrace.queries.folder import (
    POSITION_RETENTION_CUTOFF,
    TOPIC_COMPLETE_FROM,
    DataFolder,
)
from cabtrace.sources.serving_table import DAY_PARTITION_COLUMN, VIEW_NAME, ServingTable

FILE_MONTH = date(2025, 5, 1)
CITY_TIME_ZONE = "America/Toronto"


def load_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming GeoJSON files into a typed zone table and describe each feature."""
    data = DataFolder(spark, data_dir)
    zones_df = zone_upkeep.load_zone_files(data.zone_files, data.output("zone-files"))
    return zone_upkeep.describe_features(zones_df)


def merge_zone_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming zone files into the zone map, keyed by zone ID."""
    data = DataFolder(spark, data_dir)
    merged_df = zone_upkeep.merge_zone_updates(
        data.zones, data.zone_files, data.output("zone-map")
    )
    return merged_df.drop("feature_id", "geometry")


def audit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone features with duplicate IDs or missing or sliver geometry, and the affected trips."""
    data = DataFolder(spark, data_dir)
    return zone_upkeep.audit_zones(data.zones, data.history)


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly file into valid and quarantined records, and report expected ping counts."""
    data = DataFolder(spark, data_dir)
    return trip_quality.validate_trips(
        data.trips, data.zones, FILE_MONTH, data.output("checked")
    )


def merge_month_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly file into a copy of the archive without inserting duplicates."""
    data = DataFolder(spark, data_dir)
    archive_path = data.output("archive")
    trip_archive.create_archive(data.history, archive_path)
    return trip_archive.merge_into_archive(data.trips, archive_path)


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, and write the remaining trips."""
    data = DataFolder(spark, data_dir)
    return trip_quality.remove_refunded(data.history, data.output("remaining"))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is an outlier for their route."""
    return trip_quality.find_duration_outliers(DataFolder(spark, data_dir).history)


def dst_adjusted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust trip timestamps and durations for daylight saving time in the city's time zone."""
    return trip_quality.with_dst_adjusted_times(
        DataFolder(spark, data_dir).history, CITY_TIME_ZONE
    )


def partition_ping_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the flat ping store by weekday and hour, and return validation metrics per partition."""
    data = DataFolder(spark, data_dir)
    return ping_upkeep.partition_ping_store(data.pings, data.output("pings"))


def validate_ping_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine pings that would export incorrectly, and count failures per check."""
    data = DataFolder(spark, data_dir)
    return ping_upkeep.validate_ping_store(data.pings, data.output("failing"))


def sample_pings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 100 pings from each hour of the week."""
    return ping_upkeep.sample_by_hour(DataFolder(spark, data_dir).pings)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed and missing offsets, rejected records and the resume offset per topic partition."""
    return feed_health.audit_offsets(DataFolder(spark, data_dir).records)


def late_message_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of messages that each watermark delay would drop."""
    return feed_health.compute_watermark_loss(DataFolder(spark, data_dir).records)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages in the serving table and the minutes that need re-exporting."""
    return feed_health.feed_gaps(DataFolder(spark, data_dir).positions)


def compact_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the serving table by day, dropping expired and duplicate rows, and count the changes."""
    data = DataFolder(spark, data_dir)
    table = ServingTable(spark, data.output("compacted"))
    return maintenance.compact_into(
        data.positions, table, to_epoch_ms(POSITION_RETENTION_CUTOFF)
    )


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the monthly file and the archive."""
    data = DataFolder(spark, data_dir)
    return drift.compute_feature_drift(data.trips, data.history)


def compress_ping_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ping store as tracks simplified to a five-metre tolerance."""
    data = DataFolder(spark, data_dir)
    return track_archive.archive_tracks(data.pings, data.output("track-archive"))


def reconcile_topic_with_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that a consumer lost, duplicated or modified, per minute."""
    data = DataFolder(spark, data_dir)
    return reconcile.reconcile(data.records, data.served_positions)


def repair_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the serving table from the topic, and count the changes per day."""
    data = DataFolder(spark, data_dir)
    table = ServingTable(spark, data.output("repaired"))
    table.append(data.served_positions)
    return reconcile.repair(data.records, table, to_epoch_ms(TOPIC_COMPLETE_FROM))


def backfill_serving_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill vendor and weekday from the topic into a copy of the serving table, and return it."""
    data = DataFolder(spark, data_dir)
    table = ServingTable(spark, data.output("widened"))
    table.append(data.served_positions)
    maintenance.backfill_fleet_columns(data.records, table)
    table.register()
    return spark.table(VIEW_NAME).drop(DAY_PARTITION_COLUMN)
