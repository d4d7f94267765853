"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from cabtrace import schemas
from cabtrace.operators.zone_index import ZoneIndex
from cabtrace.plans.densify import summarise_trips
from cabtrace.queries.folder import DataFolder
from cabtrace.sources.tables import read_table_or_empty
from cabtrace.streaming import fleet, ingest, maps, sessions, zones
from cabtrace.streaming.batches import IncrementalTable, StreamConfig
from cabtrace.streaming.densify import densify_trip_stream


def stream_densify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify trip files as they arrive, then aggregate the stored pings by trip."""
    data = DataFolder(spark, data_dir)
    store_path = data.output("pings")
    config = StreamConfig(data.output("progress"))
    densify_trip_stream(
        spark, data.path("trips"), data.zones, store_path, config
    ).awaitTermination()
    return summarise_trips(read_table_or_empty(spark, store_path, schemas.TRACED_PING))


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, routing invalid records to a dead-letter table with a rejection reason."""
    data = DataFolder(spark, data_dir)
    table_path = data.output("positions")
    dead_letter_path = data.output("dead-letters")
    config = StreamConfig(data.output("progress"))
    ingest.quarantine_messages(
        spark, data.topic, table_path, dead_letter_path, config
    ).awaitTermination()
    return ingest.read_dead_letters(spark, dead_letter_path)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, deduplicating events that were published more than once."""
    data = DataFolder(spark, data_dir)
    table_path = data.output("events")
    config = StreamConfig(data.output("progress"))
    ingest.deduplicate_messages(
        spark, data.topic, table_path, config
    ).awaitTermination()
    return ingest.read_distinct_events(spark, table_path)


def stream_fleet_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active taxis per vendor and minute of event time."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(data, fleet.FleetPerMinute(spark, data.output("fleet")))


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of publish delay per minute of send time."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(
        data, fleet.DelayQuantiles(spark, data.output("delays"))
    )


def stream_sliding_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a position heatmap over a five-minute window that slides every minute."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(
        data, maps.SlidingHeatmap(spark, data.output("heatmap"))
    )


def stream_latest_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest taxi position in each grid cell."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(
        data, maps.LatestByCell(spark, data.output("last-seen"))
    )


def stream_ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into rides so that each fare is counted once."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(
        data, sessions.RideSessions(spark, data.output("sessions"))
    )


def stream_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxis and vendors per zone and minute."""
    data = DataFolder(spark, data_dir)
    return _run_stream_and_read(
        data,
        zones.ZoneOccupancy(spark, data.output("occupancy"), ZoneIndex(data.zones)),
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zones where live traffic is at least twice the baseline for that weekday and hour."""
    data = DataFolder(spark, data_dir)
    alerts = zones.SurgeAlerts(
        spark, data.output("surges"), ZoneIndex(data.zones), data.pings
    )
    return _run_stream_and_read(data, alerts)


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append final taxi counts per vendor and minute, with a five-minute watermark for late messages."""
    data = DataFolder(spark, data_dir)
    table_path = data.output("closed-minutes")
    config = StreamConfig(data.output("progress"))
    fleet.count_closed_minutes(spark, data.topic, table_path, config).awaitTermination()
    return fleet.read_closed_minutes(spark, table_path)


def _run_stream_and_read(data: DataFolder, table: IncrementalTable) -> DataFrame:
    table.start(data.topic, StreamConfig(data.output("progress"))).awaitTermination()
    return table.read()
