"""The individual steps of the three pipeline stages, each run over a full table.

Use them to inspect intermediate results when validating a new input or debugging an incorrect value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cabtrace import schemas
from cabtrace.functions import clock, geojson
from cabtrace.operators import events, pings, trips
from cabtrace.operators.expand import explode_range, estimate_task_count
from cabtrace.operators.trips import MATCH_KEYS
from cabtrace.plans import densify, end_to_end, export
from cabtrace.queries.folder import RUN_DATE, RUN_MINUTE, DataFolder
from cabtrace.sources import ping_store, serving_table
from cabtrace.sources.messages import MessageFolder
from cabtrace.sources.tables import read_pings, read_table
from cabtrace.streaming import ingest
from cabtrace.streaming.batches import StreamConfig


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly file with the fixed trip schema."""
    return DataFolder(spark, data_dir).trips


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone map, parsing each Polygon and MultiPolygon into a typed multipolygon."""
    data = DataFolder(spark, data_dir)
    return data.zones.withColumn("geometry", geojson.multipolygon("geometry"))


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip columns used downstream."""
    return trips.project_trips(DataFolder(spark, data_dir).trips)


def trip_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup weekday (1 = Sunday)."""
    return project_trips(spark, data_dir).select("trip_id", "day_of_week")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration from timestamps truncated to whole seconds."""
    return project_trips(spark, data_dir).select("trip_id", "duration_seconds")


def trip_total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's total profit as fare plus tip."""
    return project_trips(spark, data_dir).select("trip_id", "total_profit")


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every feature of its pickup zone."""
    data = DataFolder(spark, data_dir)
    return trips.join_zone_features(
        data.trips.select("trip_id", "pulocationid"), data.zones, "pu"
    )


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every feature of its drop-off zone."""
    data = DataFolder(spark, data_dir)
    return trips.join_zone_features(
        data.trips.select("trip_id", "dolocationid"), data.zones, "do"
    )


def sample_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random start and end point for each trip in the monthly file."""
    data = DataFolder(spark, data_dir)
    return densify.sample_endpoints(data.trips, data.zones)


def make_trip_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-point line for each trip, or null if either endpoint is missing."""
    points = [
        struct(col(f"{prefix}_lon").alias("x"), col(f"{prefix}_lat").alias("y"))
        for prefix in ("pu", "do")
    ]
    line = when(isnotnull("pu_lon") & isnotnull("do_lon"), array(*points))
    return sample_zone_points(spark, data_dir).select(*MATCH_KEYS, line.alias("line"))


def expand_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each trip into one row per second, with a zero-based sequence number."""
    trips_df = trips.with_derived_columns(DataFolder(spark, data_dir).trips)
    ping_count = trips.ping_count()
    trips_df = trips_df.select("trip_id", "duration_seconds")
    return explode_range(
        trips_df, lit(0), ping_count, "seq", estimate_task_count(trips_df, ping_count)
    )


def interpolate_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's fraction along its trip's line and the interpolated point."""
    point = when(isnotnull("lon"), struct(col("lon").alias("x"), col("lat").alias("y")))
    pings_df = _generate_pings(spark, data_dir, by_duration=True)
    return pings_df.select(*MATCH_KEYS, "seq", "fraction", point.alias("point"))


def extract_lat_lon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's latitude and longitude."""
    return _generate_pings(spark, data_dir, by_duration=True).select(
        *MATCH_KEYS, "seq", "lat", "lon"
    )


def ping_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ping's timestamp as the truncated pickup time plus ``seq`` seconds."""
    return _generate_pings(spark, data_dir).select(*MATCH_KEYS, "seq", "timestamp")


def ping_clock_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's hour, minute and second, with its trip's pickup weekday."""
    fields = ("day_of_week", "hour", "minute", "second")
    return _generate_pings(spark, data_dir).select(*MATCH_KEYS, "seq", *fields)


def ping_subsecond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's random sub-second offset."""
    return _generate_pings(spark, data_dir, by_duration=True).select(
        *MATCH_KEYS, "seq", "microsecond"
    )


def project_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the monthly file's pings in the twelve-column ping schema, without storing them."""
    return _generate_pings(spark, data_dir).select(*schemas.PING.names)


def write_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ping store partitioned by weekday and hour, and read it back."""
    data = DataFolder(spark, data_dir)
    store_path = data.output("pings")
    ping_store.write_pings(data.pings, store_path)
    return read_pings(spark, store_path)


def scan_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ping store with the fixed ping schema."""
    return DataFolder(spark, data_dir).pings


def slice_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored pings to Friday 22:03, across all weeks."""
    return pings.slice_minute(DataFolder(spark, data_dir).pings, RUN_MINUTE)


def order_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored pings for Friday 22:03 into publish order."""
    return pings.sort_by_time_of_day(slice_minute(spark, data_dir))


def rebase_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each ping to the run date, preserving its time of day and dropping its clock fields."""
    rebased_ts = timestamp_micros(
        events.event_micros(clock.midnight_epoch_second(RUN_DATE))
    )
    return (
        scan_pings(spark, data_dir)
        .withColumn("timestamp", rebased_ts)
        .select(*schemas.MESSAGE.names)
    )


def event_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each ping to the run date, with its timestamp in fractional epoch milliseconds."""
    millis = events.fractional_millis(unix_micros("timestamp")).cast("double")
    return rebase_event_time(spark, data_dir).withColumn("timestamp", millis)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ping as a JSON message for the run date."""
    return export.encode_messages_for_day(DataFolder(spark, data_dir).pings, RUN_DATE)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pings to a message folder and read the messages back."""
    folder = MessageFolder(DataFolder(spark, data_dir).output("messages"))
    folder.publish(encode_events(spark, data_dir))
    return events.decode_published_messages(folder.read(spark).select("value")).drop(
        "value"
    )


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset and return the consumed records."""
    data = DataFolder(spark, data_dir)
    output_path = data.output("records")
    config = StreamConfig(data.output("progress"))
    config.configure(data.topic.stream(spark).writeStream.format("parquet")).start(
        output_path
    ).awaitTermination()
    return read_table(spark, output_path, schemas.TOPIC_RECORD)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into typed fields, or a rejection reason if it is invalid."""
    decoded_df = events.decode(DataFolder(spark, data_dir).records)
    fields = (
        when(isnull("reason"), col(name)).alias(name) for name in schemas.EVENT.names
    )
    return decoded_df.select("partition_id", "message_offset", *fields, "reason")


def project_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six serving columns from each valid message."""
    valid_df = events.decode_valid_events(DataFolder(spark, data_dir).records)
    return serving_table.to_positions(valid_df).drop(serving_table.DAY_PARTITION_COLUMN)


def append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, restart the stream with no new input, and return the serving table."""
    data = DataFolder(spark, data_dir)
    table_path = data.output("positions")
    config = StreamConfig(data.output("progress"))
    for _ in range(2):
        ingest.ingest_events(spark, data.topic, table_path, config).awaitTermination()
    return (
        serving_table.ServingTable(spark, table_path)
        .read()
        .drop(serving_table.DAY_PARTITION_COLUMN)
    )


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query taxis and fares per second with SQL, on a table registered before it was populated."""
    data = DataFolder(spark, data_dir)
    table = serving_table.ServingTable(spark, data.output("positions"))
    table.register()
    table.append(data.positions)
    return end_to_end.query_positions_per_second(spark)


def _generate_pings(
    spark: SparkSession, data_dir: str, by_duration: bool = False
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return pings.expand_legs(
        densify.Densifier(data.zones).legs(data.trips, by_duration=by_duration)
    )
