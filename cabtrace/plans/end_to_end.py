"""Run all three pipeline stages end to end. Each stage reads only the previous stage's output."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cabtrace.functions.draws import DEFAULT_SEED
from cabtrace.plans.densify import densify_trips
from cabtrace.plans.export import export_hours
from cabtrace.sources import serving_table
from cabtrace.sources.messages import MessageFolder
from cabtrace.sources.tables import read_pings
from cabtrace.streaming.batches import StreamConfig
from cabtrace.streaming.ingest import ingest_events

# The sums skip NaN and infinity as well as nulls.
POSITIONS_PER_SECOND_SQL = """
    SELECT (`timestamp` - pmod(`timestamp`, 1000)) div 1000 AS event_second,
           count(*) AS positions,
           count_if(lat IS NOT NULL AND lon IS NOT NULL) AS located,
           round(sum(fare_amount) FILTER (WHERE abs(fare_amount) < double('inf')), 2) AS fare_sum,
           round(sum(total_profit) FILTER (WHERE abs(total_profit) < double('inf')), 2) AS profit_sum
    FROM IDENTIFIER(:view)
    GROUP BY event_second"""

# Pre-aggregate duplicates so that counting distinct events needs no second pass.
DAILY_CONTROL_TOTALS_SQL = """
    SELECT day_ms, sum(copies) AS positions, count(*) AS events,
           sum((`timestamp` - day_ms) * copies) AS ms_sum
    FROM (SELECT day_ms, `timestamp`, count(*) AS copies
          FROM IDENTIFIER(:view)
          GROUP BY day_ms, `timestamp`, lat, lon, fare_amount, tip_amount, total_profit)
    GROUP BY day_ms"""


def query_positions_per_second(
    spark: SparkSession, view: str = serving_table.VIEW_NAME
) -> DataFrame:
    """Query the registered serving table for position counts and fare and profit totals per second."""
    return spark.sql(POSITIONS_PER_SECOND_SQL, args={"view": view})


def query_control_totals(
    spark: SparkSession, view: str = serving_table.VIEW_NAME
) -> DataFrame:
    """Query the registered serving table for daily row counts, distinct events and timestamp checksums."""
    return spark.sql(DAILY_CONTROL_TOTALS_SQL, args={"view": view})


def trips_to_serving_table(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    day: date,
    hours: Collection[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Densify trips, publish the given hours of ``day``, ingest them and query the serving table.

    Writes ``pings``, ``messages``, ``positions`` and ``progress`` under ``output_dir``. Messages are
    compressed and appended, so rerunning the same hours into the same directory creates duplicates.
    """
    pings_path = f"{output_dir}/pings"
    transport = MessageFolder(f"{output_dir}/messages", compressed=True)
    densify_trips(spark, trips_path, zones_path, pings_path, seed)
    export_hours(read_pings(spark, pings_path), day, hours, transport)
    stream_config = StreamConfig(f"{output_dir}/progress")
    ingest_events(
        spark, transport, f"{output_dir}/positions", stream_config
    ).awaitTermination()
    serving_table.ServingTable(spark, f"{output_dir}/positions").register()
    return query_positions_per_second(spark)


def serving_summary(spark: SparkSession, start_ms: int, stop_ms: int) -> DataFrame:
    """Summarize the registered serving table: rows, days, latest timestamp and rows in a time range."""
    table = spark.table(serving_table.VIEW_NAME)
    range_count = (
        serving_table.between(table, start_ms, stop_ms).select(count("*")).scalar()
    )
    return table.select(
        count("*").alias("positions"),
        count_distinct(serving_table.DAY_PARTITION_COLUMN).alias("days"),
        F.max("timestamp").alias("newest_ms"),
    ).withColumn("range_positions", range_count)
