"""Streaming version of stage one: densify trip files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabtrace.functions.draws import DEFAULT_SEED
from cabtrace.plans.densify import Densifier
from cabtrace.sources.ping_store import write_clustered_pings
from cabtrace.sources.tables import stream_trips
from cabtrace.streaming.batches import StreamConfig, get_batch_dir


def densify_trip_stream(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    store_path: str,
    stream_config: StreamConfig,
    seed: int = DEFAULT_SEED,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append pings for each new trip file to the ping store, in one directory per batch.

    The zone map is prepared once. A replayed batch overwrites its own directory. Random draws
    depend only on the seed and the trip, so the output matches that of a single batch job.
    """
    densifier = Densifier(zones, seed)

    def append_batch(trips: DataFrame, batch_id: int) -> None:
        with densifier.staged_pings(trips) as pings:
            write_clustered_pings(pings, get_batch_dir(spark, store_path, batch_id))

    return stream_config.for_each_batch(
        stream_trips(spark, trips_path, files_per_batch), append_batch
    )
