"""Run the three pipeline stages, or any built-in query, from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from cabtrace import schemas
from cabtrace.functions.clock import MinuteOfWeek, to_epoch_ms
from cabtrace.functions.draws import DEFAULT_SEED
from cabtrace.plans import densify, end_to_end, export, maintenance, reconcile, tracks
from cabtrace.queries import catalog
from cabtrace.session import build_session
from cabtrace.sources import serving_table
from cabtrace.sources.messages import KafkaTopic, MessageFolder, Transport
from cabtrace.sources.tables import read_pings, read_table, read_trips
from cabtrace.sources.versioned import DEFAULT_RETENTION_SECONDS
from cabtrace.sources.zone_files import read_zones
from cabtrace.streaming.batches import StreamConfig
from cabtrace.streaming.densify import densify_trip_stream
from cabtrace.streaming.ingest import ingest_events, quarantine_messages

log = logging.getLogger(__name__)


def transport(address: str) -> Transport:
    """``kafka://host:port,host:port/topic``, a ``.parquet`` dump, or a folder of text files."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"))
    return MessageFolder(
        address, "parquet" if address.rstrip("/").endswith(".parquet") else "text"
    )


def _cmd_densify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a ping store with one position per second of every trip."""
    pings_df = densify.densify_trips(
        spark, args.trips, args.zones, args.store, args.seed, args.prepared_maps
    )
    log.info("Stored %d pings in %s", pings_df.count(), args.store)


def _cmd_densify_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally densify the pickup dates not yet completed in a daily ping store."""
    store = densify.DailyPingStore(spark, args.store)
    store.reopen(args.redo)
    densifier = densify.Densifier(
        read_zones(spark, args.zones), args.seed, args.prepared_maps
    )
    store.build(read_trips(spark, args.trips), densifier)


def _cmd_densify_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Densify trip files as they arrive in a folder."""
    zones_df = read_zones(spark, args.zones)
    stream_config = StreamConfig(args.progress, args.every)
    densify_trip_stream(
        spark, args.trips, zones_df, args.store, stream_config, args.seed
    ).awaitTermination()


def _cmd_locate_minute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the pings for one minute of the week (default: now), computed directly from trips."""
    trips_df = read_trips(spark, args.trips)
    zones_df = read_zones(spark, args.zones)
    minute = MinuteOfWeek.at(args.at or datetime.now(UTC))
    densify.locate_at_minute(
        trips_df, zones_df, minute, args.seed, args.prepared_maps
    ).write.parquet(args.folder)


def _cmd_assign_zones(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every ping in a store, enriched with its containing zone and borough."""
    pings_df = read_pings(spark, args.store)
    zones_df = read_zones(spark, args.zones)
    tracks.assign_zones(pings_df, zones_df, args.prepared_maps).write.parquet(
        args.folder
    )


def _cmd_export_minute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the pings for one minute of the week (default: now) as events."""
    export.export_minute(
        read_pings(spark, args.store), args.at or datetime.now(UTC), args.messages
    )


def _cmd_export_schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every minute in a table of export runs exactly once."""
    minutes = export.launched_minutes(read_table(spark, args.runs, schemas.EXPORT_RUN))
    export.IdempotentMinuteExporter(spark, args.folder).publish(
        minutes, read_pings(spark, args.store)
    )


def _cmd_export_week(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill events for the week starting on the given Sunday."""
    export.export_week(read_pings(spark, args.store), args.sunday, args.folder).orderBy(
        "hour_start"
    ).show()


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest messages into a serving table, resuming from the last checkpoint."""
    stream_config = StreamConfig(args.progress, args.every)
    if args.dead_letters:
        query = quarantine_messages(
            spark,
            args.messages,
            args.table,
            args.dead_letters,
            stream_config,
            args.retention,
        )
    else:
        query = ingest_events(
            spark, args.messages, args.table, stream_config, args.retention
        )
    if args.compact_every:
        maintenance.run_alongside_stream(
            query, _table(spark, args).compact, args.compact_every
        )
    query.awaitTermination()


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against a serving table, registered as gpsdata."""
    serving_table.ServingTable(spark, args.table).register()
    spark.sql(args.statement).show(truncate=False)


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a serving table's new daily partitions. Rows are unchanged unless a cutoff is given."""
    if args.cutoff:
        maintenance.compact(_table(spark, args), to_epoch_ms(args.cutoff)).orderBy(
            "day_ms"
        ).show()
    else:
        _table(spark, args).compact()


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore missing rows and remove duplicates in a serving table, then show a per-day report."""
    table = _table(spark, args)
    complete_from_ms = to_epoch_ms(args.complete_from)
    if args.progress:
        report_df = reconcile.repair_from_consumed_records(
            spark, args.messages, args.progress, table, complete_from_ms
        )
    else:
        report_df = reconcile.repair(args.messages.read(spark), table, complete_from_ms)
    report_df.orderBy("day_ms").show()


def _cmd_widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a serving table's vendor and weekday columns from messages, then count rows by status."""
    table = _table(spark, args)
    maintenance.backfill_fleet_columns(args.messages.read(spark), table)
    table.read().groupBy("status").count().orderBy("status").show()


def _cmd_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the unused paths in a serving table that are past the retention period."""
    for path in _table(spark, args).expire():
        print(path)


def _table(spark: SparkSession, args: argparse.Namespace) -> serving_table.ServingTable:
    return serving_table.ServingTable(spark, args.table, args.retention)


def _cmd_all_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Densify trips, publish and ingest the given hours of one date, and count taxis per second."""
    counts_df = end_to_end.trips_to_serving_table(
        spark, args.trips, args.zones, args.folder, args.date, args.hours, args.seed
    )
    counts_df.orderBy("event_second").show()


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder; show its result or write it as Parquet."""
    result_df = catalog.get_all_queries()[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def list_queries() -> str:
    lines = []
    for module in catalog.QUERY_MODULES:
        lines += ["", module.__doc__.splitlines()[0]]
        lines += [
            f"  {name:30} {query.__doc__}"
            for name, query in catalog.get_module_queries(module).items()
        ]
    return "\n".join(lines[1:])


_ARGUMENTS = {
    "trips": {"help": "Parquet trip records"},
    "zones": {"help": "the zone map: a GeoJSON file or a Parquet table of features"},
    "store": {"help": "the ping store"},
    "runs": {"help": "a Parquet table of launches"},
    "messages": {"type": transport, "help": transport.__doc__},
    "table": {"help": "the serving table"},
    "progress": {"help": "a folder in which the stream records what it has read"},
    "folder": {"help": "the output folder"},
    "statement": {"help": "Spark SQL"},
    "query": {
        "choices": catalog.get_all_queries(),
        "metavar": "query",
        "help": "see the list command",
    },
    "data_dir": {"help": "a folder with one Parquet table per input"},
    "date": {"type": date.fromisoformat},
    "sunday": {"type": date.fromisoformat},
    "hours": {"type": int, "nargs": "+"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": [],
        "metavar": "DATE",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "an instant; UTC unless it names an offset",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running instead of stopping when drained",
    },
    "complete_from": {
        "type": datetime.fromisoformat,
        "help": "the instant from which no message has expired",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "drop doubled rows and those before this instant",
    },
    "--progress": {
        "metavar": "FOLDER",
        "help": "that of the table's stream; use only what it has read",
    },
    "--compact-every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "compact the table while it fills",
    },
    "--retention": {
        "type": float,
        "default": DEFAULT_RETENTION_SECONDS,
        "metavar": "SECONDS",
        "help": "how long replaced files are kept for running queries",
    },
    "--prepared-maps": {
        "metavar": "FOLDER",
        "help": "keep the prepared zone map here for the next run",
    },
    "--dead-letters": {
        "metavar": "FOLDER",
        "help": "keep unusable records here, with the reason",
    },
    "--output": {"metavar": "FOLDER", "help": "a folder that does not exist yet"},
}

_COMMANDS = {
    "densify": (_cmd_densify, "trips zones store --seed --prepared-maps"),
    "densify-daily": (
        _cmd_densify_daily,
        "trips zones store --redo --seed --prepared-maps",
    ),
    "densify-stream": (
        _cmd_densify_stream,
        "trips zones store progress --every --seed",
    ),
    "locate-minute": (
        _cmd_locate_minute,
        "trips zones folder --at --seed --prepared-maps",
    ),
    "assign-zones": (_cmd_assign_zones, "store zones folder --prepared-maps"),
    "export-minute": (_cmd_export_minute, "store messages --at"),
    "export-schedule": (_cmd_export_schedule, "runs store folder"),
    "export-week": (_cmd_export_week, "store sunday folder"),
    "ingest": (
        _cmd_ingest,
        "messages table progress --every --dead-letters --compact-every --retention",
    ),
    "sql": (_cmd_sql, "table statement"),
    "compact": (_cmd_compact, "table --cutoff --retention"),
    "repair": (_cmd_repair, "messages table complete_from --progress --retention"),
    "widen": (_cmd_widen, "messages table --retention"),
    "expired": (_cmd_expired, "table --retention"),
    "all-stages": (_cmd_all_stages, "trips zones folder date hours --seed"),
    "run": (_cmd_run, "query data_dir --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabtrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.job is None:
        print(list_queries())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabtrace").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
