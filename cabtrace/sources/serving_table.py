"""Serving table with one row per ingested message, partitioned by the UTC day of its event time."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from cabtrace import schemas
from cabtrace.functions.clock import DAY_MS
from cabtrace.functions.numbers import floor_to
from cabtrace.sources.versioned import (
    APPENDED,
    DEFAULT_RETENTION_SECONDS,
    Rewrite,
    VersionedTable,
    quoted,
)

# SQL view name that dashboards use to query the table.
VIEW_NAME = "gpsdata"

DAY_PARTITION_COLUMN = "day_ms"

# The extended schema adds two message fields and a status column indicating whether they are known.
FLEET_FIELDS = ("vendor_id", "day_of_week")
EXTENDED_COLUMNS = (*FLEET_FIELDS, "status")
FILLED = "filled"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

# Sorted runs below this size are compacted again to avoid small files.
SMALL_RUN_BYTES = 128 * 2**20

_STORAGE_SCHEMA = StructType(
    [*schemas.POSITION, StructField(DAY_PARTITION_COLUMN, LongType())]
)


class ServingTable(VersionedTable):
    """Single access point for ingestion, maintenance and SQL. Creates the table if it does not exist.

    Reads return the six position columns and ``day_ms``. No file spans two days, so a ``timestamp`` filter
    reads only the footers of other days' files, and a ``day_ms`` filter prunes them entirely; see `between`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = DEFAULT_RETENTION_SECONDS,
    ) -> None:
        super().__init__(spark, path, DAY_PARTITION_COLUMN, retention_seconds)
        self.create(_STORAGE_SCHEMA)

    def register(self, name: str = VIEW_NAME) -> None:
        """Register the table, even if empty, as a temp view. Each query sees the latest committed version.

        The view's schema is fixed at registration. Register again to pick up columns added later.
        """
        self._spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {quoted(name)} AS {self.as_select()}"
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append positions or decoded messages. An extended table also stores each message's vendor and weekday."""
        extended_columns = (
            get_extended_columns(self.latest().schema.names)
            if set(FLEET_FIELDS) <= set(df.columns)
            else []
        )
        if extended_columns and "status" not in df.columns:
            df = df.withColumn("status", lit(FILLED))
        super().append(to_positions(df, extended_columns), batch)

    def compact(self, small_run_bytes: int = SMALL_RUN_BYTES) -> None:
        """Compact each day's new batches into one *run*: a few files sorted by time. Rows are unchanged.

        Large runs are neither read nor rewritten until the rest of the day reaches a comparable size, so the
        cost scales with the appended data rather than the partition size; see `select_compaction_dirs`.
        """
        with self.rewriting() as rewrite:
            days = (
                day
                for day, kinds in rewrite.version.kinds().items()
                if APPENDED in kinds
            )
            dirs_by_day = (
                select_compaction_dirs(rewrite.version.sizes(day), small_run_bytes)
                for day in days
            )
            compaction_dirs = [
                directory for day_dirs in dirs_by_day for directory in day_dirs
            ]
            overwrite_day_partitions(
                rewrite, rewrite.read(compaction_dirs), compaction_dirs, "merged"
            )


def select_compaction_dirs(
    sizes: Sequence[tuple[int, str, str]], small_run_bytes: int
) -> list[str]:
    """Select the directories to compact from one day's `Version.sizes`.

    Selects all appended batches, plus each run that is small or at most twice the size selected so far.
    A large run therefore grows by at least half on each rewrite, and each remaining run is more than twice
    the size of the previous one. Rewrites per row and runs per day are both logarithmic in the partition size.
    """
    selected = {directory: size for size, kind, directory in sizes if kind == APPENDED}
    for size, kind, directory in sizes:
        if kind != APPENDED and (
            size < small_run_bytes or size <= 2 * sum(selected.values())
        ):
            selected[directory] = size
    return list(selected)


def overwrite_day_partitions(
    rewrite: Rewrite, positions: DataFrame, days: Collection[object] | None, kind: str
) -> None:
    """Overwrite the given days, or the whole table if ``days`` is None, with positions sorted by time."""
    if days is None or days:
        rewrite.replace(
            to_positions(positions, get_extended_columns(positions.columns)),
            days,
            ("timestamp",),
            kind,
        )


def get_extended_columns(columns: Collection[str]) -> list[str]:
    """Return the extended-schema columns that are present in ``columns``."""
    return [name for name in EXTENDED_COLUMNS if name in columns]


def to_positions(events: DataFrame, extended_columns: Sequence[str] = ()) -> DataFrame:
    """Select the six position columns, any ``extended_columns``, and the start of the event's UTC day."""
    return events.select(
        *schemas.POSITION.names,
        *extended_columns,
        floor_to("timestamp", DAY_MS).alias(DAY_PARTITION_COLUMN),
    )


def collect_distinct_days(positions: DataFrame) -> list[int]:
    """Collect the distinct day partition values. Their low cardinality makes this safe on the driver."""
    return [
        row[0] for row in positions.select(DAY_PARTITION_COLUMN).distinct().collect()
    ]


def between(positions: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Filter to timestamps in ``[start_ms, stop_ms)``, pruning day partitions on a serving table."""
    if DAY_PARTITION_COLUMN in positions.columns:
        positions = positions.filter(
            (col(DAY_PARTITION_COLUMN) > start_ms - DAY_MS)
            & (col(DAY_PARTITION_COLUMN) < stop_ms)
        )
    return positions.filter(
        (col("timestamp") >= start_ms) & (col("timestamp") < stop_ms)
    )
