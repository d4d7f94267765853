"""Input tables of a data folder, and the fixed arguments used by the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabtrace import schemas
from cabtrace.functions.clock import MinuteOfWeek
from cabtrace.sources.messages import MessageFolder
from cabtrace.sources.scratch import create_scratch_dir
from cabtrace.sources.tables import read_pings, read_table, read_trips
from cabtrace.sources.zone_files import read_zones

# Reference time (a Friday evening) that exports are shifted to and dashboards report on.
RUN_INSTANT = datetime(2025, 6, 6, 22, 3, 17, tzinfo=UTC)
RUN_DATE = RUN_INSTANT.date()
RUN_MINUTE = MinuteOfWeek.at(RUN_INSTANT)
EVENING_HOURS = (21, 22)

# Maintenance drops positions before the cutoff and treats the topic as complete from TOPIC_COMPLETE_FROM.
POSITION_RETENTION_CUTOFF = datetime(2025, 6, 3, tzinfo=UTC)
TOPIC_COMPLETE_FROM = datetime(2025, 6, 6, 21, tzinfo=UTC)

# Models are trained on trips before this date and tested on the rest.
TEST_START_DATE = date(2025, 4, 1)


class DataFolder:
    """Reads tables named ``{name}.parquet``; each may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def path(self, table: str) -> str:
        return f"{self._path}/{table}.parquet"

    def output(self, label: str) -> str:
        """Return a new output path in the session's shared scratch space."""
        return f"{create_scratch_dir(self._spark, label)}/output"

    @property
    def trips(self) -> DataFrame:
        """The latest monthly trip file."""
        return read_trips(self._spark, self.path("trips"))

    @property
    def history(self) -> DataFrame:
        """The archive of historical trips."""
        return read_trips(self._spark, self.path("trip_history"))

    @property
    def zones(self) -> DataFrame:
        return read_zones(self._spark, self.path("zones"))

    @property
    def zone_files(self) -> DataFrame:
        """Raw files with partial updates to the zone map."""
        return read_table(self._spark, self.path("zone_files"), schemas.ZONE_FILE)

    @property
    def pings(self) -> DataFrame:
        return read_pings(self._spark, self.path("pings"))

    @property
    def export_runs(self) -> DataFrame:
        return read_table(self._spark, self.path("export_runs"), schemas.EXPORT_RUN)

    @property
    def topic(self) -> MessageFolder:
        """A dump of the topic."""
        return MessageFolder(self.path("gps_messages"), "parquet")

    @property
    def records(self) -> DataFrame:
        return self.topic.read(self._spark)

    @property
    def served_positions(self) -> DataFrame:
        """The position rows written by a consumer of the topic."""
        return read_table(self._spark, self.path("served_positions"), schemas.POSITION)

    @property
    def positions(self) -> DataFrame:
        """The serving table."""
        return read_table(self._spark, self.path("gps_positions"), schemas.POSITION)
