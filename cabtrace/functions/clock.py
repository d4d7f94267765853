"""Date and time helpers based on integer epoch seconds.

Timestamps without a time zone are treated as UTC and time fields use integer arithmetic, so no
result depends on the session or system time zone. Weekdays run from 1 (Sunday) to 7 (Saturday).
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring_index,
    trunc,
    unix_timestamp,
    when,
)

from cabtrace.functions.numbers import ColumnOrName, as_column, floor_div

MINUTE, HOUR, DAY = 60, 3_600, 86_400
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
SECOND_US = 1_000_000

_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800
_DAYS_FROM_SUNDAY_TO_EPOCH = 4


def to_epoch_second(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, rounding down."""
    timestamp_col = as_column(timestamp)
    # On TIMESTAMP_NTZ, `unix_timestamp` is a single division, but it rounds up before 1970.
    epoch_second = unix_timestamp(timestamp_col)
    return when(epoch_second > 0, epoch_second).otherwise(
        (timestamp_col - expr(_YEAR_ONE)).cast("long") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH
    )


def to_timestamp_ntz(epoch_second: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + as_column(epoch_second).cast(
        "interval second"
    )


def start_of_day(day: date) -> Column:
    """Return midnight on a date as a TIMESTAMP_NTZ literal, usable in Parquet scan filters."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def weekday(epoch_second: ColumnOrName) -> Column:
    return (
        pmod(floor_div(epoch_second, DAY) + _DAYS_FROM_SUNDAY_TO_EPOCH, lit(7)) + 1
    ).cast("int")


def hour_of_day(epoch_second: ColumnOrName) -> Column:
    return _extract_time_field(epoch_second, HOUR, DAY)


def minute_of_hour(epoch_second: ColumnOrName) -> Column:
    return _extract_time_field(epoch_second, MINUTE, HOUR)


def second_of_minute(epoch_second: ColumnOrName) -> Column:
    return pmod(epoch_second, lit(MINUTE)).cast("int")


def epoch_second_to_date(epoch_second: ColumnOrName) -> Column:
    return date_from_unix_date(floor_div(epoch_second, DAY).cast("int"))


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(as_column(timestamp).cast("date"), "month")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def _extract_time_field(epoch_second: ColumnOrName, unit: int, period: int) -> Column:
    return call_function("div", pmod(epoch_second, lit(period)), lit(unit)).cast("int")


def to_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def to_epoch_ms(instant: datetime) -> int:
    return round(to_utc(instant).timestamp() * SECOND_MS)


def midnight_epoch_second(day: date) -> int:
    return int(datetime.combine(day, time(), UTC).timestamp())


def date_to_weekday(day: date) -> int:
    return day.isoweekday() % 7 + 1


@dataclass(frozen=True)
class MinuteOfWeek:
    """One of the 10,080 minutes of a week, independent of the calendar date."""

    day_of_week: int
    hour: int
    minute: int

    def __post_init__(self) -> None:
        if not (
            1 <= self.day_of_week <= 7 and 0 <= self.hour < 24 and 0 <= self.minute < 60
        ):
            raise ValueError(f"{self} is not a minute of the week")

    @classmethod
    def at(cls, instant: datetime) -> "MinuteOfWeek":
        utc = to_utc(instant)
        return cls(date_to_weekday(utc), utc.hour, utc.minute)

    @property
    def second_of_day(self) -> int:
        return self.hour * HOUR + self.minute * MINUTE
