"""Serialize pings to JSON messages and deserialize messages to typed events."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnull,
    split,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import IntegerType

from cabtrace import schemas
from cabtrace.functions import strict_json as json
from cabtrace.functions.clock import HOUR, MINUTE, SECOND_US
from cabtrace.functions.numbers import finite_or_null
from cabtrace.operators.expand import evaluate_once

# Exclusive upper bound on event time in epoch milliseconds (2100-01-01 UTC).
EVENT_TIME_LIMIT_MS = 4_102_444_800_000

_MESSAGE_FIELDS = schemas.MESSAGE.names
_INTEGER_FIELDS = [
    field.name for field in schemas.MESSAGE if field.dataType == IntegerType()
]
_DOUBLE_FIELDS = [
    name for name in _MESSAGE_FIELDS if name not in (*_INTEGER_FIELDS, "timestamp")
]

# Canonical producer format: all eight fields in schema order, each either null or a number with
# few enough digits that it cannot overflow its type.
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,8}+)"
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]{0,19}+)(?:\.[0-9]{1,40}+)?+(?:[eE][-+]?[0-9]{1,2}+)?+"
)
_CANONICAL_JSON_PATTERN = r"\A\{%s\}\z" % ", ?".join(
    f'"{name}": ?(?:{_INTEGER_PATTERN if name in _INTEGER_FIELDS else _NUMBER_PATTERN}|null)'
    for name in _MESSAGE_FIELDS
)


def event_micros(midnight: Column | int) -> Column:
    """Return epoch microseconds for a ping's time of day on the date starting at epoch second ``midnight``.

    The time fields are summed, so a microsecond value of 1,000,000 carries into the next second.
    """
    hours = col("hour").cast("long")
    minutes = col("minute").cast("long")
    epoch_seconds = hours * HOUR + minutes * MINUTE + col("second") + midnight
    return epoch_seconds * SECOND_US + col("microsecond")


def fractional_millis(micros: Column) -> Column:
    """Convert epoch microseconds to milliseconds with three exact decimal places."""
    return micros.cast("decimal(19,0)") * expr("0.001BD")


def encode(event_us: Column) -> Column:
    """Serialize a ping with event time ``event_us``. Non-finite values become null, as JSON cannot represent them."""
    values = {name: finite_or_null(name) for name in _DOUBLE_FIELDS} | {
        "timestamp": fractional_millis(event_us)
    }
    message = struct(
        *(values.get(name, col(name)).alias(name) for name in _MESSAGE_FIELDS)
    )
    return to_json(message, {"ignoreNullFields": "false"})


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed fields of published messages, with event time in epoch microseconds as ``event_us``."""
    event_us = floor(col("timestamp") * 1_000 + 0.5).alias("event_us")
    fields = (event_us if name == "timestamp" else name for name in _MESSAGE_FIELDS)
    return _parse_messages(messages).select(*messages.columns, *fields)


def decode(records: DataFrame) -> DataFrame:
    """Parse and validate messages, adding the `schemas.EVENT` columns and a rejection ``reason``.

    ``reason`` is null for valid messages. Otherwise it is the first of these that applies:

    - ``malformed``: ``value`` is not exactly one strict JSON object.
    - ``bad_time``: ``timestamp`` is not a number in [0, `EVENT_TIME_LIMIT_MS`).
    - ``bad_field``: another known field has a non-null value that does not fit its numeric type.

    Unknown fields and out-of-range coordinates are accepted. Duplicate keys take their last value.
    """
    event_time = col("timestamp")
    in_range = (event_time >= 0) & (event_time < EVENT_TIME_LIMIT_MS)
    reason = (
        when(col("_fault") == "malformed", "malformed")
        .when(event_time.isNull() | ~in_range, "bad_time")
        .otherwise(col("_fault"))
    )
    event_ms = when(in_range, floor(event_time))
    return (
        _parse_messages(records)
        .withColumns({"timestamp": event_ms, "reason": reason})
        .drop("_fault")
    )


def decode_valid_events(records: DataFrame) -> DataFrame:
    """Decode topic records, keep the valid events and drop the raw payload."""
    return decode(records).filter(isnull("reason")).drop("value", "reason")


def _parse_messages(records: DataFrame) -> DataFrame:
    """Add the `schemas.MESSAGE` columns and ``_fault``, which reports errors other than ``bad_time``.

    Nearly all messages match the canonical regex and take a fast path that splits on commas.
    The rest fall back to strict validation, which parses the JSON twice.
    """
    payload = substring_index("value", "}", 1)
    parsed = evaluate_once(
        records.withColumn("_unusual", _parse_noncanonical_json()),
        _parsed=col("_unusual"),
        _pairs=when(isnull("_unusual"), split(payload, ",")),
    )
    field_exprs = (f"""CASE WHEN _parsed IS NOT NULL THEN _parsed.`{field.name}`
                 WHEN NOT endswith(_pairs[{i}], 'null')
                 THEN CAST(substring_index(_pairs[{i}], ':', -1) AS {field.dataType.simpleString()})
            END AS `{field.name}`""" for i, field in enumerate(schemas.MESSAGE))
    return parsed.select(
        *records.columns, *map(expr, field_exprs), col("_parsed._fault")
    )


@cache
def _parse_noncanonical_json() -> Column:
    """Return a struct of the eight message fields and ``_fault``, or null for canonical messages."""

    def cast_and_validate(fields: Column) -> Column:
        values = {
            name: (json.as_int if name in _INTEGER_FIELDS else json.as_double)(
                fields[name]
            ).alias(name)
            for name in _MESSAGE_FIELDS
        }
        type_errors = (
            ~json.is_missing_or_null(fields[n]) & values[n].isNull()
            for n in _INTEGER_FIELDS + _DOUBLE_FIELDS
        )
        error_code = when(fields.isNull(), "malformed").when(
            reduce(or_, type_errors, fields[json.CORRUPT_RECORD_FIELD].isNotNull()),
            "bad_field",
        )
        return struct(*values.values(), error_code.alias("_fault"))

    variant_fields = json.parse_object(
        "value", ", ".join(f"{name} variant" for name in _MESSAGE_FIELDS)
    )
    is_noncanonical = isnull("value") | ~col("value").rlike(_CANONICAL_JSON_PATTERN)
    return when(
        is_noncanonical,
        json.let(
            when(json.is_single_object("value"), variant_fields), cast_and_validate
        ),
    )
