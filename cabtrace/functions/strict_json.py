"""Strict, standards-compliant JSON parsing on top of Spark's JSON reader.

By default Spark accepts single quotes and NaN, and ignores any content after the first value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

from cabtrace.functions.numbers import ColumnOrName, as_column, is_finite

# Populated in a parsed struct when the JSON is malformed or a field does not match its declared type.
CORRUPT_RECORD_FIELD = "_mismatch"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for a ``body`` that uses it several times."""
    return transform(array(value), body)[0]


def parse_object(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse the given top-level fields plus ``CORRUPT_RECORD_FIELD``. Duplicate keys keep the last value."""
    options = {
        **_STRICT_JSON_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    }
    return from_json(text, f"{schema_ddl}, {CORRUPT_RECORD_FIELD} string", options)


def is_single_object(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one JSON object, otherwise false.

    The text is parsed as the first element of an array, followed by a sentinel derived from its
    hash. The parser only reaches the sentinel if the text is complete and has no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    sentinel_matches = let(
        from_json(wrapped_json, "array<struct<_seal:bigint>>", _STRICT_JSON_OPTIONS),
        lambda values: (size(values) == 2) & (get(values, 1)["_seal"] == sentinel),
    )
    return coalesce(
        as_column(text).rlike(r"^[ \t\r\n]*\{") & sentinel_matches, lit(False)
    )


def is_missing_or_null(variant: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return variant.isNull() | is_variant_null(variant)


def as_string(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def as_int(variant: Column) -> Column:
    """Return the value if it is an integer literal that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("int"))


def as_double(variant: Column) -> Column:
    """Return the value if it is a finite, unquoted number, otherwise null."""
    number = variant.try_cast("double")
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number & is_finite(number), number)
