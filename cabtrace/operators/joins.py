"""Join helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

BROADCAST_LIMIT_SETTING = "spark.cabtrace.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_FIELD = 8

# A broadcast hash table is several times larger than its raw rows, so lower the limit on small heaps.
_HEAP_BYTES_PER_BROADCAST_BYTE = 48

# Hot key detection: minimum key frequency within the sample, and the sampling fraction.
_HOT_SHARE, _SAMPLE_SHARE = 0.01, 0.02


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table fits the broadcast limit. Triggers a job, so materialize expensive inputs first."""
    length_exprs = (
        f" + coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = (
        f"{_BYTES_PER_FIELD * (len(lookup.columns) + 1)}L{''.join(length_exprs)}"
    )
    size_bytes = lookup.selectExpr(f"sum({row_bytes})").first()[0] or 0
    spark = lookup.sparkSession
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    default_limit = min(
        DEFAULT_BROADCAST_LIMIT, heap_bytes // _HEAP_BYTES_PER_BROADCAST_BYTE
    )
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit))
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast limit.

    Larger tables are returned unchanged and use a shuffle join, where adaptive query execution
    splits skewed partitions. Intended for tables that scale with the zone map, not data volume.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Perform a null-safe shuffle join, salting the hot keys of ``left`` to avoid skew. See `salt_hot_keys`."""
    return join_null_safe(
        *salt_hot_keys(left, right, keys, salt_cols), [*keys, "_salt"], how
    ).drop("_salt")


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str | Column],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides to distribute the hot keys of ``left``.

    Hot-key rows in ``left`` are salted with a hash of ``salt_cols``, and the few matching rows in
    ``right`` are replicated for every salt value. Sampling only determines which keys are salted;
    inner, left, semi and anti joins return the same result as an unsalted join.
    """
    spark = left.sparkSession
    num_salts = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    key_hash = xxhash64(*keys)
    sample = left.select(key_hash.alias("key")).sample(_SAMPLE_SHARE, seed=0)
    is_hot = key_hash.isin(sample.freqItems(["key"], _HOT_SHARE).first()[0])
    left_salt = when(
        is_hot, pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int")
    ).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return left.withColumn("_salt", left_salt), right.withColumn("_salt", right_salts)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Perform a null-safe join to a lookup that scales with data volume: broadcast if it fits, otherwise salted."""
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how, salt_cols)
