"""Deterministic pseudorandom numbers generated by hashing a seed and a key.

Unlike ``rand(seed)``, the values do not depend on partitioning or row order. Task retries,
incremental reruns and different cluster sizes therefore all produce the same rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, pmod, shiftrightunsigned, xxhash64

from cabtrace.functions.numbers import ColumnOrName

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def seeded_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Hash a seed and the given columns into a 64-bit key."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    return xxhash64(lit(seed).cast("long"), *columns, *map(isnull, columns))


def uniform(key: ColumnOrName, stream_id: Column | str | int) -> Column:
    """Return a uniform random value in [0, 1). Different stream IDs give independent values."""
    bits = shiftrightunsigned(xxhash64(key, lit(stream_id)), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def uniform_integer(
    key: ColumnOrName, stream_id: Column | str | int, upper_bound: int
) -> Column:
    """Return a uniform random integer in ``[0, upper_bound)``."""
    return pmod(xxhash64(key, lit(stream_id)), lit(upper_bound))
