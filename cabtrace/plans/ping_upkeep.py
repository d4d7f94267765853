"""Rewriting, checking and sampling the ping store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    struct,
    unix_micros,
    when,
)

from cabtrace import schemas
from cabtrace.functions import clock
from cabtrace.functions.clock import SECOND_US
from cabtrace.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from cabtrace.functions.geo import has_coordinates, is_valid_position
from cabtrace.functions.numbers import floor_div, is_finite, sum_where
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.ordered import top_n_per_group
from cabtrace.sources.ping_store import PARTITION_COLUMNS, write_pings
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import overwrite, read_pings

_DUPLICATE_ROW_CHECK = "repeated_row"
_PROFIT_TOLERANCE = 0.005


def partition_ping_store(pings: DataFrame, path: str) -> DataFrame:
    """Rewrite pings by weekday and hour, and return check figures per folder of the new store."""
    write_pings(pings, path)
    # One pass by minute and vendor spares the two distinct counts a copy of every row each.
    groups = (
        read_pings(pings.sparkSession, path)
        .groupBy(*PARTITION_COLUMNS, "minute", "vendor_id")
        .agg(
            count("*").alias("pings"),
            count_if(has_coordinates()).alias("located"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.sum("microsecond").alias("microseconds"),
        )
    )
    return groups.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("pings").alias("pings"),
        F.sum("located").alias("located"),
        count_distinct("minute").alias("minutes"),
        count_distinct("vendor_id").alias("vendors"),
        F.min("first").alias("first_timestamp"),
        F.max("last").alias("last_timestamp"),
        F.sum("microseconds").alias("microsecond_sum"),
    )


def row_checks() -> dict[str, Column]:
    """The checks that a ping can fail on its own; each is true where it fails."""
    second = floor_div(unix_micros("timestamp"), SECOND_US)
    stored = col("total_profit")
    computed = col("fare_amount") + col("tip_amount")
    differs = (
        is_finite(stored)
        & is_finite(computed)
        & (F.abs(stored - computed) > _PROFIT_TOLERANCE)
    )
    return {
        "null_position": ~has_coordinates(),
        "position_out_of_range": has_coordinates() & ~is_valid_position(),
        "clock_mismatch": (col("hour") != clock.hour_of_day(second))
        | (col("minute") != clock.minute_of_hour(second))
        | (col("second") != clock.second_of_minute(second)),
        "weekday_mismatch": col("day_of_week") != clock.weekday(second),
        "microsecond_out_of_range": ~col("microsecond").between(0, SECOND_US - 1),
        "profit_mismatch": (stored.isNull() != computed.isNull()) | differs,
    }


def find_invalid_pings(pings: DataFrame) -> DataFrame:
    """The pings that fail a check, with the ``failed_checks`` and their number of ``copies``.

    A row that occurs n times is listed with 1 copy if it fails on its own, and with n - 1 copies
    that fail ``repeated_row`` as well.
    """
    checks = row_checks()
    is_failing = coalesce(greatest(*checks.values()), lit(False))
    faults = array_compact(
        array(*(when(fails, name) for name, fails in checks.items()))
    )
    listings = array(
        struct(
            col("faults").alias("failed_checks"), lit(1).cast("long").alias("copies")
        ),
        struct(
            array_append("faults", _DUPLICATE_ROW_CHECK).alias("failed_checks"),
            (col("count") - 1).alias("copies"),
        ),
    )
    return (
        pings.groupBy(*schemas.PING.names)
        .count()
        .filter(is_failing | (col("count") > 1))
        .withColumn("faults", faults)
        .select(*schemas.PING.names, inline(listings))
        .filter("copies > 0 AND size(failed_checks) > 0")
    )


def validate_ping_store(pings: DataFrame, failing_path: str) -> DataFrame:
    """Write the `failing_pings` and return, for every check, how many of all rows fail it."""
    failing = overwrite(find_invalid_pings(pings), failing_path)
    names = [*row_checks(), _DUPLICATE_ROW_CHECK]
    counts = failing.select(
        *(
            sum_where(array_contains("failed_checks", name), "copies").alias(name)
            for name in names
        )
    )
    return counts.unpivot([], names, "check_name", "failing").withColumn(
        "total", lit(pings.count()).cast("long")
    )


def sample_by_hour(
    pings: DataFrame, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A uniform sample of ``size`` pings from each hour of the week, weighted back to the whole.

    Every row waits a random, exponential time and the first to finish are drawn. Equal rows
    cannot be told apart, so they are drawn as a group: of n copies, the next one finishes after
    a further exponential time divided by the number still waiting.
    """
    columns = schemas.PING.names

    def wait(nth: Column) -> Column:
        return -log1p(-uniform("key", nth)) / (col("copies") - nth)

    strata = materialize(
        pings.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("stratum_rows")),
        "strata",
    )
    stratum_rows = col("stratum_rows")
    # Rows take part by a hash, so only the few that are drawn are ever shuffled whole.
    keyed = pings.select(*columns, seeded_hash(seed, *columns).alias("key"))
    groups = keyed.groupBy(*PARTITION_COLUMNS, "key").agg(count("*").alias("copies"))
    so_far = Window.partitionBy(*PARTITION_COLUMNS, "key").orderBy("nth")
    finishers = (
        top_n_per_group(
            groups.withColumn("first", wait(lit(0).cast("long"))),
            PARTITION_COLUMNS,
            ["first", "key"],
            size,
        )
        .withColumn("nth", explode(sequence(lit(0), least("copies", lit(size)) - 1)))
        .withColumn("finish", F.sum(wait(col("nth"))).over(so_far))
    )
    chosen = (
        top_n_per_group(finishers, PARTITION_COLUMNS, ["finish", "key"], size)
        .groupBy(*PARTITION_COLUMNS, "key")
        .count()
    )
    chosen = broadcast_if_small(
        materialize(chosen.join(strata, list(PARTITION_COLUMNS)), "drawn")
    )
    found = keyed.join(chosen, [*PARTITION_COLUMNS, "key"]).distinct()
    drawn = found.withColumn("nth", explode(sequence(lit(1), "count")))
    weight = stratum_rows / least(stratum_rows, lit(size))
    return drawn.select(*columns, stratum_rows, weight.alias("weight"))
