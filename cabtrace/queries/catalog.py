"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabtrace.queries import (
    position_reports,
    predictions,
    stages,
    steps,
    streams,
    trip_reports,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    stages,
    upkeep,
    trip_reports,
    position_reports,
    streams,
    predictions,
    steps,
)


def get_module_queries(module) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
