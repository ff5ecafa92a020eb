"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from fleetcells.queries import (
    day_files,
    fleet,
    indexing,
    loading,
    reading,
    streams,
    writing,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (day_files, loading, reading, writing, indexing, streams, fleet)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
