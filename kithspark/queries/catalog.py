"""Discovery and lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithspark.queries import (
    feeds,
    graph,
    phrases,
    ranks,
    recommendations,
    requests,
    search,
    stores,
    streams,
    suggestions,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    phrases,
    suggestions,
    search,
    graph,
    ranks,
    recommendations,
    feeds,
    requests,
    stores,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
