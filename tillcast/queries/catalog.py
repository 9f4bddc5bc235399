"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries import (
    exports,
    fits,
    forecasts,
    households,
    panels,
    profiles,
    scores,
    streams,
    upserts,
)

_QUERY_MODULES = (
    exports,
    panels,
    households,
    profiles,
    scores,
    fits,
    forecasts,
    upserts,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take exactly ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
