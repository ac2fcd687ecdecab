"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import (
    companies,
    feed,
    forecasts,
    hashtags,
    panels,
    posts,
    prices,
    sentences,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    sentences,
    posts,
    hashtags,
    companies,
    prices,
    panels,
    forecasts,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function in this package that takes ``(spark, folder)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
