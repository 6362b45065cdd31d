"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.queries import (
    browsing,
    catalog,
    feedback,
    imports,
    metadata,
    ratings,
    scoring,
    serving,
    streams,
    training,
    users,
)

TOPICS = (
    imports,
    ratings,
    metadata,
    catalog,
    browsing,
    feedback,
    users,
    scoring,
    serving,
    training,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
