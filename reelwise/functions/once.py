"""Helpers that evaluate expensive expressions only once per row.

The optimizer inlines a column's expression into every filter on it, but not a generator's output.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def evaluate_once(value: Column) -> Column:
    """Return the same value through a generator so it is evaluated only once."""
    return explode(array(value))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into separate columns, evaluating it only once."""
    return inline(array(struct))


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a nestable expression that evaluates ``value`` only once."""
    return transform(array(value), lambda element: func(element))[0]
