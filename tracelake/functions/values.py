"""General-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream operators reuse its result instead of inlining it.

    The optimiser collapses projections and pushes filters through them, but a generator acts as a barrier.
    """
    return F.explode(F.array(value))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def flatten_null_safe(arrays: Column) -> Column:
    """Flatten an array of arrays. Unlike ``flatten``, this treats null inner arrays as empty."""
    return F.flatten(F.array_compact(arrays))


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def fraction_true(condition: Column) -> Column:
    """Return the fraction of non-null values that are true, or null if there are no non-null values."""
    return F.avg(condition.cast("int"))
