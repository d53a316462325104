"""Column expressions for arrays of words and spans. All run in subquadratic time in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.functions.values import let


def find_matches(text: Column, pattern: Column | str) -> Column:
    """Return all non-overlapping matches of the pattern, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_windows(
    items: Column, length: int, window_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``window_fn`` to each sliding window of ``length`` items."""
    return F.transform(
        indices(F.size(items) - length + 1),
        lambda i: window_fn(F.slice(items, i + 1, length)),
    )


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, doubling the stride on each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            indices(F.ceil(F.log2(F.size(values) + 1))), values, scan_step
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorted by start. Extra fields come from each group's first span.

    With starts and ends sorted independently, a merged span ends exactly where the next start exceeds an end.
    """

    def merge_sorted(sorted_spans: Column, ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda current, i: (i == 0) | (current["start"] > F.get(ends, i - 1)),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: (i == F.size(ends) - 1)
            | (F.get(sorted_spans, i + 1)["start"] > end),
        )
        return F.zip_with(
            first_spans, merged_ends, lambda first, end: first.withField("end", end)
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            F.sort_array(sorted_spans["end"]),
            lambda ends: merge_sorted(sorted_spans, ends),
        ),
    )


def between(spans: Column, length: Column) -> Column:
    """Return the possibly empty gaps before, between and after spans from ``merge_spans``, up to ``length``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        lambda start, end: span(start, end),
    )
