"""Helpers for composing complex column expressions over strings and arrays."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array, such as its running sums. ``combine`` must be associative.

    The stride doubles at each step, which takes ``O(n log n)`` work versus ``O(n^2)`` for appending to an array.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(F.lit(2), step).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def join_sorted_distinct(values: Column) -> Column:
    """Return the distinct values as a comma-separated string, sorted lexicographically."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )
