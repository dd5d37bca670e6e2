"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName
from custodymart.functions.times import elapsed


def count_distinct_if(value_col: str, flag_col: str) -> Column:
    """Count the distinct values of ``value_col`` on rows where the boolean column ``flag_col`` is true.

    Spark expands each row once per distinct argument of an aggregation. With ``FILTER``, all counts
    over the same column share one copy; with ``count_distinct(when(...))`` each would need its own.
    """
    return F.expr(f"count(DISTINCT `{value_col}`) FILTER (WHERE `{flag_col}`)")


def indicator_share(condition: Column) -> Column:
    """Return the fraction of rows (0 to 1) where ``condition`` is true. Nulls count toward the denominator."""
    return F.avg(F.when(condition, 1).otherwise(0))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def duration_stats(
    start: ColumnOrName, end: ColumnOrName, unit: str
) -> tuple[Column, Column]:
    """Return the mean and maximum duration over rows with both timestamps, including negative durations."""
    duration = elapsed(start, end, unit)
    return F.avg(duration), F.max(duration)


def time_extent(start: ColumnOrName, end: ColumnOrName) -> tuple[Column, Column]:
    """Return the earliest start and the latest end, ignoring nulls."""
    return F.min(start), F.max(end)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short array, averaging the middle two values for even lengths; null if empty."""
    sorted_values = F.sort_array(values)
    length = F.size(values)
    lower = F.get(sorted_values, F.shiftright(length - 1, 1))
    upper = F.get(sorted_values, F.shiftright(length, 1))
    return lower / 2 + upper / 2
