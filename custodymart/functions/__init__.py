"""Column expressions. All use Spark built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(col: ColumnOrName) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(col) < float("inf")


def nulls_last_fields(*names: str) -> list[Column]:
    """Return struct fields that sort by ``names`` with nulls last; a plain struct sorts nulls first."""
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
