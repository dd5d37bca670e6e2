"""Shared transformations of the raw stint extract.

The extract has one row per published version of a stint, so a stint can appear open, closed and
corrected, and again as a copy that the publisher flagged as a likely duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    DUPLICATE_FLAG,
    STINT_ID,
)
from custodymart.functions.times import elapsed
from custodymart.operators.relational import exclude_flagged, drop_missing
from custodymart.sources.tables import read_table


def read_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detention_stints")


def filter_non_duplicates(stints: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows whose duplicate flag is false (not null) and that have a value in all ``required_cols``."""
    return drop_missing(exclude_flagged(stints, DUPLICATE_FLAG), *required_cols)


def time_bounds_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the earliest book-in and latest book-out, aliased to the original column names."""
    return F.min(BOOK_IN).alias(BOOK_IN), F.max(BOOK_OUT).alias(BOOK_OUT)


def merge_stint_versions(stints: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge non-duplicate versions into one row per facility and stint, with the earliest book-in and latest book-out."""
    return (
        filter_non_duplicates(stints, FACILITY_CODE, STINT_ID)
        .groupBy(FACILITY_CODE, STINT_ID)
        .agg(*time_bounds_aggregates(), *aggregates)
    )


def is_completed() -> Column:
    """Return a predicate that is true when both times are non-null and book-out is not before book-in."""
    return F.col(BOOK_OUT) >= F.col(BOOK_IN)


def time_held(unit: str) -> Column:
    """Return the duration from book-in to book-out in fractional hours or days."""
    return elapsed(BOOK_IN, BOOK_OUT, unit)
