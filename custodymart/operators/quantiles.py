"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.operators.ordered import (
    NEAREST_NON_NULL,
    SUM,
    earlier,
    later,
    scan_groups,
)
from custodymart.operators.relational import drop_missing
from custodymart.session import checkpointed


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the named percentiles with linear interpolation, returning one row per group that has values.

    Spark's ``percentile`` holds all of a group's values in the memory of one task. This builds a frequency
    table instead, and reads each percentile from the row whose rank range contains it.

    ``extra_aggs`` are additional aggregates over the frequency table, which has the column named by
    ``value_col`` and a ``frequency`` column.
    """
    frequencies = (
        drop_missing(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    rank_step = {
        "_smaller": earlier(SUM, "frequency"),
        "_larger": later(SUM, "frequency"),
        "_next": later(NEAREST_NON_NULL, value_col),
    }
    ranked = scan_groups(
        checkpointed(frequencies), keys, [value_col], rank_step, collapse=None
    )
    percentile_aggs = (
        _percentile(F.col(value_col), fraction).alias(name)
        for name, fraction in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)


def _percentile(value: Column, fraction: float) -> Column:
    first_rank = F.zeroifnull("_smaller")
    last_rank = first_rank + F.col("frequency") - 1
    target_rank = fraction * (last_rank + F.zeroifnull("_larger"))
    interpolated = F.when(
        target_rank > last_rank,
        value + (target_rank - last_rank) * (F.col("_next") - value),
    ).otherwise(value)
    return F.max(
        F.when(F.floor(target_rank).between(first_rank, last_rank), interpolated)
    )
