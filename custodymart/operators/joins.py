"""Equi-joins that let adaptive query execution (AQE) broadcast a small side or split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.session import checkpointed


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the shared join ``keys``, preserving the column order of ``df``.

    No broadcast hint is set: AQE broadcasts a side when runtime statistics show it is small, and otherwise
    splits skewed partitions. Skew handling requires a separate shuffle on each side, which a lookup just
    grouped by ``keys`` would skip under plain equality. Null-safe equality always forces that shuffle, so
    it is used even when nulls must not match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not null_matches:
        for key in keys:
            lookup_df = lookup_df.filter(F.isnotnull(key))
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def anti_join(
    current_df: DataFrame, previous_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``current_df`` whose key is not in ``previous_df``, using null-safe equality."""
    return lookup_join(
        current_df,
        previous_df.select(*keys).distinct(),
        keys,
        "left_anti",
        null_matches=True,
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without shuffling a group to one task."""
    df = checkpointed(df)
    return lookup_join(df, df.groupBy(*keys).agg(*agg_exprs), keys, null_matches=True)
