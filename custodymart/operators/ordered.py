"""Skew-tolerant window aggregations over the preceding or following rows of ordered groups.

A window function sorts each group in a single task. That is the cheapest plan for normal groups, but it
does not scale to a hot key, such as a placeholder person id that holds a third of the table.
:func:`scan_groups` uses a plain window where it can, and range-partitions the few hot groups into
consecutive slices. The window runs within each slice, and a one-row summary per slice propagates sums,
min/max and nearest non-null values across slice boundaries. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName, as_column
from custodymart.operators.joins import lookup_join
from custodymart.session import checkpointed

HOT_GROUP_ROWS_CONF = "spark.custodymart.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000

# Any group outside the 10,000 largest holds under 1/10,000 of the rows, which is a normal load for one task.
MAX_HOT_GROUPS = 10_000
SAMPLED_ROWS_PER_HOT_GROUP = 200

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Fold:
    """An aggregation over a row's preceding or following rows that can be computed from partial results.

    ``aggregate`` reduces values ordered from farthest to nearest, and ``join`` merges the partial results
    of a nearer and a farther range of rows.
    """

    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


SUM = Fold(F.sum, lambda near, far: F.coalesce(near + far, near, far))
MIN = Fold(F.min, F.least)
MAX = Fold(F.max, F.greatest)
NEAREST_NON_NULL = Fold(lambda value: F.last(value, ignorenulls=True), F.coalesce)


@dataclass(frozen=True)
class WindowFold:
    """A fold of ``value`` over the preceding or following rows in a group; null if none has a value."""

    fold: Fold
    value: Column
    ahead: bool

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Reverse the sort to look ahead, because a frame ending at UNBOUNDED FOLLOWING takes quadratic time.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.ahead else F.asc, order_by)
        )
        return self.fold.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def slice_summary(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate that a whole slice contributes to rows in other slices."""
        if self.fold is not NEAREST_NON_NULL:
            return self.fold.aggregate(self.value)
        sort_key = F.when(self.value.isNotNull(), F.struct(*order_by))
        return (F.min_by if self.ahead else F.max_by)(self.value, sort_key)


ScanStep = Mapping[str, WindowFold]


def earlier(fold: Fold, value: ColumnOrName) -> WindowFold:
    """Fold ``value`` over the preceding rows. ``NEAREST_NON_NULL`` takes the last non-null value."""
    return WindowFold(fold, as_column(value), ahead=False)


def later(fold: Fold, value: ColumnOrName) -> WindowFold:
    """Fold ``value`` over the following rows. ``NEAREST_NON_NULL`` takes the first non-null value."""
    return WindowFold(fold, as_column(value), ahead=True)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: ScanStep,
    collapse: Callable[[DataFrame], DataFrame] | None = lambda df: df.distinct(),
) -> DataFrame:
    """Add the window columns defined in ``steps``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    A step may reference columns from earlier steps. ``collapse`` first deduplicates or aggregates the rows
    so that ``order_by`` is unique within each group; pass None if it already is. Its grouping columns must
    include ``keys``, which lets it share the window's shuffle. ``df`` is read one extra time to detect hot
    keys, so pass a table scan or a checkpoint and leave aggregation to ``collapse``.
    """
    collapse = collapse or (lambda unique_df: unique_df)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _scan_unsliced(collapse(df.repartition(*keys)), keys, order_by, steps)
    normal_df = lookup_join(
        df, F.broadcast(hot_keys), keys, "left_anti", null_matches=True
    )
    hot_df = lookup_join(
        df, F.broadcast(hot_keys), keys, "left_semi", null_matches=True
    )
    normal_result = _scan_unsliced(
        collapse(normal_df.repartition(*keys)), keys, order_by, steps
    )
    return normal_result.unionByName(
        _scan_sliced(collapse(hot_df), keys, order_by, steps)
    )


def scan_table(df: DataFrame, order_by: Sequence[str], *steps: ScanStep) -> DataFrame:
    """Apply ``steps`` to the whole table as a single group. ``order_by`` must be unique across rows."""
    return _scan_sliced(
        df.withColumn("_table", F.lit(0)), ["_table"], order_by, steps
    ).drop("_table")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of up to ``MAX_HOT_GROUPS`` groups too large for one task, or None if there are none.

    Group sizes are estimated from a sample. The estimate affects only the execution strategy, not the result.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    hot_keys = (
        key_counts.filter(F.col("_rows") > threshold * fraction)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema).drop("_rows")
        if arrow_table.num_rows
        else None
    )


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[ScanStep],
) -> DataFrame:
    for step in steps:
        df = df.withColumns(
            {name: spec.over(spec.value, keys, order_by) for name, spec in step.items()}
        )
    return df


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[ScanStep],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that rows and summaries use the same boundaries.
    df = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, SLICE_COLUMN]
    # Each slice is one file. Without an explicit partition count, AQE may coalesce the slices again.
    result = df.repartition(2 * len(df.inputFiles()), *slice_keys)
    for step in steps:
        carry_cols = {name: f"_far_{name}" for name in step}
        summaries = df.groupBy(*slice_keys).agg(
            *(spec.slice_summary(order_by).alias(name) for name, spec in step.items())
        )
        carry_df = summaries.select(
            *slice_keys,
            *(
                spec.over(F.col(name), keys, [SLICE_COLUMN]).alias(carry_cols[name])
                for name, spec in step.items()
            ),
        )
        # Safe to broadcast: slices are consecutive, so there are at most MAX_HOT_GROUPS summaries plus one per partition.
        df = result = (
            lookup_join(
                _scan_unsliced(result, slice_keys, order_by, [step]),
                F.broadcast(carry_df),
                slice_keys,
                null_matches=True,
            )
            .withColumns(
                {
                    name: spec.fold.join(F.col(name), F.col(carry_cols[name]))
                    for name, spec in step.items()
                }
            )
            .drop(*carry_cols.values())
        )
    return result.drop(SLICE_COLUMN)
