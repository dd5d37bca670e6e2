"""DataFrame helpers for filtering, projection, deduplication by key and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custodymart.functions import ColumnOrName


def exclude_flagged(df: DataFrame, flag_col: str) -> DataFrame:
    """Keep the rows where ``flag_col`` is false. Rows with a null flag are also dropped."""
    return df.filter(~F.col(flag_col))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows where any of the given columns is null or NaN.

    Unlike with ``dropna``, the null checks are pushed down to the Parquet scan.
    """
    for name, dtype in df.select(*columns).dtypes:
        df = df.filter(
            F.isnotnull(name) & ~F.isnan(name)
            if dtype == "double"
            else F.isnotnull(name)
        )
    return df


def with_first_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Prepend a computed column, usually a key, replacing any existing column of the same name."""
    return df.select(
        value.alias(name), *(f"`{col_name}`" for col_name in df.drop(name).columns)
    )


def drop_columns(df: DataFrame, containing: str) -> DataFrame:
    """Drop every column whose name contains the given substring, ignoring case."""
    return df.drop(*(name for name in df.columns if containing.lower() in name.lower()))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return one row per key with the smallest ``order_by`` tuple. Nulls sort first.

    Partial aggregation means each task shuffles only one candidate per key, however many rows the key has.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return one row per key with the largest ``order_by`` tuple. See :func:`first_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit`` in the plan), for
    ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see that it is empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str | bool | int, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_col`` column that holds each row's source key in ``dfs``."""
    return union_by_name(
        with_first_column(df, tag_col, F.lit(tag)) for tag, df in dfs.items()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Streaming inputs and those with more partitions than cores are returned as is, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
