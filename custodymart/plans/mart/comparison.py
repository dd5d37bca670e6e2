"""Compare two marts row by row, to verify an independent rebuild or to see what a refresh changed."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from custodymart.functions import is_finite, is_true, named
from custodymart.functions.measures import total
from custodymart.operators.relational import union_by_name, tagged_union
from custodymart.plans.mart.build import TABLES, Mart
from custodymart.plans.mart.derived import FACILITY_KEYS
from custodymart.session import run_in_parallel
from custodymart.sources.store import open_folder

log = logging.getLogger(__name__)

# Tables compared by key. Their double columns are sums that vary slightly with row order, so they need a tolerance.
PROFILE_TABLES = ("dim_detention_facilities", "dim_hold_rooms")
RELATIVE_TOLERANCE = 1e-9
SCHEMA_DIFF_TABLE = "one_sided"

# Bloom filter of unmatched rows: its size in 64-bit words, and the number of bits each row sets in its word.
FILTER_WORDS = 1 << 20
BLOOM_FILTER_BITS = 4


def compare_marts(old: Mart, new: Mart, out_dir: str | None = None) -> DataFrame:
    """Count the unchanged, changed, removed and added rows per table. Neither mart is modified.

    Differing rows are written to ``<out_dir>/differences``, one table per mart table, with ``_side``, ``_change``
    and ``_copies`` columns. Tables and columns present in only one mart are logged and listed in ``one_sided``;
    a missing table is treated as empty and a missing column as null. Columns with mismatched types are reported
    the same way and compared as strings.
    """
    spark = new.spark
    marts = {"old": old.tables(), "new": new.tables()}
    sides_by_table = {
        name: {side: tables[name] for side, tables in marts.items() if name in tables}
        for name in TABLES
    }
    schema_diffs = [
        (name, *diff) for name in TABLES for diff in _diff_schemas(sides_by_table[name])
    ]
    for name, side, column, _ in schema_diffs:
        log.warning(
            "Only the %s mart has %s", side, f"{name}.{column}" if column else name
        )

    def compare_table(name: str) -> DataFrame:
        df = _union_sides(sides_by_table[name] or {"old": spark.range(0)})
        diff_df = version.write(
            name,
            (
                _diff_by_key(df)
                if name in PROFILE_TABLES and sides_by_table[name]
                else _diff_by_content(df)
            ),
        )
        return _summarize_diff(
            name, diff_df, marts["old"][name].count() if name in marts["old"] else 0
        )

    with open_folder(spark, out_dir, "differences").publishing() as version:
        schema_diff_ddl = (
            "table_name string, side string, column_name string, data_type string"
        )
        version.write(
            SCHEMA_DIFF_TABLE,
            spark.createDataFrame(schema_diffs, schema_diff_ddl).coalesce(1),
        )
        return union_by_name(run_in_parallel(spark, compare_table, TABLES))


def _diff_schemas(sides: dict[str, DataFrame]) -> list[tuple]:
    """Return (side, column, type) for each schema mismatch, or (side, None, None) if only one side has the table."""
    if len(sides) < 2:
        return [(side, None, None) for side in sides]
    common_columns = set(sides["old"].dtypes) & set(sides["new"].dtypes)
    return [
        (side, *column)
        for side, df in sides.items()
        for column in df.dtypes
        if column not in common_columns
    ]


def _union_sides(sides: dict[str, DataFrame]) -> DataFrame:
    names = [
        name for name, _ in {column for df in sides.values() for column in df.dtypes}
    ]
    string_casts = {
        name: F.col(f"`{name}`").cast("string")
        for name in names
        if names.count(name) > 1
    }
    return tagged_union(
        {side: df.withColumns(string_casts) for side, df in sides.items()}, "_side"
    )


def _prefilter_unmatched_rows(df: DataFrame, net_count: Column) -> DataFrame:
    """Filter out most rows that occur equally often on both sides, shuffling only a 128-bit hash per row.

    Hashes with a nonzero ``net_count`` are added to a fixed-size Bloom filter. Every copy of an unmatched row
    passes the filter, along with some false positives, whose rate grows with the number of differing rows.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        # Spark's hash skips nulls, so nested values that differ only in null position would collide.
        return df
    value_cols = [F.col(f"`{name}`") for name in df.columns[1:]]
    hash_cols = {
        name: F.xxhash64(F.lit(name), *value_cols, *map(F.isnull, value_cols))
        for name in ("_high", "_low")
    }
    word_index = F.pmod("_high", F.lit(FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(_low, {6 * i}) & 63)" for i in range(BLOOM_FILTER_BITS)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    df = df.withColumns(hash_cols)
    unmatched_hashes = df.groupBy(*hash_cols).agg(net_count).filter("_copies != 0")
    bloom_filter = unmatched_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        *hash_cols
    )


def _diff_by_content(df: DataFrame) -> DataFrame:
    """Compute the multiset difference in both directions. Partial aggregation collapses duplicates before the shuffle."""
    net_count = F.sum(F.when(F.col("_side") == "new", 1).otherwise(-1)).alias("_copies")
    df = _prefilter_unmatched_rows(df, net_count)
    unmatched_df = (
        df.groupBy(*(f"`{name}`" for name in df.columns[1:]))
        .agg(net_count)
        .filter("_copies != 0")
    )
    is_added = F.col("_copies") > 0
    return unmatched_df.withColumns(
        {
            "_side": F.when(is_added, "new").otherwise("old"),
            "_change": F.when(is_added, "added").otherwise("removed"),
            "_copies": F.abs("_copies"),
        }
    )


def _diff_by_key(df: DataFrame) -> DataFrame:
    def values_match(name: str, data_type: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        if data_type != "double":
            return old_value.eqNullSafe(new_value)
        max_abs = F.greatest(F.abs(old_value), F.abs(new_value))
        is_close = is_finite(max_abs) & (
            F.abs(old_value - new_value) <= RELATIVE_TOLERANCE * max_abs
        )
        return old_value.eqNullSafe(new_value) | is_true(is_close)

    row_struct = F.struct(*(f"`{name}`" for name in df.columns))
    side_aggs = named(
        {
            side: F.max(F.when(F.col("_side") == side, row_struct))
            for side in ("old", "new")
        }
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            ~reduce(and_, (values_match(*column) for column in df.dtypes[1:])),
            "changed",
        )
    )
    diff_pairs = (
        df.groupBy(*FACILITY_KEYS)
        .agg(*side_aggs)
        .withColumn("_change", change_type)
        .filter(F.isnotnull("_change"))
    )
    return diff_pairs.select(
        F.inline(F.array_compact(F.array("old", "new"))),
        "_change",
        F.lit(1).alias("_copies"),
    )


def _summarize_diff(name: str, diff_df: DataFrame, old_row_count: int) -> DataFrame:
    def count_rows(change_type: str, side: str) -> Column:
        return total(
            F.when(
                (F.col("_change") == change_type) & (F.col("_side") == side),
                F.col("_copies"),
            )
        )

    changed = count_rows("changed", "old")
    removed = count_rows("removed", "old")
    added = count_rows("added", "new")
    return diff_df.agg(
        F.lit(name).alias("table_name"),
        (old_row_count - changed - removed).alias("same_rows"),
        *named({"changed_rows": changed, "removed_rows": removed, "added_rows": added}),
        (changed + removed + added == 0).alias("identical"),
    )
