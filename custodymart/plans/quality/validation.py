"""Row-level validation rules for stints and column-level profiling of each release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import (
    BIRTH_YEAR,
    BOND_AMOUNT,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    DUPLICATE_FLAG,
    FINAL_ORDER,
    PERSON_ID,
    PUBLISHED_AT,
    STINT_ID,
)
from custodymart.functions import is_finite, named
from custodymart.functions.measures import total
from custodymart.functions.text import is_blank
from custodymart.functions.times import calendar_age

MAX_PLAUSIBLE_AGE = 110


def stint_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a row violates it. A null result counts as passing."""
    return {
        "missing_stint_id": is_blank(STINT_ID),
        "missing_person": is_blank(PERSON_ID),
        "missing_facility": is_blank(FACILITY_CODE),
        "missing_book_in": F.isnull(BOOK_IN),
        "missing_duplicate_flag": F.isnull(DUPLICATE_FLAG),
        "negative_duration": F.col(BOOK_OUT) < F.col(BOOK_IN),
        "impossible_age": ~calendar_age(BOOK_IN, BIRTH_YEAR).between(
            0, MAX_PLAUSIBLE_AGE
        ),
        "bad_bond_amount": (F.col(BOND_AMOUNT) <= 0) | ~is_finite(BOND_AMOUNT),
        "bad_final_order": ~F.col(FINAL_ORDER).isin("YES", "NO"),
    }


def split_by_rules(
    df: DataFrame, rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``failed_rules`` array to the invalid ones."""
    failed_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    is_invalid = F.greatest(*rules.values(), F.lit(False))
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "failed_rules", failed_rules
    )


def count_rule_failures(
    valid_df: DataFrame, quarantined_df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Return the count and share of failing rows per rule, plus an overall row named ``any``."""
    failure_counts = {
        name: F.count_if(F.array_contains("failed_rules", name)) for name in rules
    }
    total_rows = F.col("any") + valid_df.agg(F.count("*")).scalar()
    return (
        quarantined_df.agg(*named(failure_counts), F.count("*").alias("any"))
        .withColumn("all_rows", total_rows)
        .unpivot("all_rows", None, "rule", "failed_rows")
        .select(
            "rule",
            "failed_rows",
            F.try_divide("failed_rows", "all_rows").alias("failed_share"),
        )
    )


def profile_releases(stints: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per release and column, with the previous release's null share."""

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
        value = stints[f"`{name}`"]
        return (value + 0.0 if dtype == "double" else value).cast("string").alias(name)

    strings_df = stints.select(
        PUBLISHED_AT,
        *(cast_to_string(*column) for column in stints.drop(PUBLISHED_AT).dtypes),
    )
    profile_df = (
        strings_df.unpivot(PUBLISHED_AT, None, "column_name", "value")
        .groupBy(PUBLISHED_AT, "column_name", "value")
        .count()
        .groupBy(PUBLISHED_AT, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        .withColumn("null_share", F.col("null_count") / F.col("row_count"))
    )
    # Each window partition has only one row per release.
    release_window = Window.partitionBy("column_name").orderBy(PUBLISHED_AT)
    return profile_df.withColumn(
        "previous_null_share", F.lag("null_share").over(release_window)
    )
