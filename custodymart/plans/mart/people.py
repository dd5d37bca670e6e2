"""The person dimension, built from all raw rows, including flagged duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    ARRESTED_AT,
    BIRTH_YEAR,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    PERSON_ID,
    PUBLISHED_AT,
    STAY_ID,
    STINT_ID,
)
from custodymart.functions.measures import count_distinct_if
from custodymart.operators.relational import drop_missing, tagged_union
from custodymart.policy import DEFAULT_POLICY, Policy

DEMOGRAPHIC_COLUMNS = ("gender", "citizenship_country", BIRTH_YEAR)


def build_person_profiles(
    stints: DataFrame,
    arrests: DataFrame,
    detainers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one row per person found in any of the three sources.

    Each demographic column takes the latest published non-null value, with ties going to the greatest value.
    The sources are unioned and aggregated once, so partial aggregation reduces a heavily skewed placeholder ID
    before the shuffle.
    """

    def seen_date(timestamp_col: str) -> Column:
        return F.col(timestamp_col).cast("date").alias("seen")

    def latest_non_null(column: str) -> Column:
        return F.max(F.when(F.isnotnull(column), F.struct(PUBLISHED_AT, column)))[
            column
        ].alias(column)

    is_breach = (policy.is_hold_room() & policy.is_breach()).alias("is_breach")
    sources = {
        "stint": stints.select(
            PERSON_ID,
            PUBLISHED_AT,
            *DEMOGRAPHIC_COLUMNS,
            STAY_ID,
            STINT_ID,
            FACILITY_CODE,
            BOOK_OUT,
            is_breach,
            seen_date(BOOK_IN),
        ),
        "arrest": arrests.select(
            PERSON_ID, PUBLISHED_AT, BIRTH_YEAR, seen_date(ARRESTED_AT)
        ),
        "detainer": detainers.select(PERSON_ID, seen_date("prepare_date")),
    }
    return (
        drop_missing(tagged_union(sources, "source"), PERSON_ID)
        .groupBy(PERSON_ID)
        .agg(
            *map(latest_non_null, DEMOGRAPHIC_COLUMNS),
            F.count_distinct(BIRTH_YEAR).alias("birth_years"),
            *(
                F.count_if(F.col("source") == source).alias(f"{source}_records")
                for source in ("detainer", "arrest")
            ),
            F.count_distinct(STAY_ID).alias("stays"),
            F.count_distinct(STINT_ID).alias("stints"),
            F.count_distinct(FACILITY_CODE).alias("facilities"),
            count_distinct_if(STINT_ID, "is_breach").alias("breaches"),
            F.min("seen").alias("first_seen"),
            F.max(BOOK_OUT).alias("last_book_out"),
        )
    )
