"""Detail and aggregate reports on breaches of the hold-room time limit.

Like the hold-room dimension, these reports read all raw rows, including flagged duplicates, and count distinct IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    PERSON_ID,
    STATE,
    STINT_ID,
)
from custodymart.functions.measures import count_distinct_if
from custodymart.functions.times import period_start
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import first_per_key, drop_missing
from custodymart.plans.mart.lookups import resolve_office_per_room
from custodymart.plans.stints import time_held
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed


def hold_room_rows(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter raw stint rows to hold rooms and add ``is_breach`` and ``book_in_month``."""
    return stints.filter(policy.is_hold_room()).withColumns(
        {
            "is_breach": policy.is_breach(),
            "book_in_month": period_start(BOOK_IN, "month"),
        }
    )


def filter_breaches(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the stint ID, room and timestamps of rows that reached the limit. ``stints`` may be a streaming DataFrame."""
    breaches = drop_missing(hold_room_rows(stints, policy), STINT_ID).filter(
        "is_breach"
    )
    return breaches.select(STINT_ID, FACILITY_CODE, BOOK_IN, BOOK_OUT)


def with_limit_and_hours(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the applicable ``limit_hours`` and the ``hours_held`` to each row."""
    return df.withColumns(
        {"limit_hours": policy.limit_in_force(), "hours_held": time_held("hour")}
    )


def build_breach_list(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deduplicate breaches to one row per room and stint, keeping the longest, and add ``excess_hours``."""
    negated_duration = (F.col(BOOK_IN) - F.col(BOOK_OUT)).alias("longest_first")
    longest = first_per_key(
        filter_breaches(stints, policy),
        [FACILITY_CODE, STINT_ID],
        [negated_duration, BOOK_IN, BOOK_OUT],
    )
    with_hours = with_limit_and_hours(longest.drop("longest_first"), policy)
    return with_hours.withColumn(
        "excess_hours", F.col("hours_held") - F.col("limit_hours")
    )


def count_protected_age_groups(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the children and elderly people held, per room, book-in year and age group."""
    rows = hold_room_rows(stints, policy).filter(
        policy.is_child() | policy.is_elderly()
    )
    return rows.groupBy(
        FACILITY_CODE,
        F.year(BOOK_IN).alias("book_in_year"),
        policy.age_band().alias("age_group"),
    ).agg(
        _count_people(),
        F.count_distinct(STINT_ID).alias("stints"),
        _count_breaches(),
        F.max(time_held("hour")).alias("max_hours"),
    )


def build_monthly_series(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count stints, people and breaches per room and book-in month."""
    rows = drop_missing(hold_room_rows(stints, policy), BOOK_IN)
    return rows.groupBy(FACILITY_CODE, "book_in_month").agg(
        _count_stints(), _count_people(), _count_breaches()
    )


def rollup(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roll up totals to room, state and national level. Distinct counts are not additive across levels."""
    level = (
        F.when(F.grouping(STATE) == 1, "national")
        .when(F.grouping(FACILITY_CODE) == 1, "state")
        .otherwise("room")
    )
    child_count = count_distinct_if(PERSON_ID, "is_child").alias("children")
    return (
        hold_room_rows(stints, policy)
        .withColumn("is_child", policy.is_child())
        .rollup(STATE, FACILITY_CODE)
        .agg(
            level.alias("level"),
            _count_stints(),
            _count_people(),
            child_count,
            _count_breaches(),
        )
        .select(
            "level",
            STATE,
            FACILITY_CODE,
            "times_used",
            "people",
            "children",
            "breaches",
        )
    )


def build_office_scorecard(
    stints: DataFrame,
    xwalk: DataFrame,
    offices_with_id: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate totals per field office and rank by breaches. Rooms without a field office share one unranked null row."""
    field_office = F.when(F.col("sub_office"), F.col("field_office_name")).otherwise(
        F.col("office_name")
    )
    # Checkpointing gives the lookup a known size, so Spark can broadcast it and avoid shuffling the stints.
    office_lookup = checkpointed(
        resolve_office_per_room(
            xwalk, offices_with_id, field_office.alias("field_office")
        )
    )
    totals = (
        lookup_join(hold_room_rows(stints, policy), office_lookup, [FACILITY_CODE])
        .groupBy("field_office")
        .agg(
            F.count_distinct(FACILITY_CODE).alias("hold_rooms"),
            _count_stints(),
            _count_people(),
            _count_breaches(),
        )
    )
    # The window partition stays small: at most one row per entry in the manually maintained crosswalk.
    has_field_office = F.isnotnull("field_office")
    rank = F.rank().over(
        Window.partitionBy(has_field_office).orderBy(F.desc("breaches"))
    )
    return totals.withColumns(
        {
            "breach_share": F.try_divide("breaches", "times_used"),
            "rank_no": F.when(has_field_office, rank),
        }
    )


def _count_stints() -> Column:
    return F.count_distinct(STINT_ID).alias("times_used")


def _count_people() -> Column:
    return F.count_distinct(PERSON_ID).alias("people")


def _count_breaches() -> Column:
    return count_distinct_if(STINT_ID, "is_breach").alias("breaches")
