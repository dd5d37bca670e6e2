"""Distinct people counts: exact by offense and demographics, and approximate by state and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, CONVICTION_CODE, PERSON_ID, STATE, STINT_ID
from custodymart.functions.text import is_blank
from custodymart.functions.times import period_start
from custodymart.operators.relational import drop_missing
from custodymart.operators.subtotals import count_distinct_cube
from custodymart.plans.offenses import with_offense_category
from custodymart.plans.stints import filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy

# 2**14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_offense_profile(stints: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Count people and stints per year and most serious conviction category. A person can be in several categories."""
    mapped_category = F.coalesce("offense_category", F.lit("Unmapped"))
    category = F.when(is_blank(CONVICTION_CODE), "No conviction recorded").otherwise(
        mapped_category
    )
    categorized = with_offense_category(
        filter_non_duplicates(stints, BOOK_IN, PERSON_ID), offense_codes
    )
    counts = (
        categorized.withColumns({"book_in_year": F.year(BOOK_IN), "category": category})
        .groupingSets(
            [["book_in_year", "category"], ["book_in_year"]], "book_in_year", "category"
        )
        .agg(
            F.count_distinct(PERSON_ID).alias("people"),
            F.count_distinct(STINT_ID).alias("stints"),
        )
    )
    # Each year has one row per category, plus a subtotal row with a null category that counts all its people.
    people_in_year = F.max("people").over(Window.partitionBy("book_in_year"))
    return drop_missing(
        counts.withColumn("people_share", F.col("people") / people_in_year), "category"
    )


def build_demographics_cube(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact distinct counts of people and stints, cubed by citizenship, gender and age band.

    ``grouping_level`` is a bitmask, with 4, 2 and 1 set when the respective column is rolled up.
    """
    all_rows = F.lit(True)
    return count_distinct_cube(
        filter_non_duplicates(stints).withColumn("age_band", policy.age_band()),
        ["citizenship_country", "gender", "age_band"],
        {
            "people": (PERSON_ID, all_rows),
            "stints": (STINT_ID, all_rows),
            "hold_room_people": (PERSON_ID, policy.is_hold_room()),
        },
    )


def build_monthly_people_sketches(stints: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the people booked in per state and month."""
    by_state_month = drop_missing(stints, PERSON_ID, BOOK_IN).groupBy(
        STATE, period_start(BOOK_IN, "month").alias("month")
    )
    # Hash first so that an empty id is counted; the sketch ignores empty strings.
    return by_state_month.agg(
        F.hll_sketch_agg(F.xxhash64(PERSON_ID), HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_distinct_people(
    sketches: DataFrame, period: str, by_state: bool = True
) -> DataFrame:
    """Estimate distinct people per month, quarter or year by merging the monthly sketches."""
    state = F.col(STATE) if by_state else F.lit(None).cast("string").alias(STATE)
    by_period = sketches.groupBy(
        state, period_start("month", period).alias("period_start")
    )
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_people")
    )
