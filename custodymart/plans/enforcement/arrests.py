"""Compute monthly arrest trends and link arrests to subsequent book-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import (
    ARREST_ID,
    ARRESTED_AT,
    BOOK_IN,
    FACILITY_CODE,
    PERSON_ID,
    STINT_ID,
)
from custodymart.functions import is_true
from custodymart.functions.measures import indicator_share
from custodymart.functions.text import null_if_empty
from custodymart.functions.times import elapsed, hours, period_start
from custodymart.operators.asof import next_event_join
from custodymart.operators.relational import first_per_key, drop_missing
from custodymart.plans.stints import filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy

# A book-in is attributed to an arrest only if it occurs within this many hours after it.
BOOKING_WINDOW_HOURS = 168


def match_first_bookings(
    arrests: DataFrame,
    stints: DataFrame,
    window_hours: int = BOOKING_WINDOW_HOURS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Match each arrest to the person's first book-in within the window. Unmatched arrests get null booking columns."""
    arrests = arrests.select(ARREST_ID, PERSON_ID, ARRESTED_AT)
    joined = next_event_join(
        arrests,
        filter_non_duplicates(stints),
        PERSON_ID,
        ARRESTED_AT,
        [BOOK_IN, STINT_ID, FACILITY_CODE],
        "next",
    )
    booking = F.when(
        F.col("next")[BOOK_IN] - F.col(ARRESTED_AT) <= hours(window_hours),
        F.col("next"),
    )
    return joined.select(
        ARREST_ID,
        *(booking[name].alias(name) for name in (STINT_ID, FACILITY_CODE, BOOK_IN)),
        elapsed(ARRESTED_AT, booking[BOOK_IN], "hour").alias("hours_to_book_in"),
        F.when(
            booking.isNotNull(), is_true(policy.is_hold_room(booking[FACILITY_CODE]))
        ).alias("to_hold_room"),
    )


def compute_monthly_trends(
    arrests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count arrests per area and month with a year-over-year comparison, zero-filling empty months.

    Records with the same person and timestamp are deduplicated, keeping the lowest arrest ID.
    """
    records = drop_missing(arrests, ARRESTED_AT).withColumns(
        {
            "anonymous_record": F.when(F.isnull(PERSON_ID), F.col(ARREST_ID)),
            "area": F.coalesce(
                null_if_empty(F.upper(F.trim("apprehension_aor"))), F.lit("UNKNOWN")
            ),
            "non_criminal": policy.is_non_criminal("apprehension_criminality"),
        }
    )
    monthly_counts = (
        first_per_key(
            records,
            [PERSON_ID, ARRESTED_AT, "anonymous_record"],
            [ARREST_ID, "area", "non_criminal"],
        )
        .groupBy("area", period_start(ARRESTED_AT, "month").alias("month"))
        .agg(
            F.count("*").alias("arrests"),
            indicator_share(F.col("non_criminal")).alias("share"),
        )
    )
    # Each area has at most one row per calendar month. Explode each row to fill the gap before the next one.
    area_window = Window.partitionBy("area")
    months_to_next = F.months_between(
        F.lead("month").over(area_window.orderBy("month")), "month"
    ).cast("int")
    is_observed_month = F.col("offset") == 0
    gap_filled = (
        monthly_counts.withColumn("empty_after", F.zeroifnull(months_to_next - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "area",
            F.add_months("month", "offset").alias("arrest_month"),
            F.when(is_observed_month, F.col("arrests"))
            .otherwise(0)
            .alias("arrest_count"),
            F.when(is_observed_month, F.col("share")).alias("pct_non_criminal"),
        )
    )
    with_prior_year = gap_filled.withColumn(
        "year_before",
        F.lag("arrest_count", 12).over(area_window.orderBy("arrest_month")),
    )
    return with_prior_year.withColumn(
        "growth_ratio", F.try_divide("arrest_count", "year_before")
    )
