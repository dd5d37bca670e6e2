"""Reporting delays and restatements across releases, which indicate when metrics are stable enough to cite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, PUBLISHED_AT, STINT_ID
from custodymart.functions.measures import total
from custodymart.functions.times import period_start
from custodymart.operators.relational import drop_missing, union_by_name
from custodymart.plans.revisions.stints import build_version_history
from custodymart.plans.stints import filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed


def compute_reporting_delays(stints: DataFrame, maturity_months: int = 12) -> DataFrame:
    """Count stints by book-in month and months until first publication, with the cumulative share published.

    A month is ``mature`` once the latest release is at least ``maturity_months`` months later. Other months are
    incomplete: ``expected_share`` is the share that mature months had reached at the same age, and ``known_share``
    is relative to the total projected from it. Both are null if no month is mature.
    """
    first_seen_df = (
        filter_non_duplicates(stints, STINT_ID, BOOK_IN)
        .groupBy(STINT_ID)
        .agg(
            period_start(F.min(BOOK_IN), "month").alias("book_in_month"),
            period_start(F.min(PUBLISHED_AT), "month").alias("release_month"),
        )
    )
    delay_months = (
        F.months_between("release_month", "book_in_month")
        .cast("int")
        .alias("months_later")
    )
    latest_release_month = stints.agg(
        period_start(F.max(PUBLISHED_AT), "month")
    ).scalar()
    counts_df = checkpointed(
        first_seen_df.groupBy("book_in_month", delay_months)
        .agg(F.count("*").alias("stints"))
        .withColumn(
            "months_observed",
            F.months_between(latest_release_month, "book_in_month").cast("int"),
        )
        .withColumn("mature", F.col("months_observed") >= maturity_months)
    )

    # From here on there is one row per pair of months, so the date range bounds the data size.
    mature_delays_df = counts_df.filter("mature").select(
        F.col("months_later").alias("months_observed"), "stints"
    )
    ages_df = union_by_name([mature_delays_df, counts_df.select("months_observed")])
    age_counts_df = ages_df.groupBy("months_observed").agg(total("stints").alias("n"))
    delay_cdf = F.try_divide(
        F.sum("n").over(Window.orderBy("months_observed")),
        mature_delays_df.agg(F.sum("stints")).scalar(),
    )
    month_window = Window.partitionBy("book_in_month")
    cumulative_share = F.sum("stints").over(
        month_window.orderBy("months_later")
    ) / F.sum("stints").over(month_window)
    expected_share = F.when(F.col("mature"), 1.0).otherwise(F.col("at_that_age"))
    return counts_df.join(
        age_counts_df.withColumn("at_that_age", delay_cdf), "months_observed", "left"
    ).select(
        *counts_df.columns,
        expected_share.alias("expected_share"),
        (expected_share * cumulative_share).alias("known_share"),
    )


def count_breach_restatements(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the hold-room breaches added, revised and withdrawn per release, based on stint version history."""
    breach_versions_df = build_version_history(stints).filter(
        policy.is_hold_room() & policy.is_breach()
    )
    change_events = F.stack(
        F.lit(2), "valid_from", F.lit(1), "valid_to", F.lit(-1)
    ).alias(PUBLISHED_AT, "change")
    # Replacing one breaching version with another emits both -1 and +1, so a revision nets to zero.
    by_stint_release = drop_missing(
        breach_versions_df.select(STINT_ID, change_events), PUBLISHED_AT
    ).groupBy(STINT_ID, PUBLISHED_AT)
    return (
        by_stint_release.agg(F.sum("change").alias("change"))
        .groupBy(PUBLISHED_AT)
        .agg(
            F.count_if(F.col("change") > 0).alias("added"),
            F.count_if(F.col("change") == 0).alias("revised"),
            F.count_if(F.col("change") < 0).alias("withdrawn"),
        )
    )
