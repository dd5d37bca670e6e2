"""Stint length distributions: percentiles and survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, BOOK_OUT, FACILITY_CODE
from custodymart.functions.times import elapsed, timestamp_ntz_literal
from custodymart.operators.quantiles import exact_percentiles
from custodymart.plans.stints import is_completed, merge_stint_versions, time_held
from custodymart.policy import DEFAULT_POLICY, Policy

PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99, "max_days": 1.0}


def compute_length_percentiles(stints: DataFrame) -> DataFrame:
    """Compute exact percentiles of completed stint length in days, per facility and book-in year."""
    completed = merge_stint_versions(stints).filter(is_completed())
    completed = completed.withColumns(
        {"book_in_year": F.year(BOOK_IN), "days": time_held("day")}
    )
    keys = [FACILITY_CODE, "book_in_year"]
    summary = exact_percentiles(
        completed, keys, "days", PERCENTILES, F.sum("frequency").alias("stints")
    )
    return summary.select(*keys, "stints", *PERCENTILES)


def compute_survival_curves(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the Kaplan-Meier probability of still being held after each whole day, by facility type and year.

    Open stints are right-censored at ``policy.as_of``. Dropping them would bias recent stint lengths downward.
    """
    days_held = elapsed(
        BOOK_IN, F.coalesce(BOOK_OUT, timestamp_ntz_literal(policy.as_of)), "day"
    )
    daily_exits = (
        merge_stint_versions(stints)
        .filter(days_held >= 0)
        .groupBy(
            F.when(policy.is_hold_room(), "hold_room")
            .otherwise("other")
            .alias("facility_kind"),
            F.year(BOOK_IN).alias("book_in_year"),
            F.floor(days_held).cast("int").alias("day_no"),
        )
        .agg(
            F.count(BOOK_OUT).alias("ended"),
            F.count_if(F.isnull(BOOK_OUT)).alias("censored"),
        )
    )
    # Window partitions stay small: at most one row per day, regardless of the number of stints.
    cohort_window = Window.partitionBy("facility_kind", "book_in_year")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        cohort_window.orderBy(F.desc("day_no"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        cohort_window.orderBy("day_no")
    )
    risk_table = daily_exits.select(
        "facility_kind",
        "book_in_year",
        "day_no",
        at_risk.alias("at_risk"),
        "ended",
        "censored",
    )
    return risk_table.withColumn("survival", survival)
