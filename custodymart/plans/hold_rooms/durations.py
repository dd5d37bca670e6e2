"""Hold-room stint durations and how they compare with the time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, BOOK_OUT, FACILITY_CODE, STATE, STINT_ID
from custodymart.functions.measures import total
from custodymart.functions.times import split_at_cutoff, period_start
from custodymart.operators.quantiles import exact_percentiles
from custodymart.operators.relational import drop_missing, top_n_per_key
from custodymart.plans.stints import (
    is_completed,
    merge_stint_versions,
    time_held,
    filter_non_duplicates,
)
from custodymart.policy import DEFAULT_POLICY, Policy

SWEEP_LIMIT_HOURS = (12, 24, 48, 72, 168, 720)

# Accuracy for percentile_approx: the rank error is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 1_000


def get_hold_room_stints(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per hold room and stint, with ``hours_held``."""
    return merge_stint_versions(stints.filter(policy.is_hold_room())).withColumn(
        "hours_held", time_held("hour")
    )


def compute_waiver_effect(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each room's stint count, median hours and share of stints reaching the old limit, before and after the waiver."""
    is_before_waiver, _ = split_at_cutoff(BOOK_OUT, policy.waiver_start)
    completed = get_hold_room_stints(stints, policy).filter(is_completed())
    long_stint_count = total(
        F.when(F.col("hours_held") >= policy.limit_hours, F.col("frequency"))
    )
    period_stats = exact_percentiles(
        completed.withColumn(
            "period", F.when(is_before_waiver, "before").otherwise("after")
        ),
        [FACILITY_CODE, "period"],
        "hours_held",
        {"median_hours": 0.5},
        F.sum("frequency").alias("stints"),
        (long_stint_count / F.sum("frequency")).alias("share_12_hours"),
    )
    pivot_exprs = (
        agg_func(F.when(F.col("period") == period, F.col(measure))).alias(
            f"{measure}_{period}"
        )
        for measure, agg_func in (
            ("stints", total),
            ("median_hours", F.max),
            ("share_12_hours", F.max),
        )
        for period in ("before", "after")
    )
    return period_stats.groupBy(FACILITY_CODE).agg(*pivot_exprs)


def sweep_limits(
    stints: DataFrame,
    limits: Sequence[int] = SWEEP_LIMIT_HOURS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute breaches and excess hours per book-out quarter for each of ``limits`` in a single pass."""
    hours = F.col("hours_held")
    limit_metrics = (
        F.struct(
            F.lit(limit).alias("limit_hours"),
            F.count("*").alias("stints"),
            F.count_if(hours >= limit).alias("breaches"),
            (F.count_if(hours >= limit) / F.count("*")).alias("breach_share"),
            F.sum(F.greatest(hours - limit, F.lit(0.0))).alias("excess_hours"),
        )
        for limit in limits
    )
    by_quarter = drop_missing(
        get_hold_room_stints(stints, policy), BOOK_IN, BOOK_OUT
    ).groupBy(period_start(BOOK_OUT, "quarter").alias("quarter_start"))
    return by_quarter.agg(F.array(*limit_metrics).alias("outcomes")).select(
        "quarter_start", F.inline("outcomes")
    )


def longest_stints(
    stints: DataFrame, per_room: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each room's longest completed stints, breaking ties by earliest book-in, then lowest stint ID."""
    completed = get_hold_room_stints(stints, policy).filter(is_completed())
    order_by = [(F.col(BOOK_OUT) - F.col(BOOK_IN)).desc(), BOOK_IN, STINT_ID]
    longest = top_n_per_key(completed, [FACILITY_CODE], order_by, per_room, "rank_no")
    return longest.select(
        FACILITY_CODE, "rank_no", STINT_ID, BOOK_IN, BOOK_OUT, "hours_held"
    )


def estimate_hold_quantiles(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate p50, p90 and p99 hours held per state and book-in month, using one quantile sketch per group."""
    completed = filter_non_duplicates(stints).filter(
        policy.is_hold_room() & is_completed()
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        time_held("hour"),
        [percentile / 100 for percentile in percentiles],
        SKETCH_ACCURACY,
    )
    return completed.groupBy(
        STATE, period_start(BOOK_IN, "month").alias("book_in_month")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(percentiles)
        ),
    )
