"""Concurrent occupancy of hold rooms.

Uses a sweep line to avoid a self-join on stints. Each stint emits +1 at book-in and -1 at book-out, and a
running sum gives the occupancy between consecutive events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BIRTH_YEAR, BOOK_IN, BOOK_OUT, FACILITY_CODE
from custodymart.functions.measures import total
from custodymart.functions.times import SECONDS_PER_UNIT, elapsed
from custodymart.operators.ordered import MAX, SUM, earlier, scan_groups
from custodymart.operators.relational import drop_missing
from custodymart.plans.stints import merge_stint_versions
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed


def peak_occupancy(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each room's maximum number of concurrent stints, when it was first reached, and total occupied hours."""
    intervals = _build_occupancy_intervals(
        merge_stint_versions(stints.filter(policy.is_hold_room())),
        {"present": F.lit(True)},
    )
    return intervals.groupBy(FACILITY_CODE).agg(
        F.max("present").alias("peak_occupancy"),
        F.min_by("since", F.struct(-F.col("present"), "since")).alias("first_peak_at"),
        _sum_hours_where(F.col("present") > 0).alias("occupied_hours"),
    )


def compute_child_adult_overlap(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each room that held a child, return the hours with a child present and the hours overlapping with adults.

    Age is based on the earliest birth year among a stint's rows. Stints of unknown age count as neither child nor adult.
    """
    hold_stints = merge_stint_versions(
        stints.filter(policy.is_hold_room()), F.min(BIRTH_YEAR).alias(BIRTH_YEAR)
    )
    intervals = _build_occupancy_intervals(
        hold_stints,
        {
            "children": policy.is_child(),
            "adults": policy.age_band().isin("adult", "elderly"),
        },
    )
    has_adults = F.col("adults") > 0
    return (
        intervals.filter(F.col("children") > 0)
        .groupBy(FACILITY_CODE)
        .agg(
            _sum_hours_where(F.lit(True)).alias("hours_with_child"),
            _sum_hours_where(has_adults).alias("hours_with_child_and_adult"),
            F.max("adults").alias("most_adults_with_child"),
            F.max(F.when(has_adults, F.col("until"))).alias("last_together_at"),
        )
    )


def _build_occupancy_intervals(
    hold_stints: DataFrame, group_filters: Mapping[str, Column]
) -> DataFrame:
    """Split each room's timeline at every book-in and book-out, returning ``since``, ``until`` and occupancy per group."""
    events = F.stack(F.lit(2), BOOK_IN, F.lit(1), BOOK_OUT, F.lit(-1)).alias(
        "until", "change"
    )
    deltas = (
        hold_stints.filter(F.col(BOOK_OUT) > F.col(BOOK_IN))
        .select("*", events)
        .groupBy(FACILITY_CODE, "until")
        .agg(
            *(
                total(F.when(in_group, F.col("change"))).alias(f"{name}_change")
                for name, in_group in group_filters.items()
            )
        )
    )
    window_aggs = {name: earlier(SUM, f"{name}_change") for name in group_filters} | {
        "since": earlier(MAX, "until")
    }
    return drop_missing(
        scan_groups(
            checkpointed(deltas), [FACILITY_CODE], ["until"], window_aggs, collapse=None
        ),
        "since",
    )


def _sum_hours_where(condition: Column) -> Column:
    return (
        total(F.when(condition, elapsed("since", "until", "second")))
        / SECONDS_PER_UNIT["hour"]
    )
