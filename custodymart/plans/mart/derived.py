"""The three mart tables derived from the raw stints.

Only the fact table excludes flagged duplicates. The two dimensions read every raw row, so their
means and shares are row-level, while their counts are of distinct people and stints.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from custodymart.columns import (
    BOND_AMOUNT,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    FACILITY_NAME,
    HEAD_COUNT,
    PERSON_ID,
    RELEASE_REASON,
    STATE,
    STAY_ID,
    STINT_ID,
)
from custodymart.functions import named
from custodymart.functions.measures import (
    duration_stats,
    count_distinct_if,
    indicator_share,
    time_extent,
)
from custodymart.functions.times import duration_at_least, split_at_cutoff
from custodymart.operators.joins import lookup_join
from custodymart.plans.mart.lookups import with_location
from custodymart.plans.stints import time_held, filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy

FACT_COLUMNS = (
    STINT_ID,
    STAY_ID,
    PERSON_ID,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    STATE,
    "bond_posted_date",
    BOND_AMOUNT,
    RELEASE_REASON,
)

# Grouping keys of both profiles, mapped to their source columns. A code with multiple names or states gets multiple rows.
FACILITY_KEYS = {
    FACILITY_CODE: FACILITY_CODE,
    "detention_facility_name": FACILITY_NAME,
    "detention_facility_state": STATE,
}
LONG_HOLD_DAYS = {"imprisoned_over_7_days": 7, "imprisoned_over_30_days": 30}


def stint_facts(stints: DataFrame) -> DataFrame:
    """Select the fact columns from rows explicitly flagged as non-duplicates."""
    return filter_non_duplicates(stints).select(*FACT_COLUMNS)


def compute_population_stats(population: DataFrame) -> DataFrame:
    """Compute the mean and maximum head count per facility code. Missing days are not filled."""
    return population.groupBy(FACILITY_CODE).agg(
        F.avg(HEAD_COUNT).alias("average_daily_population"),
        F.max(HEAD_COUNT).alias("max_daily_population"),
    )


def build_facility_profiles(
    stints: DataFrame, population: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate people counts, time held, case mix and daily population per facility, including hold rooms."""
    average_days, max_days = duration_stats(BOOK_IN, BOOK_OUT, "day")
    earliest, latest = time_extent(BOOK_IN, BOOK_OUT)
    by_facility, people_counts = _group_by_facility(stints, _people_count_specs(policy))
    profiles = by_facility.agg(
        indicator_share(policy.is_non_criminal()).alias("pct_non_criminal"),
        *named(people_counts),
        average_days.alias("average_days"),
        max_days.alias("max_days"),
        earliest.alias("earliest_book_in_time_in_data"),
        latest.alias("latest_book_out_time_in_data"),
        indicator_share(policy.has_final_order()).alias("pct_final_order_given"),
    )
    return lookup_join(
        profiles,
        compute_population_stats(population),
        [FACILITY_CODE],
        null_matches=True,
    )


def hold_room_count_specs(
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, tuple[str, Column]]:
    """Map each distinct count in the hold-room profile to its ID column and filter condition.

    The "over" columns count stints of at least that duration. They overlap and must not be summed.
    """
    booked_in_before, booked_in_since = split_at_cutoff(BOOK_IN, policy.reporting_split)
    before_waiver, since_waiver = split_at_cutoff(BOOK_OUT, policy.waiver_start)

    def held_at_least(hours: int) -> Column:
        return duration_at_least(BOOK_IN, BOOK_OUT, hours)

    return {
        "total_times_used": (STINT_ID, F.lit(True)),
        "total_times_used_before_2025": (STINT_ID, booked_in_before),
        "total_times_used_since_2025": (STINT_ID, booked_in_since),
        **_people_count_specs(policy),
        "violations_over_12_hours_before_waiver": (
            STINT_ID,
            held_at_least(policy.limit_hours) & before_waiver,
        ),
        "violations_over_72_hours": (
            STINT_ID,
            held_at_least(policy.waiver_limit_hours),
        ),
        "violations_over_72_hours_post_waiver": (
            STINT_ID,
            held_at_least(policy.waiver_limit_hours) & since_waiver,
        ),
        **{
            name: (STINT_ID, held_at_least(24 * days))
            for name, days in LONG_HOLD_DAYS.items()
        },
    }


def with_average_hours(
    counts: Mapping[str, Column], average_hours: Column
) -> list[Column]:
    """Return the hold-room measures in report order, with the average before the long-hold counts."""
    leading_counts = {
        name: count for name, count in counts.items() if name not in LONG_HOLD_DAYS
    }
    return named(
        {**leading_counts, "average_hours_imprisoned": average_hours, **counts}
    )


def aggregate_hold_room_usage(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate stint counts, people counts, time-limit violations and average hours per hold room."""
    by_room, counts = _group_by_facility(
        stints.filter(policy.is_hold_room()), hold_room_count_specs(policy)
    )
    return by_room.agg(*with_average_hours(counts, F.avg(time_held("hour"))))


def build_hold_room_profiles(
    stints: DataFrame,
    keyed_research: DataFrame,
    xwalk: DataFrame,
    keyed_offices: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate hold-room usage and add each room's location. Lookups are joined only after aggregation."""
    return with_location(
        aggregate_hold_room_usage(stints, policy), keyed_research, xwalk, keyed_offices
    )


def sort_for_report(profiles: DataFrame) -> DataFrame:
    """Sort by state, then code, then name, nulls first."""
    return profiles.orderBy(
        "detention_facility_state", FACILITY_CODE, "detention_facility_name"
    )


def _group_by_facility(
    stints: DataFrame, count_specs: Mapping[str, tuple[str, Column]]
) -> tuple[GroupedData, dict[str, Column]]:
    """Return the stints grouped by facility, and the aggregate expressions for ``count_specs``."""
    flagged = stints.withColumns(
        {name: condition for name, (_, condition) in count_specs.items()}
    )
    grouped = flagged.groupBy(
        *(F.col(source).alias(name) for name, source in FACILITY_KEYS.items())
    )
    return grouped, {
        name: count_distinct_if(id_col, name)
        for name, (id_col, _) in count_specs.items()
    }


def _people_count_specs(policy: Policy) -> dict[str, tuple[str, Column]]:
    return {
        "total_unique_people": (PERSON_ID, F.lit(True)),
        "children": (PERSON_ID, policy.is_child()),
        "elderly_over_70": (PERSON_ID, policy.is_elderly()),
    }
