"""Point-in-time hold-room usage. A release is a timestamp at which stint rows were published."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import PERSON_ID, PUBLISHED_AT, STINT_ID
from custodymart.functions import named
from custodymart.functions.measures import total
from custodymart.functions.times import timestamp_ntz_literal
from custodymart.operators.ordered import SUM, earlier, scan_table
from custodymart.operators.relational import (
    drop_missing,
    union_by_name,
    with_first_column,
)
from custodymart.plans.mart.derived import (
    FACILITY_KEYS,
    hold_room_count_specs,
    aggregate_hold_room_usage,
    with_average_hours,
)
from custodymart.plans.stints import time_held
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed

AS_OF = "as_of_release"


def compute_usage_as_of(
    stints: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each hold room's usage from the rows published at or before ``as_of``."""
    published = stints.filter(F.col(PUBLISHED_AT) <= timestamp_ntz_literal(as_of))
    return with_first_column(
        aggregate_hold_room_usage(published, policy),
        AS_OF,
        timestamp_ntz_literal(as_of),
    )


def compute_usage_by_release(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the :func:`compute_usage_as_of` result for every release without rescanning the stints per release.

    An ID increments a count in the first release in which it qualifies, so every count is a running sum. Only
    the per-room totals are then forward-filled across releases that do not change them.
    """
    release_times = drop_missing(stints, PUBLISHED_AT).select(PUBLISHED_AT).distinct()
    releases = checkpointed(
        scan_table(
            release_times, [PUBLISHED_AT], {"number": earlier(SUM, F.lit(1))}
        ).fillna({"number": 0})
    )

    # A room has at most one row per release.
    room_window = Window.partitionBy(*FACILITY_KEYS).orderBy("number")
    running_counts = {
        name: F.sum(name).over(room_window) for name in hold_room_count_specs(policy)
    }
    average_hours = F.try_divide(
        F.sum("hours").over(room_window), F.sum("timed_rows").over(room_window)
    )
    next_change = F.coalesce(
        F.lead("number").over(room_window), F.lit(releases.count())
    ).alias("next_change")
    increments = _compute_release_increments(stints, policy).join(
        releases, PUBLISHED_AT
    )
    totals = increments.select(
        *FACILITY_KEYS,
        *with_average_hours(running_counts, average_hours),
        "number",
        next_change,
    )
    forward_filled = totals.withColumn(
        "number", F.explode(F.sequence("number", F.col("next_change") - 1))
    )
    return (
        releases.withColumnRenamed(PUBLISHED_AT, AS_OF)
        .join(forward_filled, "number")
        .drop("number", "next_change")
    )


def _compute_release_increments(stints: DataFrame, policy: Policy) -> DataFrame:
    """Compute the increment to each count, ``hours`` and ``timed_rows`` per room and release."""
    room_stints = stints.filter(policy.is_hold_room()).withColumns(
        {key: F.col(source) for key, source in FACILITY_KEYS.items()}
    )
    count_specs = hold_room_count_specs(policy)
    hours = time_held("hour")
    duration_cols = named(
        {"hours": hours, "timed_rows": F.isnotnull(hours).cast("long")}
    )
    events = [room_stints.select(*FACILITY_KEYS, PUBLISHED_AT, *duration_cols)]
    for id_col in (STINT_ID, PERSON_ID):
        conditions = {
            name: condition
            for name, (spec_id_col, condition) in count_specs.items()
            if spec_id_col == id_col
        }
        first_releases = {
            name: F.min(F.when(condition, F.col(PUBLISHED_AT)))
            for name, condition in conditions.items()
        }
        per_id = (
            drop_missing(room_stints, id_col)
            .groupBy(*FACILITY_KEYS, id_col)
            .agg(*named(first_releases))
        )
        events.append(
            per_id.unpivot(
                list(FACILITY_KEYS), list(conditions), "adds_to", PUBLISHED_AT
            )
        )
    increments = {name: F.count_if(F.col("adds_to") == name) for name in count_specs}
    by_release = drop_missing(union_by_name(events), PUBLISHED_AT).groupBy(
        *FACILITY_KEYS, PUBLISHED_AT
    )
    return by_release.agg(
        *named(increments),
        *(total(name).alias(name) for name in ("hours", "timed_rows")),
    )
