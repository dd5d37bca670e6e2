"""Stay-level reports. A stay is the sequence of stints that make up one period in custody."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    PERSON_ID,
    STAY_ID,
    STINT_ID,
)
from custodymart.functions import named
from custodymart.functions.measures import count_distinct_if, total
from custodymart.functions.times import SECONDS_PER_UNIT, elapsed, hours, period_start
from custodymart.operators.ordered import MAX, MIN, earlier, scan_groups
from custodymart.operators.relational import drop_missing
from custodymart.plans.stints import filter_non_duplicates, time_bounds_aggregates

RETURN_WINDOWS_DAYS = (30, 180, 365)


def summarize_stays(stints: DataFrame) -> DataFrame:
    """Return one row per stay. ``custody_hours`` counts overlapping time once and excludes gaps between stints."""
    valid = filter_non_duplicates(
        stints, STAY_ID, STINT_ID, FACILITY_CODE, BOOK_IN
    ).withColumn("closed", F.isnotnull(BOOK_OUT))
    # Compute distinct counts separately from the struct aggregates below, so they use hash rather than sort aggregation.
    counts = valid.groupBy(STAY_ID).agg(
        F.count_distinct(STINT_ID).alias("stints"),
        F.count_distinct(FACILITY_CODE).alias("facilities"),
        (F.count_distinct(STINT_ID) > count_distinct_if(STINT_ID, "closed")).alias(
            "has_open_stint"
        ),
    )

    order_by = [BOOK_IN, BOOK_OUT, FACILITY_CODE]
    windowed = scan_groups(
        valid.select(STAY_ID, *order_by),
        [STAY_ID],
        order_by,
        {"held_until": earlier(MAX, BOOK_OUT)},
    )
    incremental_seconds = elapsed(F.greatest(BOOK_IN, "held_until"), BOOK_OUT, "second")
    custody_hours = (
        total(F.when(incremental_seconds > 0, incremental_seconds))
        / SECONDS_PER_UNIT["hour"]
    )
    arrival = F.struct(BOOK_IN, FACILITY_CODE)
    endpoint_aggs = {
        "first_book_in": F.min(BOOK_IN),
        "last_book_out": F.max(BOOK_OUT),
        "first_facility": F.min(arrival)[FACILITY_CODE],
        "last_facility": F.max(arrival)[FACILITY_CODE],
    }
    spans = windowed.groupBy(STAY_ID).agg(
        *named(endpoint_aggs), custody_hours.alias("custody_hours")
    )
    return counts.join(spans, STAY_ID).select(
        STAY_ID,
        "stints",
        "facilities",
        *endpoint_aggs,
        "has_open_stint",
        "custody_hours",
    )


def compute_redetention(
    stints: DataFrame, windows_days: Sequence[int] = RETURN_WINDOWS_DAYS
) -> DataFrame:
    """Count the people detained again within each window, grouped by the month their first stay ended."""
    stays = scan_groups(
        filter_non_duplicates(stints, PERSON_ID, STAY_ID, BOOK_IN).select(
            PERSON_ID, STAY_ID, BOOK_IN, BOOK_OUT
        ),
        [PERSON_ID],
        [BOOK_IN, STAY_ID],
        {"first_stay": earlier(MIN, F.struct(BOOK_IN, STAY_ID, BOOK_OUT))},
        collapse=lambda df: df.groupBy(PERSON_ID, STAY_ID).agg(
            *time_bounds_aggregates()
        ),
    )
    people = stays.groupBy(PERSON_ID).agg(
        F.min(F.when(F.isnull("first_stay"), F.col(BOOK_OUT))).alias("released"),
        F.min(
            F.when(F.col(BOOK_IN) > F.col("first_stay")[BOOK_OUT], F.col(BOOK_IN))
        ).alias("returned"),
    )
    time_to_return = F.col("returned") - F.col("released")
    return_counts = (
        F.count_if(time_to_return <= hours(24 * days)).alias(f"back_in_{days}_days")
        for days in windows_days
    )
    cohorts = drop_missing(people, "released").groupBy(
        period_start("released", "month").alias("release_month")
    )
    return cohorts.agg(F.count("*").alias("people"), *return_counts)
