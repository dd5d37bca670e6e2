"""Consistency checks for duplicates, overlapping stints, facility name variants and stay/stint mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    DUPLICATE_FLAG,
    FACILITY_NAME,
    PERSON_ID,
    STATE,
    STAY_ID,
    STINT_ID,
)
from custodymart.functions import named, nulls_last_fields
from custodymart.functions.measures import total
from custodymart.functions.times import elapsed
from custodymart.operators.joins import with_group_totals
from custodymart.operators.ordered import MAX, earlier, scan_groups
from custodymart.operators.relational import drop_missing, tagged_union
from custodymart.plans.stints import (
    time_held,
    filter_non_duplicates,
    time_bounds_aggregates,
)


def measure_duplicate_impact(stints: DataFrame) -> DataFrame:
    """Measure, per facility, the rows the duplicate flag removes or misses and its effect on mean time held.

    A booking is keyed by person and book-in time. ``missed_repeats`` counts a booking's duplicate rows that
    remain after filtering on the flag, and ``lost_bookings`` counts bookings with no remaining rows.
    """
    is_retained = ~F.col(DUPLICATE_FLAG)
    days_held = time_held("day")
    bookings_df = stints.groupBy(FACILITY_CODE, PERSON_ID, BOOK_IN).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(DUPLICATE_FLAG).alias("flagged_rows"),
        F.count_if(F.isnull(DUPLICATE_FLAG)).alias("unknown_rows"),
        F.count_if(is_retained).alias("kept_rows"),
        F.sum(days_held).alias("raw_days"),
        F.count(days_held).alias("raw_timed"),
        F.sum(F.when(is_retained, days_held)).alias("kept_days"),
        F.count(F.when(is_retained, days_held)).alias("kept_timed"),
    )
    has_booking_key = F.isnotnull(PERSON_ID) & F.isnotnull(BOOK_IN)
    return bookings_df.groupBy(FACILITY_CODE).agg(
        *(
            F.sum(name).alias(name)
            for name in ("raw_rows", "flagged_rows", "unknown_rows", "kept_rows")
        ),
        total(
            F.when(has_booking_key & (F.col("kept_rows") > 1), F.col("kept_rows") - 1)
        ).alias("missed_repeats"),
        F.count_if(has_booking_key & (F.col("kept_rows") == 0)).alias("lost_bookings"),
        F.try_divide(F.sum("raw_days"), F.sum("raw_timed")).alias("raw_average_days"),
        F.try_divide(F.sum("kept_days"), F.sum("kept_timed")).alias(
            "kept_average_days"
        ),
    )


def find_overlapping_stints(stints: DataFrame) -> DataFrame:
    """Find stints that start before an earlier stint of the same person has ended."""

    def merge_to_valid_intervals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(PERSON_ID, STINT_ID)
            .agg(*time_bounds_aggregates())
            .filter(F.col(BOOK_OUT) > F.col(BOOK_IN))
        )

    scanned_df = scan_groups(
        filter_non_duplicates(stints, PERSON_ID, STINT_ID).select(
            PERSON_ID, STINT_ID, BOOK_IN, BOOK_OUT
        ),
        [PERSON_ID],
        [BOOK_IN, BOOK_OUT, STINT_ID],
        {"last_to_end": earlier(MAX, F.struct(BOOK_OUT, STINT_ID))},
        collapse=merge_to_valid_intervals,
    )
    earlier_stint = F.col("last_to_end")
    return scanned_df.filter(F.col(BOOK_IN) < earlier_stint[BOOK_OUT]).select(
        PERSON_ID,
        STINT_ID,
        BOOK_IN,
        earlier_stint[STINT_ID].alias("earlier_stint_id"),
        elapsed(BOOK_IN, F.least(BOOK_OUT, earlier_stint[BOOK_OUT]), "hour").alias(
            "overlap_hours"
        ),
    )


def find_name_variants(stints: DataFrame) -> DataFrame:
    """List the code, name and state variants of facilities that have several, flagging the most common as ``preferred``."""
    variant_cols = (FACILITY_CODE, FACILITY_NAME, STATE)
    variants_df = (
        drop_missing(stints, FACILITY_CODE)
        .groupBy(*variant_cols)
        .agg(F.count("*").alias("stint_rows"))
    )
    sort_key = F.struct(
        (-F.col("stint_rows")).alias("most_rows"), *nulls_last_fields(*variant_cols)
    )
    variants_df = with_group_totals(
        variants_df.withColumn("clean_code", F.upper(F.trim(FACILITY_CODE))),
        ["clean_code"],
        F.sum("stint_rows").alias("all_rows"),
        F.min(sort_key).alias("best"),
    )
    return variants_df.filter(F.col("stint_rows") < F.col("all_rows")).select(
        "clean_code",
        *variant_cols,
        "stint_rows",
        (F.col("stint_rows") / F.col("all_rows")).alias("row_share"),
        (sort_key == F.col("best")).alias("preferred"),
    )


def find_stay_mismatches(stays: DataFrame, stints: DataFrame) -> DataFrame:
    """Find stays whose start or end time differs from their stints, or that appear in only one dataset."""
    stays = filter_non_duplicates(stays, STAY_ID).select(
        STAY_ID, "stay_book_in_date_time", "stay_book_out_date_time"
    )
    stints = filter_non_duplicates(stints, STAY_ID).select(STAY_ID, BOOK_IN, BOOK_OUT)
    time_bounds = {
        "stay_start": F.min("stay_book_in_date_time"),
        "stints_start": F.min(BOOK_IN),
        "stay_end": F.max("stay_book_out_date_time"),
        "stints_end": F.max(BOOK_OUT),
    }
    mismatch_reason = (
        F.when(~F.bool_or("is_stint"), "no_stints")
        .when(F.bool_and("is_stint"), "no_stay")
        .when(
            ~time_bounds["stay_start"].eqNullSafe(time_bounds["stints_start"]),
            "start_differs",
        )
        .when(
            ~time_bounds["stay_end"].eqNullSafe(time_bounds["stints_end"]),
            "end_differs",
        )
    )
    by_stay = tagged_union({False: stays, True: stints}, "is_stint").groupBy(STAY_ID)
    comparison_df = by_stay.agg(mismatch_reason.alias("problem"), *named(time_bounds))
    return drop_missing(comparison_df, "problem")
