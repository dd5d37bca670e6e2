"""Head counts and bed days derived from book-in and book-out times.

Stints are never exploded into daily rows. Each emits a +1 delta at its first midnight and a -1 delta at the
first midnight after it ends. Running sums use one row per facility and date, so the date range bounds their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    HEAD_COUNT,
    REPORT_DATE,
)
from custodymart.functions.measures import total
from custodymart.functions.times import (
    SECONDS_PER_UNIT,
    elapsed,
    first_midnight,
    period_start,
    timestamp_ntz_literal,
)
from custodymart.operators.relational import drop_missing, union_by_name
from custodymart.plans.population.reports import filter_valid_reports
from custodymart.plans.stints import merge_stint_versions
from custodymart.policy import DEFAULT_POLICY, Policy


def compute_midnight_census(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count active stints per facility at the start of each date, omitting dates with none."""
    deltas_df = _compute_midnight_deltas(stints, _capped_end_time(policy))
    facility_window = Window.partitionBy(FACILITY_CODE).orderBy("date")
    return (
        deltas_df.groupBy(FACILITY_CODE, "date")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_present": F.sum("change").over(facility_window),
                "next_change": F.lead("date").over(facility_window),
            }
        )
        .filter(F.col("n_present") > 0)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("next_change", "date") - 1)),
        )
        .select(
            FACILITY_CODE,
            F.date_add("date", "offset").alias("census_date"),
            "n_present",
        )
    )


def compare_with_reports(stints: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each facility's reported counts with the counts derived from stints for the same dates."""
    reports_df = filter_valid_reports(population).select(
        FACILITY_CODE, F.col(REPORT_DATE).alias("date"), HEAD_COUNT
    )
    daily_df = (
        union_by_name([_compute_midnight_deltas(stints, F.col(BOOK_OUT)), reports_df])
        .groupBy(FACILITY_CODE, "date")
        .agg(total("change").alias("change"), F.max(HEAD_COUNT).alias("reported"))
        .withColumn(
            "derived",
            F.sum("change").over(Window.partitionBy(FACILITY_CODE).orderBy("date")),
        )
    )
    gap = F.col("reported") - F.col("derived")
    largest_gap = F.min(F.struct(-F.abs(gap), "date", gap.alias("gap")))
    return (
        drop_missing(daily_df, "reported")
        .groupBy(FACILITY_CODE)
        .agg(
            F.count("*").alias("days"),
            F.count_if(gap == 0).alias("days_equal"),
            F.avg("reported").alias("average_reported"),
            F.avg("derived").alias("average_derived"),
            F.avg(F.abs(gap)).alias("average_absolute_gap"),
            largest_gap["date"].alias("worst_date"),
            largest_gap["gap"].alias("worst_gap"),
        )
    )


def bed_days(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate time in custody by facility and calendar month, splitting stints at month boundaries."""
    end_time = _capped_end_time(policy)
    first_month = period_start(BOOK_IN, "month")
    months_spanned = F.months_between(
        period_start(end_time, "month"), first_month
    ).cast("int")
    month_start, month_end = (
        F.add_months("month_start", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    return (
        merge_stint_versions(stints)
        .filter(end_time > F.col(BOOK_IN))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), months_spanned)))
        .withColumn("month_start", F.add_months(first_month, "offset"))
        .withColumn(
            "seconds",
            elapsed(
                F.greatest(BOOK_IN, month_start), F.least(end_time, month_end), "second"
            ),
        )
        .filter(F.col("seconds") > 0)
        .groupBy(FACILITY_CODE, "month_start")
        .agg(
            F.count("*").alias("stints"),
            (F.sum("seconds") / SECONDS_PER_UNIT["day"]).alias("bed_days"),
        )
        .withColumn(
            "average_occupancy",
            F.col("bed_days") / F.dayofmonth(F.last_day("month_start")),
        )
    )


def _capped_end_time(policy: Policy) -> Column:
    """Return the book-out time capped at ``policy.as_of``, or ``policy.as_of`` for an open stint."""
    return F.least(BOOK_OUT, timestamp_ntz_literal(policy.as_of))


def _compute_midnight_deltas(stints: DataFrame, end_time: Column) -> DataFrame:
    """Return ``(code, date, change)`` deltas for stints that span a midnight. A null ``end_time`` emits no -1 delta."""
    intervals_df = merge_stint_versions(stints).withColumns(
        {"arrives": first_midnight(BOOK_IN), "gone": first_midnight(end_time)}
    )
    intervals_df = intervals_df.filter(
        F.isnull("gone") | (F.col("gone") > F.col("arrives"))
    )
    deltas_df = intervals_df.select(
        FACILITY_CODE,
        F.stack(F.lit(2), "arrives", F.lit(1), "gone", F.lit(-1)).alias(
            "date", "change"
        ),
    )
    return drop_missing(deltas_df, "date")
