"""Transformations of the daily head counts reported by facilities.

Window functions here run over one row per facility and date, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE, HEAD_COUNT, REPORT_DATE
from custodymart.functions import is_true
from custodymart.functions.measures import array_median
from custodymart.operators.relational import drop_missing

BASELINE_DAYS = 28
BASELINE_MIN_REPORTS = 14
SURGE_FACTOR = 2
SURGE_MIN_RISE = 10


def filter_valid_reports(population: DataFrame) -> DataFrame:
    """Keep rows with a facility code, a report date and a non-negative head count."""
    return drop_missing(population, FACILITY_CODE, REPORT_DATE).filter(
        F.col(HEAD_COUNT) >= 0
    )


def deduplicate_daily_reports(population: DataFrame) -> DataFrame:
    """Deduplicate valid reports by facility and date, keeping the maximum head count."""
    return (
        filter_valid_reports(population)
        .groupBy(FACILITY_CODE, REPORT_DATE)
        .agg(F.max(HEAD_COUNT).alias(HEAD_COUNT))
    )


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Build a per-facility range window between two inclusive day offsets from the current report date."""
    return (
        Window.partitionBy(FACILITY_CODE)
        .orderBy(F.unix_date(REPORT_DATE))
        .rangeBetween(start_offset, end_offset)
    )


def compute_rolling_trend(population: DataFrame) -> DataFrame:
    """Add a 7-day rolling mean, the median of the previous four weeks, and surge and record-high flags."""
    head_count = F.col(HEAD_COUNT)
    windowed_df = deduplicate_daily_reports(population).withColumns(
        {
            "average_7_days": F.avg(head_count).over(day_range_window(-6, 0)),
            "recent": F.collect_list(head_count).over(
                day_range_window(-BASELINE_DAYS, -1)
            ),
            "highest_before": F.max(head_count).over(
                day_range_window(Window.unboundedPreceding, -1)
            ),
        }
    )
    baseline = F.col("baseline")
    flags = {
        "surge": is_true(
            (head_count >= baseline * SURGE_FACTOR)
            & (head_count >= baseline + SURGE_MIN_RISE)
        ),
        "record_high": ~is_true(head_count <= F.col("highest_before")),
    }
    median = F.when(F.size("recent") >= BASELINE_MIN_REPORTS, array_median("recent"))
    return (
        windowed_df.withColumn("baseline", median)
        .withColumns(flags)
        .drop("recent", "highest_before")
    )


def find_reporting_gaps(population: DataFrame) -> DataFrame:
    """Find date ranges with no report, between a facility's first report and the latest report of any facility."""
    report_dates_df = filter_valid_reports(population).select(
        FACILITY_CODE, REPORT_DATE
    )
    max_report_date = report_dates_df.agg(F.max(REPORT_DATE)).scalar()
    next_report = F.lead(REPORT_DATE).over(
        Window.partitionBy(FACILITY_CODE).orderBy(REPORT_DATE)
    )
    gap_end = F.coalesce(F.date_sub("next_report", 1), max_report_date)
    return (
        report_dates_df.distinct()
        .withColumn("next_report", next_report)
        .withColumn("gap_end", gap_end)
        .filter(F.col("gap_end") > F.col(REPORT_DATE))
        .select(
            FACILITY_CODE,
            F.date_add(REPORT_DATE, 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", REPORT_DATE).alias("missing_days"),
            F.isnull("next_report").alias("ongoing"),
        )
    )
