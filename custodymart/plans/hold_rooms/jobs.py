"""Entry points for hold-room reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.hold_rooms import breaches, durations, occupancy, timelines
from custodymart.plans.mart.lookups import with_office_id
from custodymart.plans.stints import read_stints
from custodymart.sources.tables import read_tables


def hold_room_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hold-room stint that reached the applicable limit. These are the detail rows for the breach totals."""
    return breaches.build_breach_list(read_stints(spark, data_dir))


def hold_room_protected_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children and people over 70, and their breaches, per room and year."""
    return breaches.count_protected_age_groups(read_stints(spark, data_dir))


def hold_room_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hold-room usage and breaches at the room, state and national levels."""
    return breaches.rollup(read_stints(spark, data_dir))


def field_office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank field offices by the breaches in the hold rooms they oversee."""
    stints, xwalk, offices = read_tables(
        spark, data_dir, "detention_stints", "holdroom_office_xwalk", "offices"
    )
    return breaches.build_office_scorecard(stints, xwalk, with_office_id(offices))


def hold_room_waiver_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's hold durations before and after the limit was raised."""
    return durations.compute_waiver_effect(read_stints(spark, data_dir))


def hold_room_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches per quarter for limits ranging from 12 hours to 30 days."""
    return durations.sweep_limits(read_stints(spark, data_dir))


def hold_room_longest_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's ten longest completed stints."""
    return durations.longest_stints(read_stints(spark, data_dir))


def approx_hold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of hours held per state and month."""
    return durations.estimate_hold_quantiles(read_stints(spark, data_dir))


def hold_room_chained_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people transferred between hold rooms, whose combined time can exceed the limit undetected."""
    return timelines.find_chained_holds(read_stints(spark, data_dir))


def hold_room_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's peak occupancy, when it was first reached, and total occupied hours."""
    return occupancy.peak_occupancy(read_stints(spark, data_dir))


def hold_room_children_with_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long children were booked into a hold room at the same time as adults."""
    return occupancy.compute_child_adult_overlap(read_stints(spark, data_dir))


def hold_room_open_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stints with no book-out after 72 hours. These are excluded from all violation counts."""
    return timelines.find_overdue_open_stints(read_stints(spark, data_dir))
