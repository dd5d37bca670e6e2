"""Entry points for facility population reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.population import census, reports
from custodymart.plans.stints import read_stints
from custodymart.sources.tables import read_table, read_tables


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's daily midnight head count from its stints."""
    return census.compute_midnight_census(read_stints(spark, data_dir))


def census_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each facility's reported head counts with those derived from its stints."""
    return census.compare_with_reports(
        *read_tables(spark, data_dir, "detention_stints", "facility_population")
    )


def facility_bed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's bed days and average occupancy per calendar month."""
    return census.bed_days(read_stints(spark, data_dir))


def population_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling average of each facility's reported population, and flag surges and record highs."""
    return reports.compute_rolling_trend(
        read_table(spark, data_dir, "facility_population")
    )


def population_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a facility has no population report."""
    return reports.find_reporting_gaps(
        read_table(spark, data_dir, "facility_population")
    )
