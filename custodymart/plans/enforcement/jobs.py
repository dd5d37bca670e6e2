"""Entry points for arrest and detainer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.enforcement import arrests, detainers
from custodymart.sources.store import overwrite_table
from custodymart.sources.tables import read_table, read_tables


def arrest_to_detention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each arrest to the first book-in within a week, with the facility and hours to book-in."""
    return arrests.match_first_bookings(
        *read_tables(spark, data_dir, "arrests", "detention_stints")
    )


def arrest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly arrest counts year over year."""
    return arrests.compute_monthly_trends(read_table(spark, data_dir, "arrests"))


def detainers_normalized(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the detainers with parsed lift times, normalized jail names and offense categories."""
    normalized = detainers.normalize_detainers(
        *read_tables(spark, data_dir, "detainers", "offense_codes")
    )
    return overwrite_table(normalized, out_dir, "detainers_normalized")


def detainer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detainers that led to an arrest and then to detention, per state and year."""
    return detainers.outcomes(
        *read_tables(spark, data_dir, "detainers", "arrests", "detention_stints")
    )
