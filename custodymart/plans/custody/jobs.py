"""Entry points for reports on people and their time in custody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.operators.relational import tagged_union
from custodymart.plans.custody import lengths, people, releases, stays
from custodymart.plans.stints import read_stints
from custodymart.sources.store import overwrite_table
from custodymart.sources.tables import read_tables


def stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stints into stays, with each stay's first and last facility and total time in custody."""
    return stays.summarize_stays(read_stints(spark, data_dir))


def redetention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people detained again within 30, 180 and 365 days of their first release."""
    return stays.compute_redetention(read_stints(spark, data_dir))


def stint_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days held per facility and year, which are robust to long-stint outliers."""
    return lengths.compute_length_percentiles(read_stints(spark, data_dir))


def stint_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of still being held after each day, treating open stints as censored."""
    return lengths.compute_survival_curves(read_stints(spark, data_dir))


def release_and_bond_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize release reasons and bond amounts by state and year."""
    return releases.summarize_releases_and_bonds(read_stints(spark, data_dir))


def offense_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detained people per year by the category of their most serious conviction, if any."""
    return people.build_offense_profile(
        *read_tables(spark, data_dir, "detention_stints", "offense_codes")
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and stints by citizenship, gender and age band, with all subtotals."""
    return people.build_demographics_cube(read_stints(spark, data_dir))


def approx_people_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per state and month, and use them to estimate distinct people at three grains."""
    sketches = overwrite_table(
        people.build_monthly_people_sketches(read_stints(spark, data_dir)),
        out_dir,
        "people_sketches",
    )
    estimates_by_level = {
        "state_month": people.estimate_distinct_people(sketches, "month"),
        "state_year": people.estimate_distinct_people(sketches, "year"),
        "national_year": people.estimate_distinct_people(
            sketches, "year", by_state=False
        ),
    }
    return tagged_union(estimates_by_level, "level")
