"""Entry points for data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.ingest.loading import extract_stays
from custodymart.plans.quality import consistency, releases, sampling, validation
from custodymart.plans.stints import read_stints
from custodymart.sources.files import decode_files, filter_landed_files
from custodymart.sources.store import open_folder
from custodymart.sources.tables import read_tables


def stint_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw stint rows to valid and quarantine tables, and return failure counts per rule."""
    rules = validation.stint_validation_rules()
    valid_df, quarantined_df = validation.split_by_rules(
        read_stints(spark, data_dir), rules
    )
    with open_folder(spark, out_dir, "stint_validation").publishing() as version:
        tables = version.write_all(
            {"valid_stints": valid_df, "quarantined_stints": quarantined_df}
        )
    return validation.count_rule_failures(
        tables["valid_stints"], tables["quarantined_stints"], rules
    )


def stint_release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every release to detect fields that the publisher emptied or recoded."""
    return validation.profile_releases(read_stints(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication lag and estimated completeness of each month's stints."""
    return releases.compute_reporting_delays(read_stints(spark, data_dir))


def hold_room_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hold-room breaches that each release added, revised or withdrew."""
    return releases.count_breach_restatements(read_stints(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per facility, the rows the duplicate flag removes or misses and its effect on mean time held."""
    return consistency.measure_duplicate_impact(read_stints(spark, data_dir))


def overlapping_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stints that overlap an earlier stint of the same person."""
    return consistency.find_overlapping_stints(read_stints(spark, data_dir))


def facility_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that inconsistent spelling splits into multiple dimension rows."""
    return consistency.find_name_variants(read_stints(spark, data_dir))


def stay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stays in the landed workbooks with their stints."""
    landed_files, stints = read_tables(
        spark, data_dir, "landed_files", "detention_stints"
    )
    stays = extract_stays(
        decode_files(filter_landed_files(landed_files, "detention_stays", "xlsx"))
    )
    return consistency.find_stay_mismatches(stays, stints)


def stint_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 20 stints per hold room for manual review."""
    return sampling.review_sample(read_stints(spark, data_dir))
