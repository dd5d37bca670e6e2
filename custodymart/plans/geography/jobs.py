"""Entry points for location checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.geography import matching, research, spatial
from custodymart.plans.ingest.loading import decode_dataset
from custodymart.plans.mart.lookups import with_office_id, with_research_id
from custodymart.sources.tables import read_table, read_tables


def office_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which area contains each sub-office to detect bad coordinates and incorrect parent offices."""
    return spatial.check_office_areas(
        *read_tables(spark, data_dir, "offices", "responsibility_areas")
    )


def nearest_field_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the field office closest to each sub-office, and the great-circle distance to it."""
    return spatial.find_nearest_field_offices(read_table(spark, data_dir, "offices"))


def geocode_near_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing coordinates from gazetteer entries within a Levenshtein distance of 2."""
    return matching.fuzzy_match_addresses(
        *read_tables(spark, data_dir, "offices", "gazetteer")
    )


def office_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offices that share an address so that each site is counted once."""
    return matching.cluster_offices_by_address(
        with_office_id(read_table(spark, data_dir, "offices"))
    )


def xwalk_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest crosswalk entries for unmapped hold rooms, based on the city in each room's name."""
    stints, xwalk, offices = read_tables(
        spark, data_dir, "detention_stints", "holdroom_office_xwalk", "offices"
    )
    return matching.suggest_office_matches(stints, xwalk, with_office_id(offices))


def hold_room_research_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hold rooms with an incomplete address, with usage metrics for prioritizing research."""
    stints, findings, xwalk, offices = read_tables(
        spark,
        data_dir,
        "detention_stints",
        "holdroom_research",
        "holdroom_office_xwalk",
        "offices",
    )
    return research.build_research_backlog(
        stints, with_research_id(findings), xwalk, with_office_id(offices)
    )


def research_address_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the addresses in delivered research files by whether they match the accepted research."""
    accepted, landed_files = read_tables(
        spark, data_dir, "holdroom_research", "landed_files"
    )
    delivered = decode_dataset(landed_files, "holdroom_research", "csv").typed_rows(
        "holdroom_research"
    )
    return research.classify_candidate_addresses(accepted, delivered)
