"""Entry points that build the mart or its individual tables."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.columns import PUBLISHED_AT
from custodymart.functions.times import timestamp_ntz_literal
from custodymart.operators.relational import tagged_union
from custodymart.plans.directory.jobs import office_directory
from custodymart.plans.directory.publishing import SNAPSHOT_TABLE
from custodymart.plans.mart import derived, history, lookups
from custodymart.plans.mart.build import (
    DERIVED_TABLES,
    REQUIRED_TABLES,
    Mart,
    query_tables,
    resolve_sources,
)
from custodymart.plans.mart.manifest import PUBLISHED_DIRECTORY, read_manifest
from custodymart.plans.mart.people import build_person_profiles
from custodymart.plans.stints import read_stints
from custodymart.session import resolve_output_dir
from custodymart.sources.store import overwrite_table
from custodymart.sources.tables import Location, read_table, read_tables

log = logging.getLogger(__name__)

STATE_SUMMARY_SQL = """
    WITH per_facility AS (
        SELECT state, detention_facility_code AS code, count(*) AS facts FROM fact_stints GROUP BY ALL
    ), large AS (
        SELECT DISTINCT detention_facility_code AS code, true AS is_large
        FROM dim_detention_facilities
        WHERE max_daily_population >= 100
    ), per_state AS (
        SELECT state, count(DISTINCT unique_identifier) AS people FROM fact_stints GROUP BY ALL
    )
    SELECT per_state.state,
           sum(facts) AS stint_rows,
           people,
           sum(if(code ILIKE '%HOLD', facts, 0)) AS hold_room_rows,
           sum(if(is_large, facts, 0)) AS large_facility_rows
    FROM per_facility
    LEFT JOIN large USING (code)
    JOIN per_state ON per_state.state <=> per_facility.state
    GROUP BY ALL
"""


def build_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest_file: str | None = None,
) -> DataFrame:
    """Rebuild all twelve tables in ``out_dir``, register them as views, and return their row counts.

    Source locations come from ``manifest_file``. Sources it does not list are read from ``data_dir``.
    """
    sources = resolve_sources(spark, data_dir, read_manifest(spark, manifest_file))
    return Mart(spark, resolve_output_dir(spark, out_dir)).rebuild(sources)


def refresh_from_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest_file: str | None = None,
) -> DataFrame:
    """Publish the office directory from the stored pages, then rebuild the mart with those offices.

    Other sources are resolved as in ``build_mart``. Logs the audit and returns the stored hold-room profile.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    manifest = read_manifest(spark, manifest_file)
    office_directory(spark, data_dir, output_dir)
    offices_override = {
        "offices": Location(f"{output_dir}/{SNAPSHOT_TABLE}", PUBLISHED_DIRECTORY)
    }
    mart = Mart(spark, output_dir)
    for audit_row in mart.rebuild(
        resolve_sources(spark, data_dir, manifest | offices_override)
    ).collect():
        log.info("%s is %s, with %s rows", *audit_row)
    return derived.sort_for_report(mart.tables()["dim_hold_rooms"])


def build_mart_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Simulate failure recovery and report what readers see after an interrupted rebuild and after its restart.

    The initial mart contains the stints published before ``first_cutoff``. The full rebuild is interrupted
    once the fact table is written, then restarted without cleanup. Because this job publishes partial
    marts, it raises ``FileExistsError`` if the output directory already contains a mart.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    build_id = uuid.uuid4().hex
    if Mart(spark, output_dir).builds():
        raise FileExistsError(f"{output_dir} holds a mart; rehearse in a new folder")
    sources = {
        name: source
        for name, source in resolve_sources(spark, data_dir).items()
        if name in REQUIRED_TABLES
    }
    initial_stints = read_stints(spark, data_dir).filter(
        F.col(PUBLISHED_AT) < timestamp_ntz_literal(first_cutoff)
    )
    Mart(spark, output_dir).rebuild(
        sources | {"raw_detention_stints": lambda: initial_stints}
    )

    interrupted_build = Mart(spark, output_dir).begin(build_id)
    interrupted_build.load(sources)
    interrupted_build.derive("fact_stints")

    audits_by_phase = {
        "stopped": Mart(spark, output_dir).audit(),
        "restarted": Mart(spark, output_dir).rebuild(sources, build_id),
    }
    depends_on_stints = F.col("table_name").isin(
        "raw_detention_stints", *DERIVED_TABLES
    )
    return (
        tagged_union(audits_by_phase, "phase").filter(depends_on_stints).drop("status")
    )


def fact_stints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stint fact table, keeping only rows the publisher flagged as non-duplicates."""
    return overwrite_table(
        derived.stint_facts(read_stints(spark, data_dir)), out_dir, "fact_stints"
    )


def dim_detention_facilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the facility dimension: people counts, case mix, time held and daily population."""
    profiles = derived.build_facility_profiles(
        *read_tables(spark, data_dir, "detention_stints", "facility_population")
    )
    return _write_sorted_report(profiles, out_dir, "dim_detention_facilities")


def dim_hold_rooms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the hold-room dimension: usage, time-limit violations, child and elderly counts, and address."""
    stints, research, xwalk, offices = read_tables(
        spark,
        data_dir,
        "detention_stints",
        "holdroom_research",
        "holdroom_office_xwalk",
        "offices",
    )
    research = lookups.with_research_id(research)
    offices = lookups.with_office_id(offices)
    return _write_sorted_report(
        derived.build_hold_room_profiles(stints, research, xwalk, offices),
        out_dir,
        "dim_hold_rooms",
    )


def dim_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per person across detainers, arrests and stints, with demographics and custody history."""
    people = build_person_profiles(
        *read_tables(spark, data_dir, "detention_stints", "arrests", "detainers")
    )
    return overwrite_table(people, out_dir, "dim_people")


def mart_as_of_release(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the hold-room profile as of every release, or at ``as_of`` if given, to reproduce past figures."""
    stints, research, xwalk, offices = read_tables(
        spark,
        data_dir,
        "detention_stints",
        "holdroom_research",
        "holdroom_office_xwalk",
        "offices",
    )
    usage = (
        history.compute_usage_by_release(stints)
        if as_of is None
        else history.compute_usage_as_of(stints, as_of)
    )
    return lookups.with_location(
        usage,
        lookups.with_research_id(research),
        xwalk,
        lookups.with_office_id(offices),
    )


def keyed_research(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the manually researched hold-room locations, each with a deterministic ID."""
    research = read_table(spark, data_dir, "holdroom_research")
    return overwrite_table(
        lookups.with_research_id(research), out_dir, "ref_holdroom_research"
    )


def keyed_offices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the office dimension, with the deterministic IDs that the crosswalk references."""
    return overwrite_table(
        lookups.with_office_id(read_table(spark, data_dir, "offices")),
        out_dir,
        "dim_ice_offices",
    )


def hold_room_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a case-insensitive ID to every hold-room code."""
    return lookups.build_hold_room_ids(read_stints(spark, data_dir))


def offense_codes_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the offense code list unchanged, and return its row count and distinct code count."""
    codes = read_table(spark, data_dir, "offense_codes")
    return lookups.count_distinct_codes(
        overwrite_table(codes, out_dir, "ref_ncic_offense_codes")
    )


def office_xwalk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the crosswalk from hold rooms to offices, and return an audit of its entries."""
    xwalk, offices, stints = read_tables(
        spark, data_dir, "holdroom_office_xwalk", "offices", "detention_stints"
    )
    stored_xwalk = overwrite_table(xwalk, out_dir, "ref_holdroom_office_xwalk")
    return lookups.audit_crosswalk(
        stored_xwalk, lookups.with_office_id(offices), stints
    )


def mart_sql(
    spark: SparkSession, data_dir: str, statement: str = STATE_SUMMARY_SQL
) -> DataFrame:
    """Run SQL against ``fact_stints`` and ``dim_detention_facilities``, derived on the fly from the sources.

    The default statement summarises stints by state. Use ``Mart.sql`` to query a published mart instead.
    """
    stints, population = read_tables(
        spark, data_dir, "detention_stints", "facility_population"
    )
    tables = {
        "fact_stints": derived.stint_facts(stints),
        "dim_detention_facilities": derived.build_facility_profiles(stints, population),
    }
    return query_tables(spark, tables, statement)


def _write_sorted_report(
    profiles: DataFrame, out_dir: str | None, table_name: str
) -> DataFrame:
    """Write ``profiles`` in report order and re-sort the result, since Spark does not preserve file order on read."""
    return derived.sort_for_report(
        overwrite_table(derived.sort_for_report(profiles), out_dir, table_name)
    )
