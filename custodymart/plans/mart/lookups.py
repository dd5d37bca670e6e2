"""Lookup tables for the mart: deterministic IDs and hold-room location resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE, OFFICE_ID, ROOM_CODE
from custodymart.functions.keys import (
    HOLD_ROOM_NAMESPACE,
    OFFICE_NAMESPACE,
    RESEARCH_NAMESPACE,
    composite_key,
    uppercase_key,
)
from custodymart.operators.joins import lookup_join, with_group_totals
from custodymart.operators.relational import last_per_key, with_first_column
from custodymart.policy import DEFAULT_POLICY, Policy

RESEARCH_ID = "research_id"
LOCATION_SOURCE = "source_of_holdroom_location_information"

# Published labels for the source of a hold room's address.
LOCATED_BY_OFFICE = "DPP ICE office web scrape"
LOCATED_BY_RESEARCH = "Research"
NOT_LOCATED = "Research Incomplete"

# Maps each hold-room address column to its source columns in the (offices, research) tables.
ADDRESS_FIELDS = {
    "holdroom_address": ("address", "address"),
    "holdroom_city": ("city", "address_city"),
    "holdroom_state": ("state", "address_state"),
    "holdroom_zip": ("zip", "address_zip"),
}


def with_research_id(research: DataFrame) -> DataFrame:
    """Prepend ``research_id``, a hash of the raw hold-room code."""
    return with_first_column(
        research, RESEARCH_ID, composite_key(RESEARCH_NAMESPACE, ROOM_CODE)
    )


def with_office_id(offices: DataFrame) -> DataFrame:
    """Prepend ``office_id``, a hash of name, city and state that is stable when an office moves within a city."""
    return with_first_column(
        offices,
        OFFICE_ID,
        composite_key(OFFICE_NAMESPACE, "office_name", "city", "state"),
    )


def build_hold_room_ids(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each distinct raw hold-room code with a case-insensitive ID."""
    codes = stints.filter(policy.is_hold_room()).select(FACILITY_CODE).distinct()
    return codes.withColumn(
        "hold_room_id", uppercase_key(HOLD_ROOM_NAMESPACE, FACILITY_CODE)
    )


def resolve_office_per_room(
    xwalk: DataFrame, keyed_offices: DataFrame, *fields: str | Column
) -> DataFrame:
    """Resolve each hold-room code to one office via the crosswalk, keeping the greatest ``(office_id, *fields)``.

    Entries that reference an unknown office are ignored.
    """
    room_offices = keyed_offices.join(
        xwalk.select(F.col(ROOM_CODE).alias(FACILITY_CODE), OFFICE_ID), OFFICE_ID
    )
    return last_per_key(room_offices, [FACILITY_CODE], [OFFICE_ID, *fields])


def provenance_label(office_id_col: str, research_id_col: str) -> Column:
    """Return the source label for a hold room's location. An office match takes precedence over research."""
    return (
        F.when(F.isnotnull(office_id_col), LOCATED_BY_OFFICE)
        .when(F.isnotnull(research_id_col), LOCATED_BY_RESEARCH)
        .otherwise(NOT_LOCATED)
    )


def with_location(
    rooms: DataFrame,
    keyed_research: DataFrame,
    xwalk: DataFrame,
    keyed_offices: DataFrame,
) -> DataFrame:
    """Add each room's address from its office, falling back to the research table for any null field."""
    office_fields = F.struct(
        *(F.col(source).alias(name) for name, (source, _) in ADDRESS_FIELDS.items())
    )
    research_fields = F.struct(
        *(F.col(source).alias(name) for name, (_, source) in ADDRESS_FIELDS.items())
    )
    offices = resolve_office_per_room(
        xwalk, keyed_offices, office_fields.alias("office")
    )
    research = keyed_research.withColumnRenamed(ROOM_CODE, FACILITY_CODE)
    research = last_per_key(
        research, [FACILITY_CODE], [RESEARCH_ID, research_fields.alias("research")]
    )
    return (
        rooms.join(offices, FACILITY_CODE, "left")
        .join(research, FACILITY_CODE, "left")
        .select(
            *rooms.columns,
            *(
                F.coalesce(f"office.{name}", f"research.{name}").alias(name)
                for name in ADDRESS_FIELDS
            ),
            provenance_label(OFFICE_ID, RESEARCH_ID).alias(LOCATION_SOURCE),
            OFFICE_ID,
            RESEARCH_ID,
        )
    )


def count_distinct_codes(codes: DataFrame, column: str = "code") -> DataFrame:
    """Return one row with ``row_count`` and ``distinct_codes``; the latter is null if ``column`` is missing."""
    has_column = column in map(str.lower, codes.columns)
    distinct_count = (
        F.count_distinct(column) if has_column else F.lit(None).cast("long")
    )
    return codes.agg(
        F.count("*").alias("row_count"), distinct_count.alias("distinct_codes")
    )


def audit_crosswalk(
    xwalk: DataFrame, keyed_offices: DataFrame, stints: DataFrame
) -> DataFrame:
    """Return each distinct crosswalk entry with its matching office and stint row counts and a validation status."""
    entries = xwalk.groupBy(ROOM_CODE, OFFICE_ID).agg(F.count("*").alias("copies"))
    key_dfs = {
        "office_rows": keyed_offices.select(OFFICE_ID),
        "stint_rows": stints.select(F.col(FACILITY_CODE).alias(ROOM_CODE)),
    }
    for count_col, key_df in key_dfs.items():
        matched = lookup_join(key_df, xwalk, key_df.columns, "left_semi")
        counts = matched.groupBy(key_df.columns).agg(F.count("*").alias(count_col))
        entries = lookup_join(entries, counts, key_df.columns).fillna({count_col: 0})

    entries = with_group_totals(
        entries,
        [ROOM_CODE],
        F.count_if(F.col("office_rows") > 0).alias("known_offices"),
    )
    status = (
        F.when(F.isnull(ROOM_CODE) | F.isnull(OFFICE_ID), "incomplete")
        .when(F.col("office_rows") == 0, "dangling")
        .when(F.col("known_offices") > 1, "ambiguous")
        .when(F.col("stint_rows") == 0, "unused")
        .otherwise("ok")
    )
    return entries.withColumn("status", status).drop("known_offices")
