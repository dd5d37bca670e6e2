"""Detect changes between the current office listings and the last published directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ADDRESS, OFFICE_ID, ROOM_CODE
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import drop_missing, tagged_union
from custodymart.plans.mart.lookups import resolve_office_per_room, with_office_id

OFFICE_KEYS = ("office_name", "city", "state")


def detect_office_changes(current: DataFrame, published: DataFrame) -> DataFrame:
    """Return the offices that ``opened``, ``closed`` or ``moved``, with an address found in only one snapshot.

    Offices are keyed by name, city and state, so a renamed office appears as one closed and one opened.
    """
    combined = tagged_union(
        {
            "old": published.select(*OFFICE_KEYS, ADDRESS),
            "new": current.select(*OFFICE_KEYS, ADDRESS),
        },
        "side",
    )
    in_old, in_new = F.col("was"), F.col("now")
    addresses = combined.groupBy(*OFFICE_KEYS, ADDRESS).agg(
        F.bool_or(F.col("side") == "old").alias("was"),
        F.bool_or(F.col("side") == "new").alias("now"),
    )
    change_type = (
        F.when(~F.bool_or(in_old), "opened")
        .when(~F.bool_or(in_new), "closed")
        .when(F.bool_or((in_old != in_new) & F.isnotnull(ADDRESS)), "moved")
    )
    offices = addresses.groupBy(*OFFICE_KEYS).agg(
        change_type.alias("change"),
        F.min(F.when(~in_new, F.col(ADDRESS))).alias("old_address"),
        F.min(F.when(~in_old, F.col(ADDRESS))).alias("new_address"),
    )
    return drop_missing(offices, "change")


def detect_room_location_changes(
    current: DataFrame, published: DataFrame, xwalk: DataFrame
) -> DataFrame:
    """Return the office and address of each hold room in the crosswalk, before and after a directory refresh."""
    rooms = drop_missing(xwalk, ROOM_CODE).select(ROOM_CODE).distinct()
    for prefix, offices in (("old", published), ("new", current)):
        matches = resolve_office_per_room(xwalk, with_office_id(offices), "address")
        rooms = lookup_join(
            rooms,
            matches.toDF(ROOM_CODE, f"{prefix}_{OFFICE_ID}", f"{prefix}_address"),
            [ROOM_CODE],
        )
    had_office = F.isnotnull("old_office_id")
    has_office = F.isnotnull("new_office_id")
    change_type = (
        F.when(~had_office & ~has_office, "unlocated")
        .when(~had_office, "found")
        .when(~has_office, "lost")
        .when(F.col("old_address").eqNullSafe(F.col("new_address")), "same")
        .otherwise("moved")
    )
    return rooms.withColumn("change", change_type)
