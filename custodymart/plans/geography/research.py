"""Reports that support manual research into hold-room addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, FACILITY_CODE, ROOM_CODE, STINT_ID
from custodymart.functions import is_true
from custodymart.functions.addresses import full_address, pad_zip_code
from custodymart.functions.measures import count_distinct_if
from custodymart.functions.text import is_blank, null_if_empty, squish, strip
from custodymart.operators.joins import with_group_totals
from custodymart.operators.relational import drop_missing, tagged_union
from custodymart.plans.hold_rooms.breaches import hold_room_rows
from custodymart.plans.mart.lookups import (
    ADDRESS_FIELDS,
    LOCATION_SOURCE,
    with_location,
)
from custodymart.policy import DEFAULT_POLICY, Policy


def build_research_backlog(
    stints: DataFrame,
    research_with_id: DataFrame,
    xwalk: DataFrame,
    offices_with_id: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return hold rooms with blank address fields in the mart, with their stint count, breach count and latest book-in."""
    rooms = (
        hold_room_rows(stints, policy)
        .groupBy(FACILITY_CODE)
        .agg(
            F.count_distinct(STINT_ID).alias("times_used"),
            count_distinct_if(STINT_ID, "is_breach").alias("breaches"),
            F.max(BOOK_IN).alias("last_book_in"),
        )
    )
    missing_fields = F.concat_ws(
        ", ",
        *(
            F.when(is_blank(name), name.removeprefix("holdroom_"))
            for name in ADDRESS_FIELDS
        ),
    )
    rooms_with_location = with_location(rooms, research_with_id, xwalk, offices_with_id)
    return rooms_with_location.filter(missing_fields != "").select(
        *rooms.columns, LOCATION_SOURCE, missing_fields.alias("missing_fields")
    )


def classify_candidate_addresses(
    accepted: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Classify each room's distinct full addresses in the delivered findings, and count their findings and sources.

    Comparison ignores case, spacing and dropped leading zeros in ZIP codes. ``standing`` is ``confirms`` or
    ``contradicts`` if the room has an accepted address, else ``disputed`` if the deliveries disagree, else ``new``.
    """
    formatted_address = full_address(
        *map(strip, ("address", "address_city", "address_state")),
        pad_zip_code("address_zip"),
    )
    findings = tagged_union({True: accepted, False: delivered}, "accepted")
    findings = findings.withColumn("place", F.upper(squish(formatted_address)))
    source_links = drop_missing(findings, ROOM_CODE, "place").select(
        ROOM_CODE,
        "place",
        "accepted",
        F.posexplode_outer(F.split("source", r"\|")).alias("link_no", "link"),
    )
    is_delivered = ~F.col("accepted")
    addresses = source_links.groupBy(ROOM_CODE, "place").agg(
        F.bool_or("accepted").alias("accepted"),
        F.count_if(is_delivered & ~is_true(F.col("link_no") > 0)).alias("findings"),
        F.count_distinct(F.when(is_delivered, null_if_empty(strip("link")))).alias(
            "sources"
        ),
    )
    addresses = with_group_totals(
        addresses,
        [ROOM_CODE],
        F.bool_or("accepted").alias("known"),
        F.count("*").alias("places"),
    )
    status = (
        F.when(F.col("accepted"), "confirms")
        .when(F.col("known"), "contradicts")
        .when(F.col("places") > 1, "disputed")
        .otherwise("new")
    )
    return addresses.filter(F.col("findings") > 0).select(
        ROOM_CODE,
        F.col("place").alias("address_full"),
        "findings",
        "sources",
        status.alias("standing"),
    )
