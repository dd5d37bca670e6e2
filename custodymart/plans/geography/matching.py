"""Text-based location matching: fuzzy address lookup, shared-address clustering and crosswalk suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    ADDRESS,
    FACILITY_CODE,
    FACILITY_NAME,
    LATITUDE,
    LONGITUDE,
    OFFICE_ID,
    ROOM_CODE,
    STATE,
)
from custodymart.functions.addresses import normalize_address
from custodymart.functions.geo import is_complete_pair
from custodymart.functions.text import extract_ascii_words, null_if_empty
from custodymart.operators.fuzzy import levenshtein_join
from custodymart.operators.graph import connected_components
from custodymart.operators.joins import lookup_join, anti_join, with_group_totals
from custodymart.operators.relational import first_per_key, drop_missing
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed


def fuzzy_match_addresses(
    offices: DataFrame, gazetteer: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each address without coordinates to the closest gazetteer entry by edit distance, blocking on postal code."""

    def with_match_keys(df: DataFrame) -> DataFrame:
        normalized = normalize_address(ADDRESS)
        return df.withColumns(
            {"text": normalized, "block": F.substring_index(normalized, " ", -1)}
        )

    has_coordinates = F.bool_or(is_complete_pair(LATITUDE, LONGITUDE)).alias("located")
    ungeocoded = (
        drop_missing(offices, ADDRESS)
        .groupBy(ADDRESS)
        .agg(has_coordinates)
        .filter(~F.col("located"))
    )
    ungeocoded = checkpointed(with_match_keys(ungeocoded))

    entries = with_match_keys(drop_missing(gazetteer, ADDRESS, "latitude", "longitude"))
    entries = lookup_join(
        entries, ungeocoded.select("block").distinct(), ["block"], "left_semi"
    )
    match_cols = ["matched_address", "latitude", "longitude"]
    entries = entries.withColumnRenamed(ADDRESS, "matched_address")
    entries = checkpointed(first_per_key(entries, ["block", "text"], match_cols))

    pairs = levenshtein_join(ungeocoded, entries, max_distance)
    pairs = pairs.withColumnsRenamed({"entry": "text", "distance": "edit_distance"})
    best_matches = first_per_key(
        lookup_join(pairs, entries, ["block", "text"], "inner"),
        ["probe"],
        ["edit_distance", *match_cols],
    )
    return lookup_join(
        ungeocoded, best_matches.withColumnRenamed("probe", "text"), ["text"]
    ).select(ADDRESS, "matched_address", "edit_distance", "latitude", "longitude")


def cluster_offices_by_address(offices_with_id: DataFrame) -> DataFrame:
    """Cluster office IDs into connected components, linking offices that share a normalized address."""
    office_addresses = offices_with_id.select(
        OFFICE_ID, null_if_empty(normalize_address(ADDRESS)).alias("building")
    ).distinct()
    # Linking each office to the lowest office ID at its address connects them all without generating every pair.
    min_office_id = F.min(F.when(F.isnotnull("building"), F.col(OFFICE_ID))).alias(
        "first_tenant"
    )
    office_addresses = checkpointed(
        with_group_totals(office_addresses, ["building"], min_office_id)
    )
    edges = office_addresses.select(
        F.col(OFFICE_ID).alias("a"), F.col("first_tenant").alias("b")
    )

    # Count each address only for its lowest office ID, so summing over a cluster does not double count.
    address_count = F.count_if(F.col(OFFICE_ID) == F.col("first_tenant")).alias(
        "buildings"
    )
    components = connected_components(
        office_addresses.groupBy(F.col(OFFICE_ID).alias("node")).agg(address_count),
        edges,
    )
    cluster_sizes = F.count("*").alias("cluster_offices"), F.sum("buildings").alias(
        "cluster_addresses"
    )
    return with_group_totals(components, ["component"], *cluster_sizes).select(
        F.col("node").alias(OFFICE_ID),
        F.col("component").alias("cluster_id"),
        "cluster_offices",
        "cluster_addresses",
    )


def suggest_office_matches(
    stints: DataFrame,
    xwalk: DataFrame,
    offices_with_id: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """For hold rooms missing from the crosswalk, suggest offices in the same state whose city appears in the room name."""
    rooms = (
        stints.filter(policy.is_hold_room())
        .select(FACILITY_CODE, FACILITY_NAME, STATE)
        .distinct()
    )
    rooms = anti_join(
        rooms, xwalk.withColumnRenamed(ROOM_CODE, FACILITY_CODE), [FACILITY_CODE]
    )
    rooms = rooms.withColumn("words", extract_ascii_words(FACILITY_NAME))
    offices = offices_with_id.select(
        STATE, extract_ascii_words("city").alias("town"), OFFICE_ID, "office_name"
    )

    # Index cities by first word and word count to avoid generating every n-gram of each room name.
    city_index = offices.select(
        STATE, F.get("town", 0).alias("word"), F.size("town").alias("length")
    ).distinct()
    room_words = rooms.select(
        FACILITY_CODE, STATE, "words", F.posexplode("words").alias("position", "word")
    )
    ngrams = lookup_join(room_words, city_index, [STATE, "word"], "inner").select(
        FACILITY_CODE,
        STATE,
        F.slice("words", F.col("position") + 1, F.col("length")).alias("town"),
    )
    matches = lookup_join(
        ngrams.distinct(), offices.distinct(), [STATE, "town"], "inner"
    )
    suggestions = matches.groupBy(FACILITY_CODE, OFFICE_ID).agg(
        F.min("office_name").alias("office_name")
    )
    return with_group_totals(
        suggestions, [FACILITY_CODE], F.count("*").alias("candidates")
    )
