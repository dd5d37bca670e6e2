"""Entry points for the office directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.operators.relational import drop_columns, tagged_union
from custodymart.plans.directory import changes, listings
from custodymart.plans.directory.geocoding import (
    Resolver,
    make_gazetteer_resolver,
    geocode_incrementally,
)
from custodymart.plans.directory.publishing import SNAPSHOT_TABLE, publish_directory
from custodymart.session import resolve_output_dir
from custodymart.sources.export import replace_export
from custodymart.sources.store import open_folder
from custodymart.sources.tables import read_table, read_tables


def listing_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page URL implied by the listings' pagination, and whether it has been fetched."""
    return listings.build_fetch_plan(read_table(spark, data_dir, "listing_pages"))


def listing_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and missing fields on each stored page to detect failed fetches and layout changes."""
    return listings.audit_cards(read_table(spark, data_dir, "listing_pages"))


def field_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct field offices from the stored listing pages."""
    return listings.extract_field_offices(read_table(spark, data_dir, "listing_pages"))


def sub_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every sub-office card from the stored listing pages."""
    return listings.extract_sub_offices(read_table(spark, data_dir, "listing_pages"))


def incremental_geocode(
    spark: SparkSession, data_dir: str, resolver: Resolver | None = None
) -> DataFrame:
    """Geocode the listed addresses, looking up only those missing from the last published directory."""
    addresses = listings.extract_addresses(read_table(spark, data_dir, "listing_pages"))
    return geocode_incrementally(
        addresses,
        _read_published_offices(spark, data_dir),
        resolver or _load_gazetteer_resolver(spark, data_dir),
    )


def office_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resolver: Resolver | None = None,
) -> DataFrame:
    """Build and publish the directory as a snapshot with geometry, plus flat Parquet, CSV and JSON exports.

    In the returned rows, the area geometry is hex-encoded and the office point is replaced by its SRID (EPSG code).
    """
    pages, areas = read_tables(spark, data_dir, "listing_pages", "responsibility_areas")
    resolver = resolver or _load_gazetteer_resolver(spark, data_dir)
    folder = open_folder(spark, out_dir, SNAPSHOT_TABLE)
    result = publish_directory(
        folder,
        pages,
        areas,
        resolver,
        first_cache=_read_published_offices(spark, data_dir),
    )
    return result.snapshot.select(
        *drop_columns(result.snapshot, containing="geometry_").columns,
        F.hex("geometry_aor").alias("geometry_aor_hex"),
        F.col("geometry_office.srid").alias("geometry_office_srid"),
    )


def office_directory_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the directory twice from an empty cache to show that the second run makes no geocoding lookups."""
    pages, areas = read_tables(spark, data_dir, "listing_pages", "responsibility_areas")
    folder = open_folder(spark, out_dir, SNAPSHOT_TABLE)
    resolver = _load_gazetteer_resolver(spark, data_dir)
    summaries = {
        run_no: publish_directory(folder, pages, areas, resolver).summary()
        for run_no in (1, 2)
    }
    return tagged_union(summaries, "run_no")


def office_flat_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the published offices as Parquet, CSV and JSON Lines, and return the rows read back from each format."""
    exports = replace_export(
        read_table(spark, data_dir, "offices"),
        f"{resolve_output_dir(spark, out_dir)}/office_export",
    )
    return tagged_union(exports, "export_format")


def office_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offices that opened, closed or moved since the directory was last published."""
    pages, offices = read_tables(spark, data_dir, "listing_pages", "offices")
    return changes.detect_office_changes(
        listings.normalize_office_names(listings.extract_office_cards(pages)), offices
    )


def hold_room_locations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which hold-room addresses would change if the mart were refreshed from the current listings."""
    pages, offices, xwalk = read_tables(
        spark, data_dir, "listing_pages", "offices", "holdroom_office_xwalk"
    )
    return changes.detect_room_location_changes(
        listings.normalize_office_names(listings.extract_office_cards(pages)),
        offices,
        xwalk,
    )


def _load_gazetteer_resolver(spark: SparkSession, data_dir: str) -> Resolver:
    return make_gazetteer_resolver(read_table(spark, data_dir, "gazetteer"))


def _read_published_offices(spark: SparkSession, data_dir: str) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, "offices")
    except FileNotFoundError:
        return None
