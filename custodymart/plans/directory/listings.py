"""Parse offices and pagination from the stored pages of the field office and sub-office listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ADDRESS
from custodymart.functions.addresses import full_address, street_address, zip5
from custodymart.functions.text import (
    agency_suffix,
    extract_labelled_section,
    page_count,
    replace_first,
)
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import union_by_name
from custodymart.sources.pages import (
    WHOLE_CARD_SELECTOR,
    extract_records,
    extract_records_per_page,
)

# Listing page layout: CSS class selectors and the labels that delimit an office's area text.
CARD_SELECTOR = ".grid__content"
PAGINATION_SELECTOR = ".usa-pagination"
PAGE_PARAMETER = "?page="
ADDRESS_SELECTORS = {
    "line1": ".address-line1",
    "line2": ".address-line2",
    "city": ".locality",
    "state": ".administrative-area",
    "zip_4": ".postal-code",
}
OFFICE_SELECTORS = {
    "title": ".views-field.views-field-title",
    "first_field": ".field-content",
    "location": ".views-field.views-field-field-field-office-location",
    "parent": ".views-field.views-field-field-field-office-name",
    "body": ".views-field.views-field-body .field-content",
}
FIELD_OFFICE_AREA_LABELS = ("Area of Responsibility:", "Email:")
SUB_OFFICE_AREA_LABELS = ("Area Coverage:", "Appointment Times:")

# The agency that runs every sub-office, and whose field offices have an area of responsibility.
ENFORCEMENT_AGENCY = "ERO"
# A field office name variant found in the listing, and its canonical spelling in the directory.
NAME_REPLACEMENT = ("St Paul", "St. Paul")

ADDRESS_COLUMNS = ("address", "city", "state", "zip_4", "zip")
PAGES_PER_TASK = 10_000


def extract_office_cards(pages: DataFrame) -> DataFrame:
    """Return one cleaned row per card from both listings in a single pass, keeping duplicates."""
    is_sub_office = F.col("listing") == "sub"

    def choose_by_listing(field: Column | None, sub: Column | str | None) -> Column:
        return F.when(is_sub_office, sub).otherwise(field)

    area_exprs = (
        extract_labelled_section("body", *labels)
        for labels in (FIELD_OFFICE_AREA_LABELS, SUB_OFFICE_AREA_LABELS)
    )
    return _extract_cards_with_address(pages, OFFICE_SELECTORS).select(
        choose_by_listing(field=F.col("title"), sub=F.col("location")).alias(
            "office_name"
        ),
        choose_by_listing(field=F.col("first_field"), sub=None).alias(
            "office_name_short"
        ),
        choose_by_listing(
            field=agency_suffix("first_field"), sub=ENFORCEMENT_AGENCY
        ).alias("agency"),
        choose_by_listing(field=None, sub=F.col("parent")).alias("field_office_name"),
        is_sub_office.alias("sub_office"),
        "address",
        "city",
        "state",
        "zip",
        "zip_4",
        ADDRESS,
        choose_by_listing(*area_exprs).alias("area"),
    )


def normalize_office_names(cards: DataFrame) -> DataFrame:
    """Normalize field office names to the directory's canonical spelling."""
    name = F.when(F.col("sub_office"), F.col("office_name")).otherwise(
        replace_first("office_name", *NAME_REPLACEMENT)
    )
    return cards.withColumn("office_name", name)


def build_office_list(cards: DataFrame) -> DataFrame:
    """Return all sub-office cards and the distinct field offices. Deduplication runs before name normalization."""
    return normalize_office_names(
        union_by_name(
            [cards.filter(~F.col("sub_office")).distinct(), cards.filter("sub_office")]
        )
    )


def extract_field_offices(pages: DataFrame) -> DataFrame:
    """Return the distinct field offices, with only the columns that their cards populate."""
    offices = normalize_office_names(
        extract_office_cards(pages.filter(F.col("listing") == "field")).distinct()
    )
    return offices.select(
        "area", "office_name", "office_name_short", "agency", *ADDRESS_COLUMNS
    )


def extract_sub_offices(pages: DataFrame) -> DataFrame:
    """Return all sub-office cards, including duplicates, with only the columns that those cards populate."""
    offices = extract_office_cards(pages.filter(F.col("listing") == "sub"))
    return offices.select(
        "area", "office_name", "agency", "field_office_name", *ADDRESS_COLUMNS
    )


def extract_addresses(pages: DataFrame) -> DataFrame:
    """Return the full address of every card. ``pages`` may be a streaming DataFrame."""
    return _extract_cards_with_address(pages, {}).select(ADDRESS)


def audit_cards(pages: DataFrame) -> DataFrame:
    """Count each stored page's cards and those missing a street, city or ZIP, which can indicate a layout change."""
    required_selectors = {
        "street": ADDRESS_SELECTORS["line1"],
        "city": ADDRESS_SELECTORS["city"],
        "zip": ADDRESS_SELECTORS["zip_4"],
    }
    pages = pages.withColumn("no_html", F.isnull("html"))
    null_counts = {
        f"without_{name}": F.size(F.filter(F.col("records")[name], F.isnull)).cast(
            "long"
        )
        for name in required_selectors
    }
    status = (
        F.when(F.col("no_html"), "no_html")
        .when(F.col("cards") == 0, "no_cards")
        .when(F.greatest(*null_counts) > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        extract_records_per_page(
            pages,
            CARD_SELECTOR,
            required_selectors,
            keep=["page_id", "listing", "no_html"],
        )
        .withColumns({"cards": F.size("records").cast("long"), **null_counts})
        .select("page_id", "listing", "cards", *null_counts, status.alias("status"))
    )


def extract_page_counts(pages: DataFrame) -> DataFrame:
    """Return each listing's ``base_url`` and ``n_pages``, the highest page count on any stored copy of its first page."""
    first_page_suffix = f"{PAGE_PARAMETER}0"
    first_pages = pages.filter(F.col("url").endswith(first_page_suffix))
    first_pages = first_pages.withColumn(
        "base_url", F.left("url", F.length("url") - len(first_page_suffix))
    )
    pagination = extract_records_per_page(
        first_pages,
        PAGINATION_SELECTOR,
        {"text": WHOLE_CARD_SELECTOR},
        keep=["base_url"],
    )
    return pagination.groupBy("base_url").agg(
        F.max(page_count(F.get("records", 0)["text"])).alias("n_pages")
    )


def generate_page_urls(page_counts: DataFrame) -> DataFrame:
    """Explode ``base_url`` and ``n_pages`` into one row per page, splitting very long listings across tasks."""
    last_page = F.col("n_pages") - 1
    chunks = page_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_page, F.lit(PAGES_PER_TASK)))
    )
    chunk_end = F.col("start") + F.least(
        last_page - F.col("start"), F.lit(PAGES_PER_TASK - 1)
    )
    return (
        chunks.repartition(
            page_counts.sparkSession.sparkContext.defaultParallelism,
            "base_url",
            "start",
        )
        .select(
            "base_url",
            F.explode(F.sequence("start", chunk_end)).alias("page_no"),
            "n_pages",
        )
        .withColumn("page_url", F.concat("base_url", F.lit(PAGE_PARAMETER), "page_no"))
    )


def build_fetch_plan(pages: DataFrame) -> DataFrame:
    """Return every page URL implied by the pagination, flagged as ``fetched`` if a stored copy has non-null HTML."""
    fetched_urls = pages.filter(F.isnotnull("html")).select(
        F.col("url").alias("page_url"), F.lit(True).alias("fetched")
    )
    return lookup_join(
        generate_page_urls(extract_page_counts(pages)),
        fetched_urls.distinct(),
        ["page_url"],
    ).fillna({"fetched": False})


def _extract_cards_with_address(
    pages: DataFrame, extra_selectors: dict[str, str]
) -> DataFrame:
    pages = pages.filter(F.col("listing").isin("field", "sub"))
    return (
        extract_records(
            pages, CARD_SELECTOR, ADDRESS_SELECTORS | extra_selectors, keep=["listing"]
        )
        .withColumns(
            {"address": street_address("line1", "line2"), "zip": zip5("zip_4")}
        )
        .withColumn(ADDRESS, full_address("address", "city", "state", "zip_4"))
    )
