"""Test the directory jobs against a pure-Python reference, using the sample pages plus synthetic edge cases."""

import math
import re
import struct
import uuid
from collections import defaultdict
from datetime import datetime

import pytest

from custodymart.functions.keys import OFFICE_NAMESPACE
from custodymart.plans.directory import jobs, listings
from custodymart.plans.directory.geocoding import make_function_resolver
from custodymart.plans.geography.jobs import office_area_check
from custodymart.sources.store import open_folder
from custodymart.streaming.jobs import stream_new_addresses
from tests.support.compare import assert_same_rows, read_source_rows
from tests.support.pages import parse_offices, parse
from tests.support.spark import write_tables

SOURCES = (
    "listing_pages",
    "offices",
    "gazetteer",
    "responsibility_areas",
    "holdroom_office_xwalk",
)


def card(title: str, short_name: str = "Town - ERO") -> str:
    return (
        f'<div class="grid__content"><p class="field-content">{short_name}</p>'
        f'<p class="views-field views-field-title">{title}</p><i class="locality"></i></div>'
    )


@pytest.fixture(scope="module")
def sources(sample_dir):
    tables = {name: read_source_rows(sample_dir, name) for name in SOURCES}
    cards = (
        card("St Paul Field Office") * 2
        + card("St. Paul Field Office")
        + card("Miramar Sub Office", "HSI")
    )
    extra_pages = [
        (
            "a?page=0",
            "field",
            cards
            + '<nav class="usa-pagination"><a title="99">1</a> 3 4000000000</nav>',
        ),
        ("a?page=0", "field", None),
        ("a?page=2", "sub", cards),
        ("b?page=0", "sub", None),
        ("c?page=0", "archive", card("Unlisted")),
    ]
    tables["listing_pages"] += [
        {
            "page_id": -i,
            "url": url,
            "listing": listing,
            "html": html,
            "fetched_at": datetime(2026, 1, 1),
        }
        for i, (url, listing, html) in enumerate(extra_pages, 1)
    ]
    null_area = dict.fromkeys(tables["responsibility_areas"][0])
    tables["responsibility_areas"] += [
        null_area | {"area_code": "no name"},
        null_area
        | {
            "area_of_responsibility_name": "Miami",
            "area_code": "again",
            "geometry": b"\x0a",
        },
    ]
    return tables


@pytest.fixture(scope="module")
def data_dir(sources, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("directory"), **sources)


@pytest.fixture(scope="module")
def listed(sources):
    return parse_offices(sources["listing_pages"])


def min_coordinates_by_address(
    rows: list[dict], latitude_col: str, longitude_col: str
) -> dict:
    coords_by_address = defaultdict(list)
    for row in rows:
        coords = row[latitude_col], row[longitude_col]
        coords_by_address[row["address_full"]] += (
            [coords] if None not in coords and not math.isnan(sum(coords)) else []
        )
    return {
        address: min(candidates, default=(None, None))
        for address, candidates in coords_by_address.items()
    }


@pytest.fixture(scope="module")
def gazetteer(sources):
    return min_coordinates_by_address(sources["gazetteer"], "latitude", "longitude") | {
        None: (None, None)
    }


@pytest.fixture(scope="module")
def places(sources, listed, gazetteer):
    cache = min_coordinates_by_address(
        sources["offices"], "office_latitude", "office_longitude"
    )
    return {
        address: (
            ("cached", *cache[address])
            if address in cache
            else ("new", *gazetteer.get(address, (None, None)))
        )
        for address in {office["address_full"] for office in listed}
    }


@pytest.fixture(scope="module")
def directory(sources, listed, places):
    rows = []
    for office in listed:
        name = office["office_name"]
        default_key = (
            name.replace(" Field Office", "", 1)
            if name and office["agency"] == "ERO"
            else None
        )
        join_key = {
            "Miramar Sub Office": "Miami",
            "St. Paul Field Office": "St Paul",
        }.get(name, default_key)
        join_key = None if office["sub_office"] else join_key
        _, latitude, longitude = places[office["address_full"]]
        geocoded = office | {"office_latitude": latitude, "office_longitude": longitude}
        geocoded["geometry_office_srid"] = None if latitude is None else 4326
        for area in [
            a
            for a in sources["responsibility_areas"]
            if a["area_of_responsibility_name"] == join_key
        ] or [{}]:
            geometry = area.get("geometry") and area["geometry"].hex().upper()
            rows.append(
                geocoded
                | {"area_code": area.get("area_code"), "geometry_aor_hex": geometry}
            )
    return rows


def assert_same_records(result, records):
    assert_same_rows(
        result, ([record[name] for name in result.columns] for record in records)
    )


def test_parses_offices_from_listing_cards(spark, data_dir, listed):
    assert_same_records(
        jobs.field_offices(spark, data_dir),
        [office for office in listed if not office["sub_office"]],
    )
    assert_same_records(
        jobs.sub_offices(spark, data_dir),
        [office for office in listed if office["sub_office"]],
    )


def test_card_audit(spark, data_dir, sources):
    expected = []
    for page in sources["listing_pages"]:
        cards = parse(page["html"]).select(".grid__content")
        selectors = (".address-line1", ".locality", ".postal-code")
        missing = [
            sum(not card.select(selector) for card in cards) for selector in selectors
        ]
        status = (
            "no_html"
            if page["html"] is None
            else "no_cards" if not cards else "incomplete" if any(missing) else "ok"
        )
        expected.append(
            (page["page_id"], page["listing"], len(cards), *missing, status)
        )
    assert_same_rows(jobs.listing_card_audit(spark, data_dir), expected)


def test_page_urls(spark, data_dir, sources):
    page_counts = defaultdict(lambda: 1)
    for page in sources["listing_pages"]:
        if page["url"].endswith("?page=0"):
            base_url = page["url"].removesuffix("?page=0")
            page_numbers = map(
                int,
                re.findall(
                    "[0-9]+", parse(page["html"]).first_text(".usa-pagination") or ""
                ),
            )
            page_counts[base_url] = max(
                [
                    page_counts[base_url],
                    *(page_no for page_no in page_numbers if page_no < 2**31),
                ]
            )
    fetched_urls = {
        page["url"] for page in sources["listing_pages"] if page["html"] is not None
    }
    urls = [
        (base_url, i, n_pages, f"{base_url}?page={i}")
        for base_url, n_pages in page_counts.items()
        for i in range(n_pages)
    ]
    assert_same_rows(
        jobs.listing_page_urls(spark, data_dir),
        [(*row, row[-1] in fetched_urls) for row in urls],
    )


def test_large_listing_generates_each_page_url_once(spark):
    urls = listings.generate_page_urls(
        spark.createDataFrame([("a", 25_001)], "base_url string, n_pages int")
    )
    assert sorted(row.page_no for row in urls.collect()) == list(range(25_001))


def test_incremental_geocode_looks_up_only_cache_misses(spark, data_dir, places):
    expected = [(address, *geocode) for address, geocode in places.items()]
    assert_same_rows(jobs.incremental_geocode(spark, data_dir), expected)


def test_streaming_new_addresses_match_batch(spark, data_dir, places):
    expected = [
        (address, *coords)
        for address, (origin, *coords) in places.items()
        if origin == "new" and address
    ]
    assert_same_rows(stream_new_addresses(spark, data_dir), expected)


def test_custom_resolver_is_called_once_per_new_address(
    spark, data_dir, places, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def fake_geocode(address):
        call_count.add(1)
        return (1.0, 2.0) if "Road" in address else None

    new_addresses = [
        address
        for address, (origin, *_) in places.items()
        if origin == "new" and address
    ]
    for _ in range(2):
        result = jobs.office_directory(
            spark, data_dir, str(tmp_path), make_function_resolver(fake_geocode)
        )
        resolved = (
            result.filter("office_latitude = 1").select("address_full").distinct()
        )
        assert_same_rows(
            resolved, [(address,) for address in new_addresses if "Road" in address]
        )
        assert call_count.value == len(new_addresses)


def test_all_addresses_are_new_without_previous_directory(
    spark, sources, places, gazetteer, tmp_path
):
    input_dir = write_tables(
        tmp_path, listing_pages=sources["listing_pages"], gazetteer=sources["gazetteer"]
    )
    expected = [
        (address, "new", *gazetteer.get(address, (None, None))) for address in places
    ]
    assert_same_rows(jobs.incremental_geocode(spark, input_dir), expected)


def test_publishes_directory_with_and_without_geometry(
    spark, data_dir, directory, tmp_path
):
    assert_same_records(
        jobs.office_directory(spark, data_dir, str(tmp_path)), directory
    )
    version = open_folder(spark, str(tmp_path), "office_directory").current()
    office = (
        version.read("office_directory")
        .filter("office_latitude != office_longitude")
        .first()
    )
    assert office.geometry_office == (
        office.office_longitude,
        office.office_latitude,
        4326,
    )
    flat_df = version.read("parquet")
    assert not [name for name in flat_df.columns if "geometry" in name]
    assert_same_records(flat_df, directory)


def test_rerun_performs_no_geocode_lookups(spark, data_dir, directory, gazetteer):
    addresses = {office["address_full"] for office in directory} - {None}
    resolved = {
        address
        for address in addresses
        if gazetteer.get(address, (None,))[0] is not None
    }
    geocoded_count = sum(office["address_full"] in resolved for office in directory)
    counts = (
        len(directory),
        geocoded_count,
        sum(office["geometry_aor_hex"] is not None for office in directory),
    )
    expected = [(1, *counts, len(addresses), len(resolved)), (2, *counts, 0, 0)]
    assert_same_rows(jobs.office_directory_rerun(spark, data_dir), expected)


def test_directory_changes(spark, data_dir, sources, listed):
    old, new = defaultdict(set), defaultdict(set)
    for snapshot, offices in ((old, sources["offices"]), (new, listed)):
        for office in offices:
            snapshot[office["office_name"], office["city"], office["state"]] |= {
                office["address_full"]
            } - {None}
    expected = []
    for key in {*old, *new}:
        change = (
            "opened"
            if key not in old
            else "closed" if key not in new else "moved" * (old[key] != new[key])
        )
        if change:
            removed = old[key] - new[key]
            added = new[key] - old[key]
            expected.append(
                (*key, change, min(removed, default=None), min(added, default=None))
            )
    assert_same_rows(jobs.office_directory_changes(spark, data_dir), expected)


def test_hold_room_location_changes(spark, data_dir, sources, listed):
    def key_by_office_id(offices):
        for office in offices:
            key_parts = (
                "nan" if office[name] is None else office[name]
                for name in ("office_name", "city", "state")
            )
            yield str(uuid.uuid5(OFFICE_NAMESPACE, "_".join(key_parts))), office[
                "address"
            ]

    def find_best_match(offices, office_ids):
        matches = (office for office in offices if office[0] in office_ids)
        return max(
            matches,
            key=lambda office: (office[0], office[1] is not None, office[1]),
            default=(None, None),
        )

    office_ids_by_room = defaultdict(set)
    for entry in sources["holdroom_office_xwalk"]:
        office_ids_by_room[entry["holdroom_detention_facility_code"]].add(
            entry["office_id"]
        )
    office_ids_by_room.pop(None, None)
    snapshots = [
        list(key_by_office_id(sources["offices"])),
        list(key_by_office_id(listed)),
    ]
    expected = []
    for room, office_ids in office_ids_by_room.items():
        old, new = (find_best_match(snapshot, office_ids) for snapshot in snapshots)
        change_by_match_status = {
            (False, False): "unlocated",
            (False, True): "found",
            (True, False): "lost",
        }
        change = change_by_match_status.get(
            (bool(old[0]), bool(new[0])), "same" if old[1] == new[1] else "moved"
        )
        expected.append((room, *old, *new, change))
    assert_same_rows(jobs.hold_room_locations_refresh(spark, data_dir), expected)


def parse_wkb_rings(geometry: bytes) -> list[list[complex]]:
    """Return all rings of a little-endian WKB polygon or multipolygon."""
    rings, offset = [], 9 if geometry[1] == 6 else 0
    while offset < len(geometry):
        (ring_count,), offset = (
            struct.unpack_from("<I", geometry, offset + 5),
            offset + 9,
        )
        for _ in range(ring_count):
            end = offset + 4 + 16 * struct.unpack_from("<I", geometry, offset)[0]
            rings.append(
                [
                    complex(*vertex)
                    for vertex in struct.iter_unpack("<dd", geometry[offset + 4 : end])
                ]
            )
            offset = end
    return rings


def contains_point(rings: list[list[complex]], point: complex) -> bool:
    """Run a winding-number point-in-polygon test, as an independent check on the job's ray casting."""
    rotations = [
        [(b - point) * (a - point).conjugate() for a, b in zip(ring, ring[1:])]
        for ring in rings
    ]
    on_boundary = any(z.imag == 0 and z.real <= 0 for ring in rotations for z in ring)
    return (
        on_boundary
        or sum(
            abs(sum(math.atan2(z.imag, z.real) for z in ring)) > 3 for ring in rotations
        )
        % 2
        == 1
    )


def test_area_check(spark, data_dir, sources):
    areas = [
        area
        for area in sources["responsibility_areas"]
        if len(area["geometry"] or b"") > 1
    ]
    polygons = [
        (area["area_of_responsibility_name"], parse_wkb_rings(area["geometry"]))
        for area in areas
    ]
    expected = []
    for office in sources["offices"]:
        coords, parent = (
            office["office_longitude"],
            office["office_latitude"],
        ), office["field_office_name"]
        if office["sub_office"] and None not in coords and math.isfinite(sum(coords)):
            area = min(
                (
                    name
                    for name, rings in polygons
                    if contains_point(rings, complex(*coords))
                ),
                default=None,
            )
            is_match = f"{area} Field Office".replace(".", "") == (
                parent or ""
            ).replace(".", "")
            status = (
                "outside"
                if area is None
                else (
                    "no_parent"
                    if parent is None
                    else "agrees" if is_match else "differs"
                )
            )
            expected.append(
                (office["office_name"], office["address_full"], parent, area, status)
            )
    assert_same_rows(office_area_check(spark, data_dir), expected)
