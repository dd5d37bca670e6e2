import math
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from custodymart.functions import addresses, geo, keys, measures, text, times
from custodymart.sources.cells import cast_text_columns


@pytest.fixture
def check(spark):
    """Assert that ``expression`` maps each key of ``cases`` (an argument or a tuple of them) to its value."""

    def check_cases(expression, cases: dict, input_type: str = "string"):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        inputs = spark.createDataFrame(
            rows, ", ".join(f"c{index} {input_type}" for index in range(len(rows[0])))
        )
        results = [
            value
            for (value,) in inputs.select(
                expression(*map(F.col, inputs.columns))
            ).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_uuid5_matches_standard_library(check):
    names = ["python.org", "", " padded ", "Peña", "日本", "🙂", *map(str, range(200))]
    cases = {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names}
    check(lambda name: keys.uuid5_key(uuid.NAMESPACE_DNS, name), cases | {None: None})


def test_composite_key_encodes_nulls_as_nan_and_keeps_empty_strings(check):
    hash_inputs = {
        ("A", None, "ZZ"): "A_nan_ZZ",
        ("A", "", "ZZ"): "A__ZZ",
        (None, None, None): "nan_nan_nan",
    }
    cases = {
        parts: str(uuid.uuid5(keys.OFFICE_NAMESPACE, name))
        for parts, name in hash_inputs.items()
    }
    check(lambda *parts: keys.composite_key(keys.OFFICE_NAMESPACE, *parts), cases)


def test_uppercase_key_uses_full_unicode_case_mapping(check):
    cases = {
        code: str(uuid.uuid5(keys.HOLD_ROOM_NAMESPACE, code.upper()))
        for code in ("ahold", "AHOLD", "straßehold")
    }
    check(lambda code: keys.uppercase_key(keys.HOLD_ROOM_NAMESPACE, code), cases)


def test_matches_ilike_ignores_case_but_not_trailing_whitespace(check):
    cases = {
        "AAAHOLD": True,
        "aaahold": True,
        "HOLDAAA": False,
        "AHOLD ": False,
        "AHOLD\n": False,
        None: None,
    }
    check(lambda code: text.matches_ilike(code, "%HOLD"), cases)


def test_squish_and_strip_handle_unicode_whitespace(check):
    check(text.squish, {"\xa0 a \n\u2003b\t": "a b", " ": "", None: None})
    check(text.strip, {"\xa0\n a  b\u3000": "a  b", "\u200ba": "\u200ba", None: None})


def test_replace_first_treats_search_and_replacement_as_literals(check):
    check(
        lambda name: text.replace_first(name, "St Paul", "St. Paul"),
        {"x\nSt Paul St Paul": "x\nSt. Paul St Paul"},
    )
    check(
        lambda name: text.replace_first(name, "a.(", "1$0\\"),
        {"ab( a.( a.(": "ab( 1$0\\ a.(", "b": "b"},
    )


def test_extract_labelled_section(check):
    cases = {
        "x AREA: North\n  side Email: a Area: b": "North side",
        "Email: a area:\xa0to the end\n": "to the end",
        "Area:Email:": "",
        "no label": None,
        "Area: " + "long " * 50_000: ("long " * 50_000).strip(),
        None: None,
    }
    check(lambda body: text.extract_labelled_section(body, "Area:", "Email:"), cases)


def test_agency_suffix(check):
    check(
        text.agency_suffix,
        {
            "Alpha-Beta - ERO": "ERO",
            "A -\nB-\xa0C": "C",
            "ERO": "ERO",
            "A-": "",
            None: None,
        },
    )


def test_offense_code(check):
    check(
        text.offense_code,
        {
            " 7 ": "0007",
            "0101": "0101",
            "12345": None,
            "7\n": None,
            "٧": None,
            "": None,
        },
    )


def test_page_count(check):
    check(
        text.page_count,
        {
            "1 2 10 next": 10,
            "next": 1,
            None: 1,
            "0": 1,
            "3 99999999999": 3,
            "000000000000012": 12,
        },
    )


def test_street_address(check):
    cases = {
        ("Annex 12 Elm St", "Suite 3"): "12 Elm St Suite 3",
        (None, "Room 4"): "4",
        ("Elm St", None): "",
        (None, None): None,
    }
    check(addresses.street_address, cases)


def test_zip_and_full_address(check):
    check(addresses.zip5, {"00123-4567": "00123", "1234": None, "x12345": None})
    check(
        addresses.full_address,
        {
            ("1 Elm", "Port", "QA", "001"): "1 Elm, Port, QA 001",
            ("1", None, "QA", "1"): None,
        },
    )


def test_parse_timestamp_returns_null_for_invalid_values(check):
    cases = {
        "2025-06-24 01:02:03": datetime(2025, 6, 24, 1, 2, 3),
        "2025-06-24": datetime(2025, 6, 24),
    }
    check(
        times.parse_timestamp,
        cases | dict.fromkeys(["2025-02-30", "2025", "now", "06/24/2025", None]),
    )


def test_durations_ignore_daylight_saving(strained, check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    cases = {
        (dst_gap_time, datetime(2025, 3, 10, 2, 30)): 24.0,
        (dst_gap_time, datetime(2025, 3, 9, 1)): -1.5,
    }
    check(
        lambda start, end: times.elapsed(start, end, "hour"),
        cases | {(dst_gap_time, None): None},
        "timestamp_ntz",
    )


def test_first_midnight(check):
    cases = {
        datetime(2025, 1, 1): date(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1): date(2025, 1, 2),
    }
    check(times.first_midnight, cases, "timestamp_ntz")


def test_child_and_elderly_age_thresholds_are_exclusive(check):
    cases = {17: "child", 18: "adult", 70: "adult", 71: "elderly", None: "unknown"}
    check(lambda age: times.age_band(age, 18, 70), cases, "int")


def test_array_median(check):
    cases = {
        (3, 1, 2): 2.0,
        (4, None, 1): 2.5,
        (None, None, None): None,
        (2**62, 2**62, None): 2.0**62,
    }
    check(
        lambda *values: measures.array_median(F.array_compact(F.array(*values))),
        cases,
        "bigint",
    )


def test_point_geometry_requires_both_coordinates(check):
    cases = {
        (-100.0, 40.0): (-100.0, 40.0, 4326),
        (None, 40.0): None,
        (math.nan, 40.0): None,
    }
    check(geo.point_geometry, cases, "double")


def test_great_circle_km(check):
    cases = {
        (40.0, -100.0, 40.0, -100.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): pytest.approx(6371 * math.pi / 180),
        (10.0, 0.0, -10.0, 180.0): pytest.approx(6371 * math.pi),
        (None, 0.0, 0.0, 0.0): None,
    }
    check(geo.great_circle_km, cases, "double")


@pytest.mark.parametrize(
    ("kind", "file_format", "cases"),
    [
        ("int", "csv", {"1990": 1990, "1990.0": 1990, "1.99E3": 1990}),
        ("int", "csv", dict.fromkeys(["1990.5", "9" * 12, "12d", "inf"])),
        ("bigint", "csv", {"9" * 18: int("9" * 18)}),
        (
            "double",
            "csv",
            {"1500.50": 1500.5, "-Infinity": -math.inf, "1f": None, "$5": None},
        ),
        ("double", "xlsx", {"1.5E+3": 1500.0, "Infinity": None}),
        (
            "timestamp_ntz",
            "xlsx",
            {
                "45658.5": datetime(2025, 1, 1, 12),
                "45658.99999999": datetime(2025, 1, 2),
            },
        ),
        ("timestamp_ntz", "xlsx", dict.fromkeys(["1e300", "2025-01-01"])),
        ("date", "csv", {"45658": None, "2025-01-01": date(2025, 1, 1)}),
        ("string", "csv", {"NA": None, " NA": " NA"}),
        ("string", "feather", {"NA": "NA"}),
    ],
)
def test_cast_text_columns_returns_null_for_invalid_values(
    spark, kind, file_format, cases
):
    cells = spark.createDataFrame(
        [(raw_value, raw_value) for raw_value in cases], "written string, value string"
    )
    assert (
        dict(cast_text_columns(cells, {"value": kind}, F.lit(file_format)).collect())
        == cases
    )
