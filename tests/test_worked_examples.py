"""Test each report against hand-computed results on small inputs, including boundary values and nulls."""

import uuid
from datetime import date, datetime
from math import nan, pi

import pytest

from custodymart.catalog import discover_jobs
from custodymart.functions.keys import OFFICE_NAMESPACE
from tests.support.compare import assert_same_rows
from tests.support.spark import stint, write_tables

at = datetime.fromisoformat
SECOND_IN_HOURS = 1 / 3600
JOBS = discover_jobs()


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job_name: str, *stints: dict, **tables: list[dict]):
        return JOBS[job_name](
            spark,
            write_tables(tmp_path / job_name, detention_stints=list(stints), **tables),
        )

    return run_job


def of(*stints: dict, **overrides) -> list[dict]:
    return [row | overrides for row in stints]


def counts(
    facility_code: str | None, first_day: int, *headcounts: int | None
) -> list[dict]:
    """Build facility population rows for consecutive days of January 2025."""
    return [
        {
            "detention_facility_code": facility_code,
            "population_date": date(2025, 1, day),
            "n_detained": headcount,
        }
        for day, headcount in enumerate(headcounts, first_day)
    ]


def arrest(
    arrest_id: int, person_id: str | None, timestamp: str | None, **extra_fields
) -> dict:
    return {
        "arrest_id": arrest_id,
        "unique_identifier": person_id,
        "apprehension_date_time": timestamp and at(timestamp),
        **extra_fields,
    }


def crosswalk_row(facility_code: str, office_name: str) -> dict:
    office_id = uuid.uuid5(OFFICE_NAMESPACE, f"{office_name}_Port_QA")
    return {
        "holdroom_detention_facility_code": facility_code,
        "office_id": str(office_id),
    }


def build_stay_stints(stay_id: str | None, *facility_codes: str | None) -> list[dict]:
    return [
        stint(f"{stay_id} {day}", f"2025-01-0{day}", 1, code, stay_id=stay_id)
        for day, code in enumerate(facility_codes, 1)
    ]


def test_breaches_keep_longest_row_per_stint_at_or_above_limit(report):
    breaches_df = report(
        "hold_room_breaches",
        stint("on the limit", "2025-01-01", 12, "ahold", likely_duplicate=True),
        stint("just short", "2025-01-01", 12 - SECOND_IN_HOURS),
        stint("ends as the waiver begins", "2025-06-23", 24),
        stint("revised", "2025-07-02", 80),
        stint("revised", "2025-07-01", 80),
        stint("revised", "2025-06-30", 72),
        stint("open", "2025-01-01", None),
        stint(None, "2025-01-01", 99),
        stint("elsewhere", "2025-01-01", 99, "HOLDJAIL"),
    )
    assert_same_rows(
        breaches_df,
        [
            (
                "ahold",
                "on the limit",
                at("2025-01-01"),
                at("2025-01-01 12:00"),
                12,
                12.0,
                0.0,
            ),
            (
                "AHOLD",
                "revised",
                at("2025-07-01"),
                at("2025-07-04 08:00"),
                72,
                80.0,
                8.0,
            ),
        ],
    )


def test_holds_chain_across_gaps_of_up_to_two_hours(report):
    chained_stints = (
        stint("a", "2025-01-01", 6),
        stint(None, "2025-01-01 01:00", 1),
        stint("b", "2025-01-01 08:00", 4, "BHOLD"),
    )
    unchained_stints = stint("c", "2025-01-01 14:00:01", 1), stint(
        "open", "2025-01-01 15:00", None
    )
    chains_df = report(
        "hold_room_chained_holds",
        *of(*chained_stints, *unchained_stints, unique_identifier="p"),
        *of(*chained_stints, unique_identifier=None),
    )
    assert_same_rows(
        chains_df,
        [("p", at("2025-01-01"), at("2025-01-01 12:00"), 2, 2, 12.0, 6.0, True)],
    )


def test_peak_occupancy_treats_adjacent_stints_as_non_overlapping(report):
    peaks_df = report(
        "hold_room_peak_occupancy",
        stint("a", "2025-01-01 00:00", 2),
        stint("b", "2025-01-01 02:00", None),
        stint("b", "2025-01-01 02:30", 1.5),
        stint("c", "2025-01-01 03:00", 2),
        *(stint(stint_id, "2025-01-02", 1) for stint_id in ("d", "e", None)),
        stint("open", "2025-01-01", None),
        stint("no time at all", "2025-01-01", 0, "BHOLD"),
    )
    assert_same_rows(peaks_df, [("AHOLD", 2, at("2025-01-01 03:00"), 6.0)])


def test_open_stint_is_overdue_at_72_hours(report):
    later_stints = (
        stint("tied", "2025-12-29", 1, "JAIL"),
        stint(None, "2025-12-30", 1),
        stint("next", "2025-12-31", 1, None),
    )
    overdue_df = report(
        "hold_room_open_overdue",
        *of(
            stint("a", "2025-12-29", None),
            stint("a", "2025-12-30", None),
            *later_stints,
            unique_identifier="p",
        ),
        stint("not yet", "2025-12-29 00:00:01", None),
        stint("closed since", "2025-01-01", None),
        stint("closed since", "2025-01-01", 1),
        stint("b", "2025-12-28", None, unique_identifier=None),
    )
    assert_same_rows(
        overdue_df,
        [
            ("AHOLD", "a", "p", at("2025-12-29"), 72.0, at("2025-12-31")),
            ("AHOLD", "b", None, at("2025-12-28"), 96.0, None),
        ],
    )


def test_protected_ages_are_below_18_and_above_70(report):
    stints = [
        stint(str(year), "2025-01-01", 12, birth_year=year)
        for year in (2008, 2007, 1955, None)
    ]
    assert_same_rows(
        report(
            "hold_room_protected_ages",
            *stints,
            stint(None, "2025-01-01", None, birth_year=1954),
        ),
        [
            ("AHOLD", 2025, "child", 1, 1, 1, 12.0),
            ("AHOLD", 2025, "elderly", 1, 0, 0, None),
        ],
    )


def test_rollup_counts_distinct_people_at_each_level(report):
    rows = of(
        stint("a", "2025-01-01", 12, birth_year=2008),
        stint("b", "2025-01-02", None, "BHOLD"),
        state="QA",
    )
    assert_same_rows(
        report(
            "hold_room_rollup",
            *of(*rows, stint("c", "2025-01-03", 1), unique_identifier="p"),
        ),
        [
            ("room", "QA", "AHOLD", 1, 1, 1, 1),
            ("room", "QA", "BHOLD", 1, 1, 0, 0),
            ("room", None, "AHOLD", 1, 1, 0, 0),
            ("state", "QA", None, 2, 1, 1, 1),
            ("state", None, None, 1, 1, 0, 0),
            ("national", None, None, 3, 1, 1, 1),
        ],
    )


def test_waiver_effect_splits_stints_by_book_out_time(report):
    pre_waiver_stints = [
        stint(str(hours), "2025-01-01", hours) for hours in (0, 12, -1, None)
    ]
    assert_same_rows(
        report(
            "hold_room_waiver_effect",
            *pre_waiver_stints,
            stint("b", "2025-06-23 20:00", 4, "BHOLD"),
        ),
        [("AHOLD", 2, 0, 6.0, None, 0.5, None), ("BHOLD", 0, 1, None, 4.0, None, 0.0)],
    )


def test_limit_sweep_includes_negative_durations_in_total(report):
    sweep_df = report(
        "hold_room_limit_sweep",
        *(stint(str(hours), "2025-02-01", hours) for hours in (-1, 12, 48, None)),
    )
    expected_by_limit = {
        12: (2, 36.0),
        24: (1, 24.0),
        48: (1, 0.0),
        72: (0, 0.0),
        168: (0, 0.0),
        720: (0, 0.0),
    }
    assert_same_rows(
        sweep_df,
        [
            (date(2025, 1, 1), limit, 3, n, n / 3, excess)
            for limit, (n, excess) in expected_by_limit.items()
        ],
    )


def test_ten_longest_stints_break_ties_by_book_in_then_id(report):
    tied_stints = [stint(stint_id, "2025-01-02", 5) for stint_id in "abcdefghij"]
    other_stints = (
        stint("early", "2025-01-01", 5),
        stint("long", "2025-01-03", 6),
        stint("open", "2024-01-01", None),
    )
    longest_df = report("hold_room_longest_stints", *tied_stints, *other_stints).select(
        "rank_no", "stint_id"
    )
    assert_same_rows(longest_df, enumerate(["long", "early", *"abcdefgh"], 1))


def test_sub_office_rooms_roll_up_to_field_office(report):
    offices = [
        {"office_name": name, "sub_office": False} for name in ("North", "South")
    ]
    offices.append(
        {"office_name": "Annex", "sub_office": True, "field_office_name": "North"}
    )
    scorecard_df = report(
        "field_office_scorecard",
        *(stint(code, "2025-01-01", 12, code) for code in ("AHOLD", "CHOLD", "DHOLD")),
        stint("open", "2025-01-01", None, "BHOLD"),
        offices=of(*offices, city="Port", state="QA"),
        holdroom_office_xwalk=[
            crosswalk_row("AHOLD", "North"),
            crosswalk_row("BHOLD", "Annex"),
            crosswalk_row("CHOLD", "South"),
        ],
    )
    expected = [
        ("North", 2, 2, 2, 1, 0.5, 1),
        ("South", 1, 1, 1, 1, 1.0, 1),
        (None, 1, 1, 1, 1, 1.0, None),
    ]
    assert_same_rows(scorecard_df, expected)


def test_children_with_adults_counts_only_overlapping_time(report):
    overlap_df = report(
        "hold_room_children_with_adults",
        stint("aged 17", "2025-01-01 00:00", 10, birth_year=2008),
        stint("aged 18", "2025-01-01 02:00", 2, birth_year=2007),
        stint("elderly", "2025-01-01 03:00", 2, birth_year=1940),
        stint("just after", "2025-01-01 10:00", 2, birth_year=1990),
        stint("age unknown", "2025-01-01 00:00", 10),
        stint("alone", "2025-01-01", 1, "BHOLD", birth_year=2020),
    )
    assert_same_rows(
        overlap_df,
        [("AHOLD", 10.0, 3.0, 2, at("2025-01-01 05:00")), ("BHOLD", 1.0, 0.0, 0, None)],
    )


def test_research_backlog_lists_rooms_with_missing_address_fields(report):
    address_fields = {
        "address": "1 Elm St",
        "address_city": "Port",
        "address_state": "QA",
    }
    zip_by_room = {"AHOLD": "00979", "BHOLD": " "}
    research_rows = [
        {"holdroom_detention_facility_code": code, "address_zip": zip_by_room[code]}
        for code in zip_by_room
    ]
    backlog_df = report(
        "hold_room_research_backlog",
        *(stint(code, "2025-01-01", 12, code) for code in zip_by_room),
        stint(None, None, None, "CHOLD"),
        holdroom_research=of(*research_rows, **address_fields),
        holdroom_office_xwalk=[],
        offices=[],
    )
    assert_same_rows(
        backlog_df,
        [
            ("BHOLD", 1, 1, at("2025-01-01"), "Research", "zip"),
            ("CHOLD", 0, 0, None, "Research Incomplete", "address, city, state, zip"),
        ],
    )


def test_recent_month_is_not_reported_as_complete(report):
    mature_publications = [
        ("2024-02-01", "a"),
        ("2024-02-01", "b"),
        ("2024-02-01", "c"),
        ("2024-04-01", "d"),
        ("2024-09-01", "a"),
    ]
    lag_df = report(
        "publication_lag",
        *(
            stint(stint_id, "2024-01-31", 1, published_at=at(published_at))
            for published_at, stint_id in mature_publications
        ),
        *of(
            stint("fresh", "2024-12-01", None),
            stint("undated", None, None),
            published_at=at("2025-01-01"),
        ),
    )
    assert_same_rows(
        lag_df,
        [
            (date(2024, 1, 1), 1, 3, 12, True, 1.0, 0.75),
            (date(2024, 1, 1), 3, 1, 12, True, 1.0, 1.0),
            (date(2024, 12, 1), 1, 1, 1, False, 0.75, 0.75),
        ],
    )


def test_completeness_is_null_without_mature_month(report):
    lag_df = report("publication_lag", stint("a", "2025-07-01", 1))
    assert_same_rows(lag_df, [(date(2025, 7, 1), 1, 1, 1, False, None, None)])


def test_restatements_track_added_revised_and_withdrawn_breaches(report):
    hours_by_publication_month = {2: None, 3: 13, 4: 13, 5: 12, 6: 12 - SECOND_IN_HOURS}
    rows = [
        stint("a", "2025-01-01", hours, published_at=datetime(2025, month, 1))
        for month, hours in hours_by_publication_month.items()
    ]
    assert_same_rows(
        report("hold_room_restatements", *rows, stint(None, "2025-01-01", 99)),
        [
            (at("2025-03-01"), 1, 0, 0),
            (at("2025-05-01"), 0, 1, 0),
            (at("2025-06-01"), 0, 0, 1),
        ],
    )
    history_df = report("stint_version_history", *rows).selectExpr(
        "version_no", "month(valid_from)", "month(valid_to)"
    )
    assert_same_rows(history_df, [(1, 2, 3), (2, 3, 5), (3, 5, 6), (4, 6, None)])


def test_census_counts_stints_active_at_midnight(report):
    census_df = report(
        "daily_census",
        stint("midnight to midnight", "2025-12-30", 24),
        stint("open", "2025-12-29 00:00:01", None),
        stint("within a day", "2025-12-20 01:00", 23),
        stint("negative", "2025-12-20", -48),
        stint("undated", None, None),
    )
    assert_same_rows(
        census_df, [("AHOLD", date(2025, 12, 30), 2), ("AHOLD", date(2025, 12, 31), 1)]
    )


def test_bed_days_are_split_at_month_boundaries(report):
    rows = stint("ends with November", "2025-11-30", 24), stint(
        "open", "2025-11-30 12:00", None
    )
    assert_same_rows(
        report("facility_bed_days", *rows, stint("undated", None, None)),
        [
            ("AHOLD", date(2025, 11, 1), 2, 1.5, 0.05),
            ("AHOLD", date(2025, 12, 1), 1, 31.0, 1.0),
        ],
    )


def test_census_is_reconciled_on_reported_days_only(report):
    population = counts("AHOLD", 1, 1, 3, None, 2, -1) + counts("AHOLD", 1, 0)
    assert_same_rows(
        report(
            "census_vs_reported",
            stint("a", "2025-01-01", 72),
            facility_population=population,
        ),
        [("AHOLD", 3, 1, 2.0, 2 / 3, 4 / 3, date(2025, 1, 2), 2)],
    )


def test_gaps_are_detected_from_first_facility_report_to_latest_overall_report(report):
    population = (
        counts("A", 1, 0, None, -1, 5)
        + counts("B", 5, 1, 1)
        + counts(None, 9, 1)
        + counts("C", 1, None)
    )
    assert_same_rows(
        report("population_reporting_gaps", facility_population=population),
        [
            ("A", date(2025, 1, 2), date(2025, 1, 3), 2, False),
            ("A", date(2025, 1, 5), date(2025, 1, 6), 2, True),
        ],
    )


def test_surge_requires_baseline_of_14_reports(report):
    trend_df = report(
        "population_rolling_trend",
        facility_population=counts("A", 1, *[10] * 13, 20, None, 20, 19),
    )
    assert_same_rows(
        trend_df.filter("population_date >= '2025-01-14'").drop(
            "detention_facility_code", "population_date"
        ),
        [
            (20, 80 / 7, None, False, True),
            (20, 80 / 6, 10.0, True, False),
            (19, 89 / 6, 10.0, False, False),
        ],
    )


def test_custody_hours_merge_overlaps_and_exclude_gaps(report):
    rows = (
        stint("a", "2025-01-01", 4, "B"),
        stint("a", "2025-01-01", None, "B"),
        stint("b", "2025-01-01", 6, "A"),
    )
    stays_df = report(
        "stay_summary",
        *of(
            *rows,
            stint("c", "2025-01-02", 1, "C"),
            stint("d", "2025-01-03", 1, None),
            stay_id="x",
        ),
        stint("e", "2025-01-01", None, stay_id="y"),
        stint("no stay", "2025-01-01", 1),
    )
    assert_same_rows(
        stays_df,
        [
            ("x", 3, 3, at("2025-01-01"), at("2025-01-02 01:00"), "A", "C", False, 7.0),
            ("y", 1, 1, at("2025-01-01"), None, "AHOLD", "AHOLD", True, 0.0),
        ],
    )


def test_open_stints_are_censored_in_survival_curve(report):
    closed_stints = [
        stint(str(hours), "2025-01-01", hours)
        for hours in (24 - SECOND_IN_HOURS, 24, 48, -SECOND_IN_HOURS)
    ]
    assert_same_rows(
        report(
            "stint_survival",
            *closed_stints,
            stint("open", "2025-12-31", None),
            stint("undated", None, None),
        ),
        [
            ("hold_room", 2025, *row)
            for row in ((0, 4, 1, 0, 0.75), (1, 3, 1, 1, 0.5), (2, 1, 1, 0, 0.0))
        ],
    )


def test_percentiles_interpolate_between_lengths(report):
    rows = [stint(str(hours), "2025-01-01", hours) for hours in (0, 24, 264, -1, None)]
    assert_same_rows(
        report("stint_length_percentiles", *rows),
        [("AHOLD", 2025, 3, 1.0, 9.0, 10.8, 11.0)],
    )


def test_30_day_redetention_window_is_inclusive(report):
    def build_two_stays(
        person_id: str, first_stay_hours: int | None, second_book_in: str
    ) -> list[dict]:
        rows = stint("a", "2025-01-01", first_stay_hours, stay_id="first"), stint(
            "b", second_book_in, 1, stay_id="second"
        )
        return of(*rows, unique_identifier=person_id)

    stints = build_two_stays("on time", 24, "2025-02-01") + build_two_stays(
        "late", 24, "2025-02-01 00:00:01"
    )
    stints += build_two_stays("never left", 24, "2025-01-02") + build_two_stays(
        "still held", None, "2025-01-05"
    )
    assert_same_rows(
        report("redetention_cohorts", *stints), [(date(2025, 1, 1), 3, 1, 2, 2)]
    )


def test_only_positive_finite_amounts_count_as_bonds(report):
    releases = [
        (" Bonded ", 1000.0),
        ("BONDED", 2000.0),
        ("bonded", 0.0),
        (None, nan),
        ("", None),
    ]
    rows = [
        stint(
            str(i),
            "2025-01-01",
            1,
            detention_release_reason=reason,
            bond_posted_amount=amount,
        )
        for i, (reason, amount) in enumerate(releases)
    ]
    assert_same_rows(
        report(
            "release_and_bond_summary",
            *rows,
            rows[0],
            stint("open", "2025-01-01", None),
        ),
        [
            (None, 2025, "bonded", 3, 0.6, 2, 3000.0, 1500.0),
            (None, 2025, "unknown", 2, 0.4, 0, 0.0, None),
        ],
    )


def test_offense_codes_match_without_leading_zeros(report):
    convictions = [("p", " 101"), ("p", "10101"), ("q", None), ("q", " ")]
    rows = [
        stint(
            str(code),
            "2025-01-01",
            1,
            unique_identifier=person_id,
            most_serious_conviction_code=code,
        )
        for person_id, code in convictions
    ]
    offense_codes = [
        {"code": "0101", "category": category} for category in (None, "Theft", "Fraud")
    ]
    assert_same_rows(
        report("offense_category_profile", *rows, offense_codes=offense_codes),
        [
            (2025, "Fraud", 1, 1, 0.5),
            (2025, "Unmapped", 1, 1, 0.5),
            (2025, "No conviction recorded", 1, 2, 0.5),
        ],
    )


def test_cube_distinguishes_null_values_from_totals(report):
    rows = stint("at 17", "2024-12-31", 1), stint(
        "at 18", "2025-01-01", 1, "JAIL", gender="Male"
    )
    cube_df = report(
        "demographic_cube", *of(*rows, unique_identifier="p", birth_year=2007)
    )
    assert_same_rows(
        cube_df.filter("grouping_level >= 5").drop("citizenship_country"),
        [
            (5, None, None, 1, 1, 1),
            (5, "Male", None, 1, 1, 0),
            (6, None, "child", 1, 1, 1),
            (6, None, "adult", 1, 1, 0),
            (7, None, None, 1, 2, 1),
        ],
    )


def test_transfers_are_facility_changes_within_stay(report):
    rows = build_stay_stints("x", "A", "A", "B", None, "A", "B") + build_stay_stints(
        "y", "A", "C"
    )
    rows += build_stay_stints(None, "A", "D") + build_stay_stints("z", "E")
    assert_same_rows(
        report("transfer_flows", *rows),
        [
            ("A", "B", 2, 1, 2 / 3, at("2025-01-03"), at("2025-01-06")),
            ("A", "C", 1, 1, 1 / 3, at("2025-01-02"), at("2025-01-02")),
            ("B", "A", 1, 1, 1.0, at("2025-01-05"), at("2025-01-05")),
        ],
    )
    expected_networks = [
        ("A", "B", "A", 2),
        ("B", "A", "A", 2),
        ("C", None, "C", 1),
        ("E", None, "E", 1),
    ]
    assert_same_rows(report("transfer_networks", *rows), expected_networks)
    # Expected onward transfers satisfy A = (2 * (1 + B) + 1) / 3 and B = (1 + A) / 2.
    expected_onward = [
        ("A", 3, 0, 2.0),
        ("B", 2, 1, 1.5),
        ("C", 1, 1, 0.0),
        ("E", 1, 1, 0.0),
    ]
    assert_same_rows(report("expected_onward_transfers", *rows), expected_onward)


def test_pagerank_redistributes_dangling_node_rank_evenly(report):
    # The ranks satisfy A = 0.075 + 0.85 * B / 2 and A + B = 1.
    assert_same_rows(
        report("transfer_hub_rank", *build_stay_stints("x", "A", "B")),
        [("A", 0, 1, 20 / 57), ("B", 1, 0, 37 / 57)],
    )


def test_distances_skip_facilities_without_valid_coordinates(report):
    locations = [
        ("A", 0.0, 0.0),
        ("A", 5.0, 5.0),
        ("N", 90.0, 0.0),
        ("S", -90.0, 0.0),
        ("U", 90.1, 0.0),
        ("U", nan, 0.0),
    ]
    distances_df = report(
        "transfer_distances",
        *build_stay_stints("x", "A", "S", "N", "U")
        + build_stay_stints("y", "U", "A")
        + build_stay_stints("z", "A", "A"),
        facility_locations=[
            dict(zip(("detention_facility_code", "latitude", "longitude"), row))
            for row in locations
        ],
    )
    equator_to_pole_km = 6371 * pi / 2
    assert_same_rows(
        distances_df,
        [
            (
                "x",
                "A",
                "U",
                3,
                1,
                3 * equator_to_pole_km,
                None,
                "N",
                equator_to_pole_km,
            ),
            ("y", "U", "A", 1, 1, *[None] * 4),
        ],
    )


def test_arrest_links_to_first_book_in_within_7_days(report):
    bookings = (
        stint(None, "2025-01-08", 1),
        stint("a", "2025-01-08", 1, None),
        stint("later", "2025-01-09", 1),
    )
    arrest_times = ["2025-01-01", "2025-01-08", "2024-12-31 23:59:59", None]
    links_df = report(
        "arrest_to_detention",
        *of(*bookings, unique_identifier="p"),
        arrests=[
            arrest(arrest_id, "p", timestamp)
            for arrest_id, timestamp in enumerate(arrest_times)
        ],
    )
    expected_matches = [
        (arrest_id, "a", None, at("2025-01-08"), hours, False)
        for arrest_id, hours in ((0, 168.0), (1, 0.0))
    ]
    assert_same_rows(links_df, [*expected_matches, (2, *[None] * 5), (3, *[None] * 5)])


def test_arrest_trends_fill_missing_months_and_deduplicate_arrests(report):
    rows = arrest(1, "p", "2024-01-31", apprehension_criminality="1 None"), arrest(
        2, "p", "2024-01-31"
    )
    trends_df = report(
        "arrest_trends",
        arrests=[*rows, arrest(3, None, "2025-01-01"), arrest(4, None, "2025-01-01")],
    )
    empty_months = [
        ("UNKNOWN", date(2024, month, 1), 0, None, None, None) for month in range(2, 13)
    ]
    first_month = ("UNKNOWN", date(2024, 1, 1), 1, 1.0, None, None)
    last_month = ("UNKNOWN", date(2025, 1, 1), 2, 0.0, 1, 2.0)
    assert_same_rows(trends_df, [first_month, *empty_months, last_month])


def test_detainer_links_to_arrest_within_90_days(report):
    detainers = [
        {"detainer_id": i, "unique_identifier": person_id}
        for i, person_id in enumerate([*"pqr", None])
    ]
    outcomes_df = report(
        "detainer_outcomes",
        stint("a", "2025-01-08", 1, unique_identifier="p"),
        detainers=of(*detainers, prepare_date=date(2025, 1, 1)),
        arrests=[
            arrest(1, "p", "2025-01-01"),
            arrest(2, "q", "2025-04-01 23:59"),
            arrest(3, "r", "2025-04-02"),
        ],
    )
    assert_same_rows(outcomes_df, [(None, 2025, 4, 3, 2, 1, 45.0)])


def test_lifted_at_is_parsed_only_from_supported_formats(report):
    expected_by_text = {
        " 02/29/2024 ": (at("2024-02-29"), False),
        "2025-02-29": (None, True),
        "2025-01-01 10:00": (None, True),
    }
    expected_by_text |= {
        "2025-01-01T23:59:59": (at("2025-01-01 23:59:59"), False),
        " ": (None, False),
        None: (None, False),
    }
    detainers = [
        {"detainer_id": i, "lifted_text": text}
        for i, text in enumerate(expected_by_text)
    ]
    normalized_df = report(
        "detainers_normalized", detainers=detainers, offense_codes=[]
    ).orderBy("detainer_id")
    assert normalized_df.select("lifted_at", "lifted_unparsed").collect() == list(
        expected_by_text.values()
    )


def test_overlap_is_matched_to_prior_stint_with_latest_book_out(report):
    rows = (
        stint("a", "2025-01-01 00:00", 10),
        stint("b", "2025-01-01 01:00", 1),
        stint("c", "2025-01-01 09:00", 3),
    )
    excluded_rows = stint("touches", "2025-01-01 12:00", 1), stint(
        "open", "2025-01-01 05:00", None
    )
    assert_same_rows(
        report(
            "overlapping_stints",
            *of(*rows, *excluded_rows, unique_identifier="p"),
            *of(*rows, unique_identifier=None),
        ),
        [
            ("p", "b", at("2025-01-01 01:00"), "a", 1.0),
            ("p", "c", at("2025-01-01 09:00"), "a", 1.0),
        ],
    )


def test_duplicate_flag_can_miss_duplicates_and_drop_bookings(report):
    retained_rows = [stint("a", "2025-01-01", 24)] * 2
    dropped_rows = [
        stint("b", "2025-01-01", 96, likely_duplicate=flag) for flag in (True, None)
    ]
    assert_same_rows(
        report(
            "duplicate_impact",
            *retained_rows,
            *dropped_rows,
            stint("c", None, None, None, likely_duplicate=True),
        ),
        [("AHOLD", 4, 1, 1, 2, 1, 1, 2.5, 1.0), (None, 1, 1, 0, 0, 0, 0, None, None)],
    )


def test_name_variant_ties_prefer_non_null_name(report):
    variants = [
        ("A", None),
        ("A", "Elm"),
        ("a ", "Elm"),
        ("B", "Oak"),
        (None, "Ash"),
        (None, "Fir"),
    ]
    rows = [
        stint("s", None, None, code, detention_facility=name) for code, name in variants
    ]
    assert_same_rows(
        report("facility_name_variants", *rows),
        [
            ("A", code, name, None, 1, 1 / 3, (code, name) == ("A", "Elm"))
            for code, name in variants[:3]
        ],
    )


def test_person_attributes_use_latest_published_non_null_values(report):
    first_stint = stint(
        "a",
        "2025-01-02",
        12,
        gender="Female",
        birth_year=1990,
        published_at=at("2025-02-01"),
    )
    people_df = report(
        "dim_people",
        *of(
            first_stint,
            first_stint,
            stint("b", "2025-03-01", None, None, birth_year=1980),
            unique_identifier="p",
        ),
        arrests=[
            arrest(
                1,
                "p",
                "2025-01-01 23:00",
                birth_year=1985,
                published_at=at("2025-08-01"),
            )
        ],
        detainers=[{"detainer_id": 1, "unique_identifier": "q"}, {"detainer_id": 2}],
    )
    assert_same_rows(
        people_df,
        [
            (
                "p",
                "Female",
                None,
                1985,
                3,
                0,
                1,
                0,
                2,
                1,
                1,
                date(2025, 1, 1),
                at("2025-01-02 12:00"),
            ),
            ("q", None, None, None, 0, 1, 0, 0, 0, 0, 0, None, None),
        ],
    )
