from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from custodymart import cli
from custodymart.plans.mart import derived, jobs, lookups
from custodymart.plans.mart.build import (
    DERIVED_TABLES,
    TABLES,
    Mart,
    MartBuildError,
    resolve_sources,
)
from custodymart.policy import DEFAULT_POLICY
from custodymart.sources.cells import MISSING_TOKENS
from custodymart.sources.tables import read_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, read_source_rows
from tests.support.files import read_landed_file, workbook
from tests.support.spark import stint, table, write_tables


def test_hold_limits_are_inclusive_and_selected_by_book_out_time(spark):
    cases = {
        "just short": (("2025-01-01", 12 - 1 / 3600), (0, 0, 0)),
        "exactly 12 hours": (("2025-01-01", 12), (1, 0, 0)),
        "ends after the waiver began": (("2025-06-23 11:30", 13), (0, 0, 0)),
        "ends as the waiver begins": (("2025-06-21", 72), (0, 1, 1)),
        "long and early": (("2025-01-01", 72), (1, 1, 0)),
        "open": (("2025-01-01", None), (0, 0, 0)),
    }
    rows = (stint("s", *span, code=f"{name}HOLD") for name, (span, _) in cases.items())
    usage = derived.aggregate_hold_room_usage(table(spark, "detention_stints", *rows))
    violations = usage.select(
        "detention_facility_code", usage.colRegex("`violations.*`")
    )
    assert_same_rows(
        violations, [(f"{name}HOLD", *counts) for name, (_, counts) in cases.items()]
    )


def test_hold_room_usage_applies_custom_policy(spark):
    stints = table(
        spark,
        "detention_stints",
        stint("s", "2025-01-01", 7, code="CELL-1", birth_year=2005),
    )
    strict_policy = replace(
        DEFAULT_POLICY, hold_room_pattern="CELL%", limit_hours=6, child_below=21
    )
    room = derived.aggregate_hold_room_usage(stints, strict_policy).first()
    assert (room.violations_over_12_hours_before_waiver, room.children) == (1, 1)


def test_only_fact_table_drops_likely_duplicates(spark):
    rows = [
        stint("a", "2025-01-01", 24, code=None, book_in_criminality="1 None"),
        stint(
            "b",
            "2025-01-01",
            -24,
            code=None,
            book_in_criminality="2 Pending",
            likely_duplicate=True,
        ),
        stint("c", "2025-01-01", None, code=None, likely_duplicate=None),
    ]
    stints = table(spark, "detention_stints", *rows)
    assert [fact.stint_id for fact in derived.stint_facts(stints).collect()] == ["a"]
    [profile] = derived.build_facility_profiles(
        stints, table(spark, "facility_population", {"n_detained": 9})
    ).collect()
    assert (
        profile.total_unique_people,
        profile.pct_non_criminal,
        profile.average_days,
    ) == (3, 1 / 3, 0.0)
    assert profile.max_daily_population == 9


def test_address_falls_back_to_research_per_field(spark):
    offices = lookups.with_office_id(
        table(spark, "offices", {"office_name": "A", "city": "Port", "zip": "00123"})
    )
    code_col = "holdroom_detention_facility_code"
    address = {"address": "1 Elm St", "address_city": "Elm", "address_zip": "456"}
    research = table(
        spark,
        "holdroom_research",
        *({code_col: room} | address for room in ("both", "dangling")),
    )
    xwalk_rows = {code_col: "both", "office_id": offices.first().office_id}, {
        code_col: "dangling",
        "office_id": "gone",
    }
    result = lookups.with_location(
        spark.createDataFrame(
            [("both",), ("dangling",), ("neither",)], "detention_facility_code string"
        ),
        lookups.with_research_id(research),
        table(spark, "holdroom_office_xwalk", *xwalk_rows),
        offices,
    )
    assert_same_rows(
        result.drop("holdroom_state", "office_id", "research_id"),
        [
            ("both", "1 Elm St", "Port", "00123", lookups.LOCATED_BY_OFFICE),
            ("dangling", "1 Elm St", "Elm", "456", lookups.LOCATED_BY_RESEARCH),
            ("neither", None, None, None, lookups.NOT_LOCATED),
        ],
    )


def test_profiles_are_unaffected_by_duplicate_lookup_rows_and_repartitioning(
    spark, rough_dir
):
    names = (
        "detention_stints",
        "holdroom_research",
        "holdroom_office_xwalk",
        "offices",
    )
    stints, research, xwalk, offices = read_tables(spark, rough_dir, *names)
    lookup_dfs = [
        lookups.with_research_id(research),
        xwalk,
        lookups.with_office_id(offices),
    ]
    duplicated_dfs = [lookup.union(lookup) for lookup in lookup_dfs]
    expected = derived.build_hold_room_profiles(stints, *lookup_dfs)
    assert_same_rows(
        derived.build_hold_room_profiles(stints.repartition(7), *duplicated_dfs),
        expected,
    )


def test_offense_codes_load_without_code_column(spark, tmp_path):
    spark.sql("SELECT 'Theft' AS description").write.parquet(
        str(tmp_path / "offense_codes.parquet")
    )
    assert_same_rows(jobs.offense_codes_load(spark, str(tmp_path)), [(1, None)])


@pytest.fixture(scope="module")
def mart_dir(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mart"))
    jobs.build_mart(spark, tiny_dir, folder)
    return folder


def test_mart_contains_all_twelve_tables(spark, tiny_dir, mart_dir):
    tables = Mart(spark, mart_dir).tables()
    reference_queries = {
        "ref_holdroom_research": "keyed_research",
        "dim_ice_offices": "keyed_offices",
    }
    for name in (*DERIVED_TABLES, *reference_queries):
        assert_matches_sql(tables[name], reference_queries.get(name, name), tiny_dir)
    for source in (
        "detention_stints",
        "arrests",
        "detainers",
        "facility_population",
        "office_xwalk",
        "offense_codes",
    ):
        [name], [file] = [name for name in TABLES if name.endswith(source)], Path(
            tiny_dir
        ).glob(f"*{source}.parquet")
        assert_same_rows(
            tables[name],
            (row.values() for row in read_source_rows(tiny_dir, file.stem)),
        )
    workbooks = [
        read_landed_file(file)
        for file in read_source_rows(tiny_dir, "landed_files")
        if file["file_format"] == "xlsx"
    ]
    assert tables["raw_detention_stays"].count() == sum(
        len(rows) - 1 for rows in workbooks if rows
    )
    assert_same_rows(
        Mart(spark, mart_dir).audit(),
        [(name, "present", tables[name].count()) for name in TABLES],
    )
    assert len(TABLES) == 12


def test_rebuild_writes_new_files_with_identical_rows(spark, tiny_dir, mart_dir):
    original_tables = Mart(spark, mart_dir).tables()
    jobs.build_mart(spark, tiny_dir, mart_dir)
    for name, rebuilt in Mart(spark, mart_dir).tables().items():
        assert set(rebuilt.inputFiles()).isdisjoint(original_tables[name].inputFiles())
        assert_same_rows(rebuilt, original_tables[name])


def test_mart_is_identical_for_workbook_and_parquet_sources(spark, tiny_dir, tmp_path):
    def to_excel_value(value):
        if isinstance(value, date):
            return (
                datetime.fromisoformat(value.isoformat()) - datetime(1899, 12, 30)
            ) / timedelta(days=1)
        return value

    # In a workbook, these values are indistinguishable from an empty cell.
    def normalize_nulls(row):
        return {
            name: None if str(value) in (*MISSING_TOKENS, "inf") else value
            for name, value in row.items()
        }

    names = (
        "detention_stints",
        "facility_population",
        "holdroom_research",
        "holdroom_office_xwalk",
        "offices",
    )
    sources = {
        name: [normalize_nulls(row) for row in read_source_rows(tiny_dir, name)]
        for name in names
    }
    for name, rows in sources.items():
        content = workbook(
            [column.title() for column in rows[0]],
            *(list(map(to_excel_value, row.values())) for row in rows),
        )
        (tmp_path / f"{name}.xlsx").write_bytes(content)

    jobs.build_mart(spark, str(tmp_path))
    parquet_dir = write_tables(tmp_path / "parquet", **sources)
    for name in DERIVED_TABLES:
        assert_matches_sql(spark.table(name), name, parquet_dir)


def test_corrupt_stints_source_fails_build_and_leaves_mart_unchanged(
    spark, tiny_dir, mart_dir, tmp_path
):
    # Synthetic failure: an HTML error page saved in place of the extract.
    (tmp_path / "detention_stints.parquet").write_text("<html>Not found</html>")
    corrupt_sources = {
        "raw_detention_stints": resolve_sources(spark, str(tmp_path))[
            "raw_detention_stints"
        ]
    }
    audit_before = Mart(spark, mart_dir).audit().collect()
    with pytest.raises(MartBuildError, match="raw_detention_stints"):
        Mart(spark, mart_dir).rebuild(
            resolve_sources(spark, tiny_dir) | corrupt_sources
        )
    assert_same_rows(Mart(spark, mart_dir).audit(), audit_before)


def test_missing_optional_source_is_reported_and_skipped(
    spark, rough_dir, mart_dir, caplog
):
    Mart(spark, mart_dir).sql("SELECT * FROM raw_detention_stays")
    audit = jobs.build_mart(spark, rough_dir)
    assert_same_rows(
        audit.filter("status != 'present'"), [("raw_detention_stays", "missing", None)]
    )
    assert "raw_detention_stays" in caplog.text
    assert "raw_detention_stays" not in {
        view.viewName for view in spark.sql("SHOW VIEWS").collect()
    }
    assert_matches_sql(spark.table("fact_stints"), "fact_stints", rough_dir)


def test_resumed_build_reuses_completed_tables(spark, tiny_dir, tmp_path):
    mart = Mart(spark, str(tmp_path))
    sources = resolve_sources(spark, tiny_dir)
    mart.begin("release-9").load(sources)
    with pytest.raises(FileNotFoundError):
        mart.tables()

    audit = mart.rebuild(
        {name: lambda: pytest.fail("read again") for name in sources}, "release-9"
    )
    assert {row.status for row in audit.collect()} == {"present"}


@pytest.mark.parametrize("job", [jobs.dim_hold_rooms, jobs.dim_detention_facilities])
def test_reports_are_ordered_by_state_then_code_with_nulls_first(
    strained, rough_dir, job
):
    keys = [
        (row.detention_facility_state, row.detention_facility_code)
        for row in job(strained, rough_dir).collect()
    ]
    assert keys[0][0] is None
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value or "") for value in key]
    )


def test_cli_commands(spark, tiny_dir, mart_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "dim_hold_rooms" in capsys.readouterr().out
    cli.main(["sql", "--mart", mart_dir, "SELECT count(*) AS n FROM raw_arrests"])
    assert str(len(read_source_rows(tiny_dir, "arrests"))) in capsys.readouterr().out
    cli.main(
        ["run", "hold_room_keys", "--data", tiny_dir, "--save", str(tmp_path / "keys")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "keys")), "hold_room_keys", tiny_dir
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", tiny_dir])
