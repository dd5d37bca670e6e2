"""Tests for building a mart from a manifest, and for comparing, reproducing and cleaning up builds."""

import json
import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custodymart import cli
from custodymart.plans.mart import comparison, jobs
from custodymart.plans.mart.build import REQUIRED_TABLES, Mart, resolve_sources
from custodymart.plans.mart.comparison import compare_marts
from custodymart.sources.store import open_folder
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.files import workbook
from tests.support.spark import get_query_plan


def publish(mart: Mart, **tables) -> Mart:
    build = mart.begin()
    build.load({name: lambda df=df: df for name, df in tables.items()})
    build.publish()
    return mart


def test_refresh_uses_manifest_paths_and_latest_office_directory(
    spark, tiny_dir, tmp_path, caplog
):
    header = ["unique_identifier", "apprehension_date_time", "Departed On"]
    (tmp_path / "Arrests (May).XLSX").write_bytes(
        workbook(header, ["p", 45658.5, 45660])
    )
    (tmp_path / "download").write_text("code,description\n0101,first\n")
    manifest = {
        "arrests": {"path": "Arrests (May).XLSX", "columns": {"Departed On": "date"}},
        "offense_codes": {"path": str(tmp_path / "download"), "format": "csv"},
        "detainers": "never downloaded.xlsx",
    }
    (manifest_path := tmp_path / "sources.json").write_text(json.dumps(manifest))
    out_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "refresh_from_manifest",
            "--data",
            tiny_dir,
            "--manifest",
            str(manifest_path),
            "--out",
            out_dir,
        ]
    )

    tables = Mart(spark, out_dir).tables()
    assert_same_rows(
        tables["raw_arrests"], [("p", datetime(2025, 1, 1, 12), date(2025, 1, 3))]
    )
    assert_same_rows(tables["ref_ncic_offense_codes"], [("0101", "first")])
    assert len(tables) == 11 and "Could not load raw_detainers" in caplog.text

    offices_df = (
        open_folder(spark, out_dir, "office_directory").current().read("parquet")
    )
    assert_same_rows(tables["dim_ice_offices"].drop("office_id"), offices_df)
    (expected_dir := tmp_path / "expected").mkdir()
    for name in ("detention_stints", "holdroom_research", "holdroom_office_xwalk"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", expected_dir / f"{name}.parquet")
    offices_df.toPandas().to_parquet(expected_dir / "offices.parquet")
    assert_matches_sql(tables["dim_hold_rooms"], "dim_hold_rooms", str(expected_dir))


def test_as_of_profile_matches_latest_release_at_that_time(spark, rough_dir):
    release_rows = (
        jobs.mart_as_of_release(spark, rough_dir)
        .where("as_of_release = '2025-07-01'")
        .collect()
    )
    for as_of in (datetime(2025, 7, 1), datetime(2025, 9, 30)):
        profile_df = jobs.mart_as_of_release(spark, rough_dir, as_of)
        assert release_rows and profile_df.first().as_of_release == as_of
        assert_same_rows(
            profile_df.drop("as_of_release"), [row[1:] for row in release_rows]
        )


def test_comparison_reports_row_diffs_and_unmatched_tables_and_columns(spark, tmp_path):
    def make_hold_rooms(*rows):
        keys = "detention_facility_code string, detention_facility_name string, detention_facility_state string"
        return spark.createDataFrame(
            [(code, None, None, hours) for code, hours in rows], f"{keys}, hours double"
        )

    nan = float("nan")
    old_mart = publish(
        Mart(spark, str(tmp_path / "old")),
        dim_hold_rooms=make_hold_rooms(
            ("close", 1.0), ("moved", 1.0), ("nan", nan), (None, None), ("gone", 1.0)
        ),
        raw_arrests=spark.createDataFrame(
            [(1.0,), (1.0,), (1.0,), (nan,), (None,)], "x double"
        ),
        raw_detainers=spark.range(2),
    )
    new_mart = publish(
        Mart(spark, str(tmp_path / "new")),
        dim_hold_rooms=make_hold_rooms(
            ("close", 1 + 1e-10), ("moved", 1 + 1e-8), ("nan", nan), (None, 0.0)
        ),
        raw_arrests=spark.createDataFrame(
            [(1.0, None), (nan, None), (None, None), (1.0, 7)], "x double, more int"
        ),
    )
    summary = compare_marts(old_mart, new_mart, str(tmp_path)).collect()
    assert len(summary) == 12
    assert_same_rows(
        [row[:-1] for row in summary if not row.identical],
        [
            ("dim_hold_rooms", 2, 2, 1, 0),
            ("raw_arrests", 3, 0, 2, 1),
            ("raw_detainers", 0, 0, 2, 0),
        ],
    )
    diffs = open_folder(spark, str(tmp_path), "differences").current()
    assert_same_rows(
        diffs.read("raw_arrests"),
        [(1.0, None, 2, "old", "removed"), (1.0, 7, 1, "new", "added")],
    )
    expected_unmatched = [
        ("raw_arrests", "new", "more", "int"),
        ("raw_detainers", "old", None, None),
    ]
    assert_same_rows(diffs.read("one_sided"), expected_unmatched)


def test_comparison_does_not_shuffle_matched_row_content(spark):
    old, new = (
        spark.range(start, start + 20_000).select(
            F.repeat(F.hex("id"), 200).alias("text")
        )
        for start in (0, 1)
    )
    diff_df = comparison._diff_by_content(
        comparison._union_sides({"old": old, "new": new})
    )
    assert_same_rows(
        diff_df, [("0" * 200, 1, "old", "removed"), ("4E20" * 200, 1, "new", "added")]
    )
    shuffles = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)",
        get_query_plan(diff_df, "formatted"),
    )
    assert (
        0
        < sum(
            float(size) * {"B": 1, "KiB": 2**10, "MiB": 2**20}[unit]
            for size, unit in shuffles
        )
        < 2_000_000
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_comparison_detects_shifted_nulls_and_duplicates_at_any_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(comparison, "FILTER_WORDS", filter_words)
    shared = [(str(i), None, 1.0) for i in range(300)]
    removed = [("a", None, None), ("ab", "c", None), ("", None, None), shared[0]]
    added = [
        (None, "a", None),
        ("a", "bc", None),
        (None, None, None),
        *((text, None, 2.0) for text, *_ in shared),
    ]
    sides = {
        "old": [*shared, *removed, ("zero", None, 0.0)],
        "new": [*shared, *added, ("zero", None, -0.0)],
    }
    sides = {
        side: spark.createDataFrame(rows, "a string, `b.c` string, x double")
        for side, rows in sides.items()
    }
    expected = [
        *((*row, 1, "old", "removed") for row in removed),
        *((*row, 1, "new", "added") for row in added),
    ]
    assert_same_rows(
        comparison._diff_by_content(comparison._union_sides(sides)), expected
    )


def test_comparison_detects_shifted_null_in_array(spark):
    old, new = (
        spark.createDataFrame([(values,)], "x array<int>")
        for values in ([1, None], [None, 1])
    )
    diff_df = comparison._diff_by_content(
        comparison._union_sides({"old": old, "new": new})
    )
    assert_same_rows(
        diff_df, [([1, None], 1, "old", "removed"), ([None, 1], 1, "new", "added")]
    )


def test_mart_compresses_hashed_ids(spark, tmp_path):
    ids_df = spark.range(50_000).select(
        F.md5(F.col("id").cast("string")).alias("unique_identifier")
    )
    assert (
        publish(Mart(spark, str(tmp_path)), raw_arrests=ids_df).storage().first().bytes
        < 0.7 * 32 * 50_000
    )


def test_reclaim_deletes_only_replaced_builds_from_current_run(spark, tmp_path):
    publish(Mart(spark, str(tmp_path)), raw_arrests=spark.range(1))
    (unrelated_file := tmp_path / "notes.txt").write_text("mine")
    mart = Mart(spark, str(tmp_path))
    for row_count in (2, 3):
        publish(mart, raw_arrests=spark.range(row_count))
    mart.begin().load({"raw_arrests": lambda: spark.range(4)})

    for _ in range(2):
        mart.reclaim()
        builds_df = mart.storage().where("bytes > 0").select("build_no", "status")
        assert_same_rows(
            builds_df, [(1, "replaced"), (3, "published"), (4, "unfinished")]
        )
    assert mart.tables()["raw_arrests"].count() == 3 and unrelated_file.exists()


def test_restart_simulation_refuses_to_modify_published_mart(spark, tiny_dir, tmp_path):
    sources = resolve_sources(spark, tiny_dir)
    publish(
        Mart(spark, str(tmp_path)),
        **{name: sources[name]() for name in REQUIRED_TABLES},
    )
    paths_before = set(Path(tmp_path).rglob("*"))
    with pytest.raises(FileExistsError):
        jobs.build_mart_restart(spark, tiny_dir, str(tmp_path))
    assert set(Path(tmp_path).rglob("*")) == paths_before
