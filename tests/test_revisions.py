from datetime import date, datetime

from custodymart import cli
from custodymart.plans.quality.jobs import stint_validation
from custodymart.plans.revisions import jobs, monthly, population, stints
from custodymart.plans.stints import read_stints
from custodymart.sources.store import VersionedFolder, open_folder
from tests.support.compare import assert_matches_sql, assert_same_rows, read_source_rows
from tests.support.files import landed, read_landed_file
from tests.support.spark import stint, table, write_tables


def test_upsert_is_order_independent_and_idempotent(spark, rough_dir, tmp_path):
    df = read_stints(spark, rough_dir)
    folder = VersionedFolder(spark, str(tmp_path))
    late_df = df.filter("published_at >= '2025-10-01'")
    early_df = df.filter("published_at < '2025-10-01'")
    for release_df in (late_df, early_df, late_df):
        current_df = stints.upsert_stints(folder, release_df)
    assert_matches_sql(current_df, "fact_stints_upsert", rough_dir)
    assert len(folder.published()) == 2


def test_upsert_skips_unchanged_partitions_and_can_empty_a_partition(spark, tmp_path):
    def revision(stint_id, hours, month):
        return stint(
            stint_id, "2025-01-05", hours, published_at=datetime(2025, month, 1)
        )

    folder = VersionedFolder(spark, str(tmp_path))
    before = stints.upsert_stints(
        folder,
        table(spark, "detention_stints", revision("a", 5, 2), revision("b", None, 3)),
    )
    after = stints.upsert_stints(
        folder, table(spark, "detention_stints", revision("b", 9, 4))
    )
    assert_same_rows(
        after.selectExpr("stint_id", "month(published_at)"), [("a", 2), ("b", 4)]
    )
    [unchanged_file] = set(before.inputFiles()) & set(after.inputFiles())
    assert "2025-02-01" in unchanged_file


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    existing = [stint("a", "2025-01-05", 13), stint("b", "2025-02-05", None)]
    release = [stint("b", "2025-02-05", 20), stint("c", "2025-01-05", 20, code="JAIL")]
    folder = VersionedFolder(spark, str(tmp_path))
    before = monthly.write_series(folder, table(spark, "detention_stints", *existing))
    after = monthly.refresh_series(
        folder,
        table(spark, "detention_stints", *existing, *release),
        table(spark, "detention_stints", *release),
    )
    assert_same_rows(
        after,
        [
            ("AHOLD", date(2025, 1, 1), 1, 1, 1, False),
            ("AHOLD", date(2025, 2, 1), 1, 1, 1, True),
        ],
    )
    [unchanged_file] = set(before.inputFiles()) & set(after.inputFiles())
    assert "2025-01-01" in unchanged_file


def test_latest_landed_correction_wins_regardless_of_processing_order(spark, tmp_path):
    def make_file(file_id, day, *records):
        content = "\n".join(
            ["n_detained,population_date,detention_facility_code", *records]
        ).encode()
        return landed(file_id, "facility_population", "csv", content, day)

    # Synthetic malformed records.
    malformed = [
        "1,2025-01-01,",
        "1,2025-02-30,A",
        "1,2025-1-1,A",
        " 1,2025-01-01,A",
        "-1,2025-01-01,A",
        "1",
    ]
    latest_file = make_file(
        1, 9, "10,2025-01-01,A", "11,2025-01-01,A", "007,2025-01-01,NA", *malformed
    )
    older_files = make_file(2, 3, "20,2025-01-01,A", "21,2025-01-02,A"), make_file(
        3, 3, "30,2025-01-02,A"
    )
    seed = [
        {
            "detention_facility_code": code,
            "population_date": date(2025, 1, 1),
            "n_detained": 99,
        }
        for code in "AB"
    ]

    folder = VersionedFolder(spark, str(tmp_path))
    population.write_population(folder, table(spark, "facility_population", *seed))
    for files in ([latest_file], older_files, [latest_file]):
        corrected_df = population.apply_corrections(
            folder, table(spark, "landed_files", *files)
        )
    assert_same_rows(
        corrected_df.selectExpr(
            "detention_facility_code", "day(population_date)", "n_detained", "file_id"
        ),
        [("A", 1, 11, 1), ("A", 2, 30, 3), ("B", 1, 99, None), ("NA", 1, 7, 1)],
    )
    quarantined = folder.current().read(population.QUARANTINE_TABLE).collect()
    assert len(quarantined) == len(malformed)
    assert all(record.reason and record.file_name == "1.csv" for record in quarantined)


def test_corrections_persist_across_runs(spark, tmp_path):
    seed = [
        {
            "detention_facility_code": code,
            "population_date": date(2025, 1, 1),
            "n_detained": 99,
        }
        for code in "ABC"
    ]
    # The second synthetic file has one complete record, then ends inside a quoted field.
    for file_id, records in enumerate(
        ["A,2025-01-01,5", 'B,2025-01-01,6\nC,2025-01-01,"7']
    ):
        content = (
            f"detention_facility_code,population_date,n_detained\n{records}".encode()
        )
        files = [landed(file_id, "facility_population", "csv", content)]
        data_dir = write_tables(
            tmp_path / str(file_id), facility_population=seed, landed_files=files
        )
        result = jobs.population_upsert(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result.drop("population_date"), [("A", 5, 0), ("B", 6, 1), ("C", 99, None)]
    )


def test_cli_applies_each_release_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", detention_stints=[stint("a", "2025-01-05", 13)]
    )
    release_dir = write_tables(
        tmp_path / "release", detention_stints=[stint("b", "2025-01-06", 1)]
    )
    for job, table_name in (
        ("fact_stints_upsert", stints.CURRENT_STINTS_TABLE),
        ("hold_room_monthly_refresh", monthly.SERIES_TABLE),
    ):
        cli.main(
            [
                "run",
                job,
                "--data",
                data_dir,
                "--out",
                str(tmp_path),
                "--release",
                data_dir,
            ]
        )
        result = getattr(jobs, job)(
            spark, data_dir, str(tmp_path), release_dir=release_dir
        )
        assert len(open_folder(spark, str(tmp_path), table_name).published()) == 2
    assert_same_rows(result, [("AHOLD", date(2025, 1, 1), 2, 2, 1, True)])


def test_population_upsert_matches_reference_on_sample_data(spark, sample_dir):
    expected = {}
    for row in sorted(
        read_source_rows(sample_dir, "facility_population"),
        key=lambda row: row["n_detained"] or 0,
    ):
        if None not in row.values() and row["n_detained"] >= 0:
            expected[row["detention_facility_code"], row["population_date"]] = (
                row["n_detained"],
                None,
            )
    files = [
        file
        for file in read_source_rows(sample_dir, "landed_files")
        if file["dataset"] == "facility_population"
    ]
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        header, *records = read_landed_file(file) or [[]]
        for record in (dict(zip(header, record)) for record in records):
            code, raw_date, count = map(
                record.get, ("detention_facility_code", "population_date", "n_detained")
            )
            try:
                day = datetime.strptime(raw_date, "%Y-%m-%d").date()
            except ValueError:
                continue
            if (
                code
                and day.isoformat() == raw_date
                and count.isdigit()
                and len(count) <= 18
            ):
                expected[code, day] = int(count), file["file_id"]
    assert_same_rows(
        jobs.population_upsert(spark, sample_dir),
        [(*key, *value) for key, value in expected.items()],
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, rough_dir, tmp_path):
    stint_validation(spark, rough_dir, str(tmp_path))
    version = open_folder(spark, str(tmp_path), "stint_validation").current()
    valid_df = version.read("valid_stints")
    quarantined_df = version.read("quarantined_stints")
    assert_same_rows(
        valid_df.union(quarantined_df.drop("failed_rules")),
        read_stints(spark, rough_dir),
    )
    assert all(row.failed_rules for row in quarantined_df.collect())
    assert not valid_df.isEmpty()
