"""Ingestion tests. All files built here, including the corrupt ones, are synthetic."""

import random
from codecs import BOM_UTF8
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from math import nan

import pyarrow as pa
import pytest

from custodymart.plans.geography.jobs import research_address_review
from custodymart.plans.ingest import inference, jobs
from custodymart.plans.quality.jobs import stay_reconciliation
from custodymart.session import settings
from custodymart.sources.decoders import decode_batches
from custodymart.sources.schemas import SCHEMAS, SchemaError
from custodymart.sources.store import open_folder
from custodymart.sources.tables import Location, read_source, read_table
from tests.support.compare import assert_same_rows, read_source_rows
from tests.support.files import (
    RawCell,
    build_feather_file,
    landed,
    read_landed_file,
    workbook,
)
from tests.support.spark import stint, write_tables

RICH_TEXT_CELL = RawCell('t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is>')
STAYS_WORKBOOK = workbook(
    [
        "Likely_Duplicate",
        "note",
        "stay_ID",
        "birth_year",
        "stay_book_in_date_time",
        "initial_bond_amount",
    ],
    [False, "ignored", " a ", 1990, 45658.5, 1500.5],
    [],
    [True, None, RICH_TEXT_CELL, "1991", "2025-01-02 03:04:05", "20"],
    ["true", None, "NA", 1990.5, "2025-02-30 00:00:00", RawCell('t="e"><v>#N/A</v>')],
    [1, None, "b", True, "2025-01-02", "withheld"],
)
EXPECTED_STAY_ROWS = [
    (2, " a ", None, datetime(2025, 1, 1, 12), None, None, 1990, 1500.5, False),
    (4, "rich", None, datetime(2025, 1, 2, 3, 4, 5), None, None, 1991, 20.0, True),
    (5, *[None] * 8),
    (6, "b", *[None] * 7),
]
RESEARCH_CSV = (
    BOM_UTF8
    + b'Address_Zip,extra,reason\r\n00979,x,"said ""no"",\r\ntwice "\r\n\r\n"NA",x,na,more\r\n802\r\n'
)
OFFICES_FEATHER = build_feather_file(
    {
        "geometry_office": [b"\x01\xff", None, b""],
        "extra": [1, 2, 3],
        "office_name": ["NA", "", None],
    }
    | {"office_latitude": [0.1 + 0.2, nan, None]},
    chunksize=2,
    compression="lz4",
)


def test_workbook_ingest_casts_cells_and_drops_all_rows_of_corrupt_file(
    spark, tmp_path
):
    corrupt_workbook = workbook(
        ["stay_id"], *[["x" * 100]] * 11_000, sheet_ending="<row"
    )
    files = [
        landed(1, "detention_stays", "xlsx", STAYS_WORKBOOK),
        landed(2, "detention_stays", "xlsx", corrupt_workbook),
    ]
    result = jobs.stay_workbook_ingest(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert_same_rows(result, [(1, *row) for row in EXPECTED_STAY_ROWS])


def test_ingests_each_format_from_directory(spark, tmp_path, caplog):
    for name, content in {
        "a.xlsx": STAYS_WORKBOOK,
        "b.xlsx": b"<html>",
        "c.csv": RESEARCH_CSV,
        "d.feather": OFFICES_FEATHER,
    }.items():
        (tmp_path / name).write_bytes(content)
    folder = str(tmp_path)

    assert_same_rows(
        jobs.stay_workbook_ingest(spark, folder, files_dir=folder).drop("file_id"),
        EXPECTED_STAY_ROWS,
    )
    assert "b.xlsx" in caplog.text
    research = jobs.research_csv_ingest(spark, folder, files_dir=folder)
    assert_same_rows(
        research.select("record_no", "address_zip", "reason", "address"),
        [
            (1, "00979", 'said "no",\r\ntwice ', None),
            (2, None, "na", None),
            (3, "802", None, None),
        ],
    )
    assert_same_rows(
        jobs.office_feather_ingest(spark, folder, files_dir=folder).drop("file_id"),
        [
            (1, "NA", None, 0.1 + 0.2, None, "01FF"),
            (2, "", None, nan, None, None),
            (3, None, None, None, None, ""),
        ],
        tolerance=0,
    )


def test_manifest_reports_every_file_and_stores_only_fully_loaded_files(
    spark, tmp_path
):
    cases = [
        ("holdroom_research", "csv", RESEARCH_CSV, "loaded", 3),
        ("holdroom_research", "csv", RESEARCH_CSV, "loaded", 3),
        ("holdroom_research", "csv", b"reason\n", "loaded", 0),
        ("holdroom_research", "xlsx", workbook(["reason"], ["typed"]), "loaded", 1),
        ("holdroom_research", "csv", b"reason\nfine\n\xff", "failed", None),
        ("holdroom_research", "csv", b'reason\nfine\n"cut o', "failed", None),
        ("holdroom_research", "CSV", RESEARCH_CSV, "failed", None),
        ("holdroom_research", "csv", b"", "failed", None),
        ("office_snapshots", "feather", OFFICES_FEATHER[:-20], "failed", None),
        ("office_snapshots", "feather", None, "missing", None),
        ("../unheard of", "csv", b"Colour\nred\n", "loaded", 1),
    ]
    files = [landed(file_id, *case[:3]) for file_id, case in enumerate(cases)]
    output_dir = str(tmp_path / "out")
    report = jobs.manifest_ingest(
        spark, write_tables(tmp_path, landed_files=files), output_dir
    )
    assert_same_rows(
        report.select("file_id", "status", "row_count"),
        [(i, *case[3:]) for i, case in enumerate(cases)],
    )

    stored = open_folder(spark, output_dir, "landed").current()
    assert dict(
        stored.read("holdroom_research").groupBy("file_id").count().collect()
    ) == {0: 3, 1: 3, 3: 1}
    assert stored.read("office_snapshots").count() == 0
    assert stored.read("undeclared").first().cells == {"colour": b"red"}
    assert all(
        bool(file.error) == (file.status != "loaded")
        for file in stored.read("file_receipts").collect()
    )


@pytest.mark.parametrize("file_format", ["xlsx", "csv", "feather"])
def test_randomly_corrupted_files_get_receipts_with_matching_row_counts(file_format):
    content = {"xlsx": STAYS_WORKBOOK, "csv": RESEARCH_CSV, "feather": OFFICES_FEATHER}[
        file_format
    ]
    rng, files = random.Random(0), []
    for file_id in range(300):
        offset = rng.randrange(len(content))
        corrupted = content[:offset] + rng.choice(
            [b"", rng.randbytes(4) + content[offset + 4 :]]
        )
        files.append(landed(file_id, "any", file_format, corrupted))
    batches = decode_batches(iter([pa.RecordBatch.from_pylist(files)]), declared={})
    decoded = pa.Table.from_batches(batches).to_pylist()
    reported_counts = {
        row["file_id"]: row["row_count"] or 0 for row in decoded if row["status"]
    }
    assert len(reported_counts) == len(files)
    assert Counter(row["file_id"] for row in decoded if not row["status"]) == Counter(
        reported_counts
    )


def test_read_source_returns_same_rows_for_every_format(spark, tmp_path):
    header = ["Detention_Facility_Code", "population_date", "n_detained", "Note"]
    expected = [("A", date(2025, 1, 1), 5, 'a "b",\nc '), (None, None, None, "x")]
    contents = {
        "csv": (
            ",".join(header) + '\nA,2025-01-01,5,"a ""b"",\nc "\nNA,soon,many,x\n'
        ).encode(),
        "xlsx": workbook(
            header, ["A", 45658, 5, 'a "b",\nc '], ["NA", "soon", "many", "x"]
        ),
        "feather": build_feather_file(dict(zip(header, map(list, zip(*expected))))),
    }
    for extension, content in contents.items():
        (file := tmp_path / f"any name.{extension}").write_bytes(content)
        population = read_source(
            spark,
            "facility_population",
            Location(str(file), extension, multi_line=True),
        )
        assert population.columns == [name.lower() for name in header]
        assert_same_rows(population, expected)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    for name, description, splittable in (
        ("flat", '"a, ""b"""', True),
        ("wrapped", '"a\nb"', False),
    ):
        (file := tmp_path / name).write_text(
            "code,description\r\n" + f"0101,{description}\r\n" * 5_000
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
            codes = read_source(
                spark,
                "offense_codes",
                Location(str(file), "csv", multi_line=not splittable),
            )
            assert (codes.rdd.getNumPartitions() > 1) == splittable
            assert_same_rows(
                codes, [("0101", description[1:-1].replace('""', '"'))] * 5_000
            )


@pytest.mark.parametrize(
    ("faulty", "multi_line"),
    [
        ('"2,cut\n', False),
        ('"2,cut\n', True),
        ('2,"cut\n', True),
        ('2,"cut\n3,"cut\n', True),
        ("2,too,many\n", False),
    ],
)
def test_malformed_csv_record_raises_instead_of_dropping_rows(
    spark, tmp_path, faulty, multi_line
):
    (file := tmp_path / "codes.csv").write_text(
        "code,description\n1,fine\n" + faulty + "4,fine\n" * 1000
    )
    with pytest.raises(Exception, match="never closed|FAILED_READ_FILE|MALFORMED"):
        read_source(
            spark, "offense_codes", Location(str(file), "csv", multi_line=multi_line)
        ).select("code").collect()


def test_unclosed_quote_ends_at_newline_in_single_line_mode(spark, tmp_path):
    (tmp_path / "offense_codes.csv").write_text(
        'code,description\n1,"cut\n' + "2,fine\n" * 1000
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "offense_codes"),
        [("1", "cut")] + [("2", "fine")] * 1000,
    )


def test_truncated_csv_keeps_complete_records_and_logs_truncation(
    spark, tmp_path, caplog
):
    files = [landed(1, "holdroom_research", "csv", b'reason\nfirst\nsecond\n"cut o')]
    research = jobs.research_csv_ingest(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert_same_rows(
        research.select("record_no", "reason"), [(1, "first"), (2, "second")]
    )
    assert "1.csv" in caplog.text and "record 3" in caplog.text


def test_feather_read_preserves_types_and_converts_timestamps_to_utc(
    strained, tmp_path
):
    noon = datetime(2025, 1, 1, 12, 0, 0, 5)
    columns = {
        "stay_id": pa.array(["a", "b"]).dictionary_encode(),
        "stay_book_in_date_time": pa.array(
            [noon.replace(tzinfo=UTC), None], pa.timestamp("ns", "UTC")
        ),
        "stay_book_out_date_time": pa.array(
            [None, noon.replace(tzinfo=UTC)], pa.timestamp("us", "-05:00")
        ),
        "birth_year": [1990.0, 1990.5],
        "initial_bond_amount": [1500, None],
        "likely_duplicate": [0, 1],
    }
    (tmp_path / "detention_stays.feather").write_bytes(build_feather_file(columns))
    stays = read_table(strained, str(tmp_path), "detention_stays")
    assert_same_rows(
        stays,
        [("a", noon, None, 1990, 1500.0, False), ("b", None, noon, None, None, True)],
    )


def test_workbook_read_parses_numeric_and_text_booleans_and_logs_cast_failures(
    spark, tmp_path, caplog
):
    flags = [[0], [1], [False], ["TRUE"], ["NA"], ["perhaps"]]
    (tmp_path / "detention_stays.xlsx").write_bytes(
        workbook(["likely_duplicate"], *flags)
    )
    stays = read_table(spark, str(tmp_path), "detention_stays")
    assert_same_rows(stays, [(False,), (True,), (False,), (True,), (None,), (None,)])
    assert "{'likely_duplicate': 1}" in caplog.text


def test_directory_ingest_writes_receipts_for_empty_files_and_uppercase_extensions(
    spark, tmp_path, caplog
):
    (folder := tmp_path / "new files").mkdir()
    for name, content in {
        "a 100%.xlsx": STAYS_WORKBOOK,
        "b.xlsx": b"",
        "c.XLSX": STAYS_WORKBOOK,
    }.items():
        (folder / name).write_bytes(content)
    assert jobs.stay_workbook_ingest(
        spark, "", str(tmp_path), str(folder)
    ).count() == 2 * len(EXPECTED_STAY_ROWS)
    receipts = (
        open_folder(spark, str(tmp_path), "raw_detention_stays")
        .current()
        .read("file_receipts")
    )
    assert sorted(receipt.status for receipt in receipts.collect()) == [
        "failed",
        "loaded",
        "loaded",
    ]

    with pytest.raises(OSError, match="b.xlsx: the file is empty"):
        read_source(spark, "detention_stays", Location(str(folder), "xlsx"))
    stays = read_source(
        spark, "detention_stays", Location(str(folder), "xlsx", skip_unreadable=True)
    )
    assert (
        stays.count() == 2 * len(EXPECTED_STAY_ROWS)
        and "skipped 1 unreadable" in caplog.text
    )


def test_infers_majority_type_for_undeclared_columns(spark, tmp_path):
    def styled_cell(style: int, number: float) -> RawCell:
        return RawCell(f's="{style}"><v>{number}</v>')

    content = workbook(
        ["Seen.on", "days", "share", "flag", "tie", "blank", "zip"],
        [
            styled_cell(1, 45658.5),
            styled_cell(3, 2),
            0.5,
            True,
            styled_cell(1, 45658),
            "NA",
            979,
        ],
        [styled_cell(2, 45659), 1e3, 2, False, "x", RawCell('t="e"><v>#N/A</v>'), 802],
        ["soon", "7", None, "NULL"],
    )
    files = [
        landed(1, "../visits", "xlsx", content),
        landed(2, "other", "xlsx", b"<html>"),
    ]
    output_dir = str(tmp_path / "out")
    noon = datetime(2025, 1, 1, 12)
    midnight = datetime(2025, 1, 2)
    declared_types = {"../visits": {"zip": "string"}}
    assert_same_rows(
        jobs.workbook_type_inference(
            spark,
            write_tables(tmp_path, landed_files=files),
            output_dir,
            None,
            declared_types,
        ),
        [
            ("../visits", "seen.on", "timestamp_ntz", 2, 1, None, None, noon, midnight),
            ("../visits", "days", "bigint", 2, 1, 2.0, 1000.0, None, None),
            ("../visits", "share", "double", 2, 0, 0.5, 2.0, None, None),
            ("../visits", "flag", "boolean", 2, 0, None, None, None, None),
            ("../visits", "tie", "string", 1, 1, None, None, None, None),
            ("../visits", "blank", "string", 0, 0, None, None, None, None),
            ("../visits", "zip", "bigint", 2, 0, 802.0, 979.0, None, None),
        ],
    )
    stored = open_folder(spark, output_dir, "typed_workbooks").current()
    assert_same_rows(
        stored.read(inference.table_name("../visits")).select(
            "`seen.on`", "days", "flag", "tie", "zip"
        ),
        [
            (noon, 2, True, "2025-01-01 00:00:00", "979"),
            (midnight, 1000, False, "x", "802"),
            (None, 7, None, None, None),
        ],
    )
    assert_same_rows(
        stored.read(inference.QUARANTINE_TABLE),
        [("../visits", 1, 4, "seen.on", "soon")],
    )


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 'five' AS n_detained").write.parquet(
        str(tmp_path / "facility_population.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="detention_facility_code is missing; n_detained is string, not bigint",
    ):
        read_table(spark, str(tmp_path), "facility_population")


def test_stay_reconciliation_reports_first_discrepancy(spark, tmp_path):
    jan_1, jan_2, jan_3 = (datetime(2025, 1, day) for day in (1, 2, 3))
    stays = workbook(
        [
            "stay_id",
            "stay_book_in_date_time",
            "stay_book_out_date_time",
            "likely_duplicate",
        ],
        ["agrees", 45658, 45660, False],
        ["both open", 45658, None, False],
        ["late start", 45659, 45660, False],
        ["open", 45658, None, False],
        ["alone", None, None, False],
        ["flagged", 45658, 45659, True],
    )
    spans = [
        ("agrees", 1, 24),
        ("agrees", 2, 24),
        ("both open", 1, None),
        ("late start", 1, 24),
        ("open", 1, 24),
    ]
    stints = [
        stint("s", f"2025-01-0{day}", hours, stay_id=stay)
        for stay, day, hours in [*spans, ("flagged", 1, 24)]
    ]
    files = [landed(file_id, "detention_stays", "xlsx", stays) for file_id in (1, 2)]
    assert_same_rows(
        stay_reconciliation(
            spark, write_tables(tmp_path, landed_files=files, detention_stints=stints)
        ),
        [
            ("late start", "start_differs", jan_2, jan_1, jan_3, jan_2),
            ("open", "end_differs", jan_1, jan_1, None, jan_2),
            ("alone", "no_stints", None, None, None, None),
            ("flagged", "no_stay", None, jan_1, None, jan_2),
        ],
    )


def test_address_review_compares_landed_addresses_with_accepted_research(
    spark, tmp_path
):
    header = "holdroom_detention_facility_code,address,address_city,address_state,address_zip,source"
    records = [
        "A,1  elm st ,Port,QA,979,x | y",
        "A,1 Elm St,PORT,QA,00979,y",
        "A,2 Oak Rd,Port,QA,00979,NA",
        "B,3 Ash Way,Port,QA,11111,z|",
        "C,4 Fir Ln,Port,QA,11111,",
        "C,5 Fir Ln,Port,QA,11111,",
        "D,,Port,QA,11111,x",
        ",6 Yew Ct,Port,QA,11111,x",
    ]
    accepted = dict(
        zip(header.split(","), ["A", "1 Elm St", "Port", "QA", "00979", "old"])
    )
    files = [
        landed(1, "holdroom_research", "csv", "\n".join([header, *records]).encode())
    ]
    folder = write_tables(
        tmp_path,
        holdroom_research=[accepted, accepted | {"address": "9 Old"}],
        landed_files=files,
    )
    assert_same_rows(
        research_address_review(spark, folder),
        [
            ("A", "1 ELM ST, PORT, QA 00979", 2, 2, "confirms"),
            ("A", "2 OAK RD, PORT, QA 00979", 1, 0, "contradicts"),
            ("B", "3 ASH WAY, PORT, QA 11111", 1, 1, "new"),
            ("C", "4 FIR LN, PORT, QA 11111", 1, 0, "disputed"),
            ("C", "5 FIR LN, PORT, QA 11111", 1, 0, "disputed"),
        ],
    )


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    return [
        (file, read_landed_file(file))
        for file in read_source_rows(sample_dir, "landed_files")
    ]


def cast_value(value, dtype: str):
    if value in (None, "", "NA", "N/A", "NULL", "nan"):
        return None
    if dtype == "timestamp_ntz" and isinstance(value, float):
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
    try:
        converters = {
            "timestamp_ntz": datetime.fromisoformat,
            "int": int,
            "binary": lambda data: data.hex().upper(),
        }
        return converters[dtype](value) if dtype in converters else value
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("job", "dataset", "first_number"),
    [
        (jobs.stay_workbook_ingest, "detention_stays", 2),
        (jobs.research_csv_ingest, "holdroom_research", 1),
        (jobs.office_feather_ingest, "office_snapshots", 1),
    ],
)
def test_sample_file_ingest_matches_reference_reader(
    spark, sample_dir, sample_files, job, dataset, first_number
):
    expected = []
    for file, rows in sample_files:
        if rows and file["dataset"] == dataset:
            for row_number, row in enumerate(rows[1:], first_number):
                cells = dict(zip((str(name).lower() for name in rows[0]), row))
                values = (
                    cast_value(cells.get(name), dtype)
                    for name, dtype in SCHEMAS[dataset].columns.items()
                )
                expected.append((file["file_id"], row_number, *values))
    assert_same_rows(job(spark, sample_dir), expected)


def test_manifest_reports_status_and_row_count_for_sample_files(
    spark, sample_dir, sample_files
):
    expected = []
    for file, rows in sample_files:
        error_status = "missing" if file["content"] is None else "failed"
        expected.append(
            (file["file_id"], "loaded", len(rows) - 1)
            if rows
            else (file["file_id"], error_status, None)
        )
    assert_same_rows(
        jobs.manifest_ingest(spark, sample_dir).select(
            "file_id", "status", "row_count"
        ),
        expected,
    )


def test_schema_drift(spark, sample_files, tmp_path):
    bad_header_file = landed(
        -1, "facility_population", "csv", b",N_Detained ,n_detained,new\n"
    )
    files = [*sample_files, (bad_header_file, read_landed_file(bad_header_file))]
    column_occurrences = defaultdict(list)
    loaded_counts = defaultdict(int)
    for file, rows in files:
        loaded_counts[file["dataset"]] += bool(rows)
        names = [(name or "").lower().strip() for name in rows[0]] if rows else []
        for name in set(names) - {""}:
            column_occurrences[file["dataset"], name].append(
                (names.index(name) + 1, file["landed_at"])
            )
    expected = [
        (
            dataset,
            name,
            len(seen),
            loaded_counts[dataset] - len(seen),
            min(seen)[0],
            max(seen)[0],
            min(ts for _, ts in seen),
        )
        for (dataset, name), seen in column_occurrences.items()
    ]
    folder = write_tables(tmp_path, landed_files=[file for file, _ in files])
    assert_same_rows(jobs.landed_schema_drift(spark, folder), expected)
