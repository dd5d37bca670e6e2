"""Apply landed CSV corrections to the daily population table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE, HEAD_COUNT, REPORT_DATE
from custodymart.functions import is_true
from custodymart.functions.text import null_if_empty
from custodymart.functions.times import ISO_DATE, parse_timestamp
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import last_per_key, drop_missing, union_by_name
from custodymart.plans.ingest.loading import FILE_STATUS_TABLE, decode_dataset
from custodymart.plans.population.reports import deduplicate_daily_reports
from custodymart.sources.store import VersionedFolder

DAILY_POPULATION_TABLE = "daily_population"
QUARANTINE_TABLE = "quarantined_records"

# Provenance of a stored count, in order of precedence. All are null for original rows, which therefore rank lowest.
PROVENANCE_COLUMNS = ("landed_at", "file_id", "row_no")


def write_population(folder: VersionedFolder, population: DataFrame) -> None:
    """Write the published counts as the base table for corrections. Existing corrections keep precedence."""
    counts_df = deduplicate_daily_reports(population)
    if (
        folder.published()
        and "file_id"
        in (existing_df := folder.current().read(DAILY_POPULATION_TABLE)).columns
    ):
        counts_df = _select_latest_records(
            counts_df, drop_missing(existing_df, "file_id")
        )
    with folder.publishing() as version:
        version.write(DAILY_POPULATION_TABLE, counts_df)


def validate_corrections(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split string records into typed valid rows and unparsed invalid rows with their first failure ``reason``."""
    report_date = parse_timestamp(REPORT_DATE, [ISO_DATE]).cast("date")
    reason = (
        F.when(null_if_empty(FACILITY_CODE).isNull(), "no facility code")
        .when(report_date.isNull(), "the date is not a real YYYY-MM-DD")
        .when(
            ~is_true(F.col(HEAD_COUNT).rlike(r"\A[0-9]{1,18}\z")),
            "the count is not 1 to 18 digits",
        )
    )
    head_count = F.col(HEAD_COUNT).try_cast("long")
    valid_df = raw_df.filter(reason.isNull()).withColumns(
        {REPORT_DATE: report_date, HEAD_COUNT: head_count}
    )
    return valid_df, drop_missing(raw_df.withColumn("reason", reason), "reason")


def apply_corrections(folder: VersionedFolder, landed_files: DataFrame) -> DataFrame:
    """Upsert the population CSV files in ``landed_files`` into the stored table and return it.

    The most recently landed record takes precedence, so the upsert is idempotent and order-independent.
    Quarantined records and file statuses are published in the same version as the table.
    """
    decoded = decode_dataset(landed_files, "facility_population", "csv")
    file_metadata_df = decoded.receipts().select("file_id", "file_name", "landed_at")
    valid_df, invalid_df = validate_corrections(
        lookup_join(
            decoded.text_rows("facility_population"), file_metadata_df, ["file_id"]
        )
    )
    merged_df = _select_latest_records(
        folder.current().read(DAILY_POPULATION_TABLE), valid_df
    )
    with folder.publishing() as version:
        tables = version.write_all(
            {
                DAILY_POPULATION_TABLE: merged_df,
                QUARANTINE_TABLE: invalid_df,
                FILE_STATUS_TABLE: decoded.receipts(),
            }
        )
    return tables[DAILY_POPULATION_TABLE]


def _select_latest_records(*dfs: DataFrame) -> DataFrame:
    return last_per_key(
        union_by_name(dfs),
        [FACILITY_CODE, REPORT_DATE],
        [*PROVENANCE_COLUMNS, HEAD_COUNT],
    )
