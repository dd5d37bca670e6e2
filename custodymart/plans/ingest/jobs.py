"""Entry points for ingesting landed files.

Files are read from the ``landed_files`` table, or from the ``files_dir`` directory for jobs that accept it.
Alongside its output, each load job writes ``file_receipts``, which records every file's status and error message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.plans.ingest import inference
from custodymart.plans.ingest.loading import (
    FILE_STATUS_TABLE,
    decode_dataset,
    detect_schema_drift,
    extract_stays,
    write_datasets,
)
from custodymart.session import checkpointed
from custodymart.sources.files import DecodedFiles, decode_files, read_binary_files
from custodymart.sources.store import open_folder
from custodymart.sources.tables import read_table


def manifest_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every landed file into its dataset's table and return each file's load status."""
    decoded = decode_files(read_table(spark, data_dir, "landed_files")).staged()
    with open_folder(spark, out_dir, "landed").publishing() as version:
        write_datasets(decoded, version)
        file_statuses = version.write(FILE_STATUS_TABLE, decoded.receipts())
    return file_statuses.select(
        "file_id", "dataset", "file_name", "status", "row_count"
    )


def stay_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the first sheet of every workbook of detention stays into ``raw_detention_stays``."""
    decoded = _decode(spark, data_dir, files_dir, "detention_stays", "xlsx")
    return _store(extract_stays(decoded), decoded, out_dir, "raw_detention_stays")


def research_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load hand-edited CSV files of hold-room research, preserving quoted text and ZIP codes verbatim."""
    decoded = _decode(spark, data_dir, files_dir, "holdroom_research", "csv")
    research_df = decoded.typed_rows("holdroom_research").withColumnRenamed(
        "row_no", "record_no"
    )
    return _store(research_df, decoded, out_dir, "holdroom_research")


def office_feather_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load Feather snapshots of the office directory. Geometry is stored as bytes and returned as hex."""
    decoded = _decode(spark, data_dir, files_dir, "office_snapshots", "feather")
    snapshots_df = _store(
        decoded.typed_rows("office_snapshots"), decoded, out_dir, "office_snapshots"
    )
    return snapshots_df.withColumn(
        "geometry_office_hex", F.hex("geometry_office")
    ).drop("geometry_office")


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns present in the landed files to detect added, dropped and reordered columns."""
    return detect_schema_drift(
        checkpointed(
            decode_files(read_table(spark, data_dir, "landed_files")).receipts()
        )
    )


def workbook_type_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    declared: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Load workbooks without a schema into one table per dataset, and return the inferred column types.

    Files in ``files_dir`` form a single dataset, ``workbooks``. ``declared`` overrides types by dataset and column.
    """
    if files_dir:
        landed_files = read_binary_files(spark, files_dir, "workbooks", "xlsx")
    else:
        landed_files = read_table(spark, data_dir, "landed_files")
    decoded = inference.decode_workbooks(landed_files)
    with open_folder(spark, out_dir, "typed_workbooks").publishing() as version:
        inferred_types = version.write("column_types", inference.column_types(decoded))
        inference.write_typed_tables(decoded, inferred_types, version, declared or {})
    return inferred_types


def _decode(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None,
    dataset: str,
    file_format: str,
) -> DecodedFiles:
    if files_dir:
        return decode_dataset(
            read_binary_files(spark, files_dir, dataset, file_format),
            dataset,
            file_format,
        )
    return decode_dataset(
        read_table(spark, data_dir, "landed_files"), dataset, file_format
    )


def _store(
    df: DataFrame, decoded: DecodedFiles, out_dir: str | None, table: str
) -> DataFrame:
    with open_folder(df.sparkSession, out_dir, table).publishing() as version:
        return version.write_all({table: df, FILE_STATUS_TABLE: decoded.receipts()})[
            table
        ]
