"""Load decoded files into per-dataset tables and detect schema drift across file headers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.operators.joins import lookup_join
from custodymart.session import run_in_parallel
from custodymart.sources.decoders import DecodeOptions
from custodymart.sources.files import (
    UNDECLARED,
    DecodedFiles,
    decode_files,
    filter_landed_files,
    target_table_for_dataset,
)
from custodymart.sources.store import Version

log = logging.getLogger(__name__)

FILE_STATUS_TABLE = "file_receipts"


def decode_dataset(
    landed_files: DataFrame, dataset: str, file_format: str
) -> DecodedFiles:
    """Decode the files of the given dataset and format, logging a warning if any cannot be fully read."""
    decoded = decode_files(
        filter_landed_files(landed_files, dataset, file_format),
        rules=DecodeOptions(keep_before_cut=True),
    ).staged()
    if error_summary := decoded.problem():
        log.warning("%s: %s", dataset, error_summary)
    return decoded


def extract_stays(decoded: DecodedFiles) -> DataFrame:
    """Return the typed detention stays, each with its source workbook and sheet row number."""
    return decoded.typed_rows("detention_stays").withColumnRenamed(
        "row_no", "sheet_row"
    )


def write_datasets(decoded: DecodedFiles, version: Version) -> None:
    """Write one table per dataset that has a file in ``decoded``, which should already be staged."""

    def write_table(table: str) -> None:
        version.write(
            table,
            (
                decoded.undeclared_rows()
                if table == UNDECLARED
                else decoded.typed_rows(table)
            ),
        )

    # Safe to collect: there is at most one table name per declared schema.
    tables = [
        table
        for (table,) in decoded.receipts()
        .select(target_table_for_dataset())
        .distinct()
        .collect()
    ]
    run_in_parallel(version.spark, write_table, tables)


def detect_schema_drift(file_statuses: DataFrame) -> DataFrame:
    """Per dataset and column, count loaded files with and without it, and report its position range and first-seen time."""
    loaded_files = file_statuses.filter(F.col("status") == "loaded")
    header_names = F.transform("header", lambda name: F.lower(F.trim(name)))
    position = F.array_position("names", F.col("column_name")).cast("int")
    column_stats = (
        loaded_files.withColumn("names", header_names)
        .withColumn(
            "column_name", F.explode(F.array_remove(F.array_distinct("names"), ""))
        )
        .groupBy("dataset", "column_name")
        .agg(
            F.count("*").alias("files_with"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    file_counts = loaded_files.groupBy("dataset").agg(F.count("*").alias("files"))
    return lookup_join(column_stats, file_counts, ["dataset"]).select(
        "dataset",
        "column_name",
        "files_with",
        (F.col("files") - F.col("files_with")).alias("files_without"),
        "min_position",
        "max_position",
        "first_landed_at",
    )
