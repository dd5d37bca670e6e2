"""Read source tables by name in any supported format. Readers raise or warn instead of silently dropping rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart import filesystem
from custodymart.session import run_in_parallel
from custodymart.sources.cells import cast_text_columns
from custodymart.sources.decoders import DecodeOptions
from custodymart.sources.files import decode_files, read_binary_files
from custodymart.sources.schemas import SCHEMAS, Schema, SchemaError

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "xlsx", "feather")

# Excel's column limit per worksheet.
MAX_COLUMNS = 16_384


@dataclass(frozen=True)
class Location:
    """The path, format and read options of a source file or directory.

    ``columns`` declares the Spark types of additional columns. ``multi_line`` overrides the source schema's
    setting for whether CSV records may span lines. With ``skip_unreadable``, a corrupt workbook or Feather file
    is logged and skipped instead of failing the read.
    """

    path: str
    format: str
    columns: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool | None = None
    skip_unreadable: bool = False


def find_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of ``<name>.parquet``, ``.csv``, ``.xlsx`` or ``.feather`` in ``data_dir``."""
    for extension in FORMATS:
        if filesystem.exists(spark, path := f"{data_dir}/{name}.{extension}"):
            return Location(path, extension)
    raise FileNotFoundError(f"{data_dir} has no source table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from an input directory."""
    return read_source(spark, name, find_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables in parallel and return them in the order given."""
    return run_in_parallel(spark, lambda name: read_table(spark, data_dir, name), names)


def read_source(spark: SparkSession, name: str, location: Location) -> DataFrame:
    """Read the source ``name`` from ``location`` and validate its schema. Undeclared columns are preserved."""
    extra_columns = {
        column.strip().lower(): dtype.lower()
        for column, dtype in location.columns.items()
    }
    schema = replace(SCHEMAS[name], columns=SCHEMAS[name].columns | extra_columns)
    if location.format == "parquet":
        df = spark.read.parquet(location.path)
    elif location.format == "csv":
        multi_line = (
            schema.multi_line if location.multi_line is None else location.multi_line
        )
        df = scan_csv(spark, location.path, schema, multi_line)
    elif location.format in FORMATS:
        df = scan_whole_files(spark, location, name, schema)
    else:
        raise SchemaError(
            f"{location.path}: the format {location.format!r} is not one of {', '.join(FORMATS)}"
        )
    return schema.check(df, location.path)


def scan_csv(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Read CSV files of any size with a common header, using Spark's native reader.

    Quoted commas and doubled quotes are supported and values are not trimmed. By default each line is a record, so
    files are splittable across tasks; with ``multi_line``, records may span lines and each file is read by one task.
    The read fails on a mismatched header, a wrong field count, or an unclosed quote that would consume later records.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    if multi_line:
        _require_closed_quotes(spark, path)
        strict_options["unescapedQuoteHandling"] = "RAISE_ERROR"
    raw_df = spark.read.options(**strict_options).csv(
        path, header=True, multiLine=multi_line, escape='"'
    )
    column_types = {
        column: schema.columns.get(column, "string")
        for column in map(str.lower, raw_df.columns)
    }
    return cast_text_columns(raw_df.toDF(*column_types), column_types, F.lit("csv"))


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise on unbalanced quotes. Spark would otherwise read all records up to EOF as a single quoted field."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    quote_counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if malformed_file := quote_counts_df.filter(
        F.col("quotes").bitwiseAND(1) == 1
    ).first():
        raise OSError(f"{malformed_file.file_path}: a quote is never closed")


def scan_whole_files(
    spark: SparkSession, location: Location, name: str, schema: Schema
) -> DataFrame:
    """Read non-splittable files (workbooks or Feather), one file per task.

    Boolean columns accept booleans, 0 or 1, or text such as TRUE. Timezone-aware timestamps are converted to UTC.
    Cells that cannot be cast to their column's type become null, and their count is logged as a warning.
    """
    files_df = read_binary_files(spark, location.path, name, location.format)
    decoded = decode_files(
        files_df, {name: schema}, DecodeOptions(any_flags=True), in_place=True
    ).staged()
    if decode_error := decoded.problem():
        if not location.skip_unreadable:
            raise OSError(f"{location.path} has {decode_error}")
        log.warning("%s: skipped %s", location.path, decode_error)
    if cast_failures := decoded.unfit_cells(name):
        log.warning(
            "%s: cells that do not fit their column's type were read as null: %s",
            location.path,
            cast_failures,
        )

    headers_df = (
        decoded.receipts()
        .select(F.explode("header").alias("name"))
        .select(F.lower(F.trim("name")))
    )
    actual_columns = {
        column for (column,) in headers_df.distinct().take(MAX_COLUMNS + 1)
    }
    if len(actual_columns) > MAX_COLUMNS:
        raise SchemaError(f"{location.path}: the files do not share a header")
    declared_columns = schema.columns.keys()
    return decoded.typed_rows(
        name, sorted(actual_columns - declared_columns - {""}), origin=()
    ).drop(*(declared_columns - actual_columns))
