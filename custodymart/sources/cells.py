"""Cast CSV fields and spreadsheet cells from strings to their declared types. Invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.functions.times import (
    ISO_DATE,
    ISO_TIME,
    from_excel_serial,
    parse_timestamp,
)

# Common placeholders for missing values, whether entered manually or written by tools.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "nan")

# Stricter than Spark's cast, which also accepts strings such as "12d".
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
NON_FINITE_TOKENS = ("nan", "NaN", "inf", "Infinity", "-inf", "-Infinity")


def cast_text_columns(
    df: DataFrame, column_types: Mapping[str, str], file_format: Column
) -> DataFrame:
    """Cast each string column in ``column_types`` to its Spark type, using the rules for the row's file format.

    Feather has native nulls, so "NA" is kept as a literal string. Workbooks store timestamps as Excel serial
    dates; their text cells are entered manually and must be a full ISO date or timestamp, or a finite number.
    """
    text_cols = {name: F.col(f"`{name}`") for name in column_types}
    has_native_nulls = file_format == "feather"
    cleaned_cols = {
        name: F.when(
            has_native_nulls | ~text_cols[name].isin(*MISSING_TOKENS), text_cols[name]
        )
        for name in column_types
    }
    cast_types = {
        name: dtype for name, dtype in column_types.items() if dtype != "string"
    }
    number_cols = {
        f"_{name}_number": F.when(
            text_cols[name].rlike(NUMBER_PATTERN), text_cols[name].try_cast("double")
        )
        for name in cast_types
    }
    typed_cols = {
        name: _cast_cell(
            text_cols[name], F.col(number_col), dtype, in_workbook=file_format == "xlsx"
        )
        for (name, dtype), number_col in zip(cast_types.items(), number_cols)
    }
    # A single projection would parse each string several times and generate a method too large for the JVM to compile.
    return (
        df.withColumns(cleaned_cols)
        .withColumns(number_cols)
        .withColumns(typed_cols)
        .drop(*number_cols)
    )


def _cast_cell(text: Column, number: Column, dtype: str, in_workbook: Column) -> Column:
    if dtype == "double":
        return F.when(
            text.isin(*NON_FINITE_TOKENS) & ~in_workbook, text.try_cast(dtype)
        ).otherwise(number)
    if dtype in ("int", "bigint"):
        # Try casting the string directly first, since a double loses precision for large integers.
        return F.when(
            F.rint(number) == number,
            F.coalesce(text.try_cast(dtype), number.try_cast(dtype)),
        )
    if dtype in ("timestamp_ntz", "date"):
        iso_timestamp = parse_timestamp(
            text, [ISO_DATE if dtype == "date" else ISO_TIME]
        )
        workbook_timestamp = F.when(
            in_workbook, F.coalesce(from_excel_serial(number), iso_timestamp)
        )
        return workbook_timestamp.otherwise(parse_timestamp(text)).cast(dtype)
    return text.try_cast(dtype)
