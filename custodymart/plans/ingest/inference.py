"""Infer schemas for workbooks that have none declared. Each column is typed by its most frequent cell kind."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.functions import named
from custodymart.functions.times import from_excel_serial
from custodymart.operators.relational import union_by_name
from custodymart.plans.ingest.loading import FILE_STATUS_TABLE
from custodymart.sources.cells import MISSING_TOKENS, cast_text_columns
from custodymart.sources.decoders import CELL_KINDS, DecodeOptions
from custodymart.sources.files import DecodedFiles, decode_files
from custodymart.sources.schemas import SchemaError
from custodymart.sources.store import Version
from custodymart.sources.tables import MAX_COLUMNS

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_cells"


def decode_workbooks(landed_files: DataFrame) -> DecodedFiles:
    """Decode the workbooks in ``landed_files`` without a schema, logging a warning if any are unreadable."""
    decoded = decode_files(
        landed_files.filter(F.col("file_format") == "xlsx"),
        {},
        DecodeOptions(mark_kinds=True),
    ).staged()
    if error_summary := decoded.problem():
        log.warning("Skipped %s", error_summary)
    return decoded


def column_types(decoded: DecodedFiles) -> DataFrame:
    """Infer ``data_type`` per dataset and column, with counts of matching and mismatched cells and min/max values.

    Ties are broken in the order text, number, time, boolean. Empty cells, errors and null tokens such as NA are ignored.
    """
    cells = decoded.undeclared_rows().select(
        "dataset", F.explode("cells").alias("column_name", "cell")
    )
    cells = cells.select(
        "dataset",
        "column_name",
        *named({"kind": _cell_kind(F.col("cell")), "text": _cell_text(F.col("cell"))}),
    )
    header_names = F.array_remove(
        F.transform("header", lambda name: F.lower(F.trim(name))), ""
    )
    columns = decoded.receipts().select(
        "dataset", F.explode(header_names).alias("column_name")
    )

    is_kind = {kind: F.col("kind") == prefix for kind, prefix in CELL_KINDS.items()}
    value = F.col("text").try_cast("double")
    number = F.when(is_kind["number"], value)
    time = F.when(is_kind["time"], from_excel_serial(value))
    is_long = F.isnotnull(F.col("text").try_cast("bigint")) | (
        (F.rint(value) == value) & (F.abs(value) < 2.0**63)
    )
    column_stats = union_by_name([cells.filter(F.isnotnull("text")), columns]).groupBy(
        "dataset", "column_name"
    )
    column_stats = column_stats.agg(
        *(F.count_if(condition).alias(kind) for kind, condition in is_kind.items()),
        F.bool_and(F.when(is_kind["number"], is_long)).alias("all_long"),
        *named({"min_number": F.min(number), "max_number": F.max(number)}),
        *named({"min_time": F.min(time), "max_time": F.max(time)}),
    )

    max_count = F.greatest(*CELL_KINDS)
    dominant_kind = F.coalesce(
        *(F.when(F.col(kind) == max_count, kind) for kind in CELL_KINDS)
    )
    numeric_type = F.when(F.col("all_long"), "bigint").otherwise("double")
    type_by_kind = {
        "text": "string",
        "number": numeric_type,
        "time": "timestamp_ntz",
        "boolean": "boolean",
    }
    return column_stats.select(
        "dataset",
        "column_name",
        F.coalesce(
            *(
                F.when(dominant_kind == kind, data_type)
                for kind, data_type in type_by_kind.items()
            )
        ).alias("data_type"),
        max_count.alias("typed_cells"),
        (sum(map(F.col, CELL_KINDS)) - max_count).alias("other_cells"),
        *(
            F.when(dominant_kind == kind, F.col(f"{bound}_{kind}")).alias(
                f"{bound}_{kind}"
            )
            for kind in ("number", "time")
            for bound in ("min", "max")
        ),
    )


def write_typed_tables(
    decoded: DecodedFiles,
    inferred_types: DataFrame,
    version: Version,
    declared: Mapping[str, Mapping[str, str]],
) -> None:
    """Write one table per dataset using ``inferred_types``. ``declared`` overrides types by dataset and column.

    Cells of a different kind are cast where possible and otherwise written to ``QUARANTINE_TABLE``.
    """
    type_rows = inferred_types.select("dataset", "column_name", "data_type").take(
        MAX_COLUMNS + 1
    )
    if len(type_rows) > MAX_COLUMNS:
        raise SchemaError("The workbooks do not share headers")
    schemas: defaultdict[str, dict[str, str]] = defaultdict(dict)
    for dataset, column, data_type in sorted(type_rows):
        schemas[dataset][column] = declared.get(dataset, {}).get(column, data_type)

    tables = {FILE_STATUS_TABLE: decoded.receipts()}
    quarantine_dfs = []
    for dataset, schema in schemas.items():
        dataset_df = decoded.undeclared_rows().filter(F.col("dataset") == dataset)
        tables[table_name(dataset)], invalid_cells = _cast_columns(dataset_df, schema)
        quarantine_dfs.append(invalid_cells)
    version.write_all(
        tables
        | ({QUARANTINE_TABLE: union_by_name(quarantine_dfs)} if quarantine_dfs else {})
    )


def table_name(dataset: str) -> str:
    """Return a dataset's raw table name. Dataset names come from the data, so special characters are hex-escaped."""
    return "raw_" + "".join(
        c if c.isascii() and c.isalnum() or c == "_" else f"-{ord(c):x}-"
        for c in dataset
    )


def _cell_kind(cell: Column) -> Column:
    return F.left(cell.cast("string"), F.lit(1))


def _cell_text(cell: Column) -> Column:
    text = F.substr(cell.cast("string"), F.lit(2))
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _cast_columns(
    df: DataFrame, schema: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows and the cells that failed to cast. Uses positional aliases, as headers can be any text."""
    name_by_alias = {f"column_{index}": name for index, name in enumerate(schema)}
    text_df = df.withColumns(
        {
            alias: _cell_text(F.col("cells")[name])
            for alias, name in name_by_alias.items()
        }
    )
    typed_df = cast_text_columns(
        text_df,
        {alias: schema[name] for alias, name in name_by_alias.items()},
        F.lit("xlsx"),
    )

    def build_output_column(alias: str, name: str) -> Column:
        if schema[name] != "string":
            return F.col(alias)
        timestamp_text = from_excel_serial(F.col(alias).try_cast("double")).cast(
            "string"
        )
        return F.coalesce(
            F.when(
                _cell_kind(F.col("cells")[name]) == CELL_KINDS["time"], timestamp_text
            ),
            alias,
        )

    output_df = typed_df.select(
        *named({"_file_id": F.col("file_id"), "_sheet_row": F.col("row_no")}),
        *(
            build_output_column(alias, name).alias(name)
            for alias, name in name_by_alias.items()
        ),
    )
    null_column_names = F.array_compact(
        F.array(
            *(F.when(F.isnull(alias), name) for alias, name in name_by_alias.items())
        )
    )
    null_cells = typed_df.withColumn(
        "column_name", F.explode(null_column_names)
    ).select(
        "dataset",
        "file_id",
        "row_no",
        "column_name",
        _cell_text(F.col("cells")[F.col("column_name")]).alias("text"),
    )
    return output_df, null_cells.filter(F.isnotnull("text"))
