"""Bulk-load landed XLSX, CSV and Feather files into DataFrames.

The input is a DataFrame with one file per row (the ``landed_files`` schema); :func:`read_binary_files` builds
one from a directory. Each file is decoded by one task, in a single pass that emits its data rows and a status row.
An unreadable file produces only a status row with the error and does not affect other files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from custodymart import filesystem
from custodymart.functions import ColumnOrName, named
from custodymart.operators.relational import spread, union_by_name
from custodymart.session import prefer_small_batches, new_scratch_path
from custodymart.sources import decoders
from custodymart.sources.cells import MISSING_TOKENS, cast_text_columns
from custodymart.sources.schemas import SCHEMAS, Schema

# Pickle the decoders module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoders)

LINEAGE_COLUMNS = ("file_id", "row_no")
FILE_STATUS_TARGET = "receipts"
UNDECLARED = "undeclared"


@dataclass(frozen=True)
class DecodedFiles:
    """Data rows and status rows decoded from a set of files. The ``target`` column names each row's target table."""

    decoded: DataFrame
    schemas: Mapping[str, Schema]

    def staged(self) -> DecodedFiles:
        """Materialize the decoded rows as Parquet so that each file is decoded only once across multiple actions."""
        spark = self.decoded.sparkSession
        staging_dir = new_scratch_path(spark)
        self.decoded.write.partitionBy("target").parquet(staging_dir)
        return replace(
            self, decoded=spark.read.schema(self.decoded.schema).parquet(staging_dir)
        )

    def of_files(self, file_ids: DataFrame) -> DecodedFiles:
        """Filter the data rows and status rows to the given file IDs."""
        return replace(
            self, decoded=self.decoded.join(file_ids, "file_id", "left_semi")
        )

    def receipts(self) -> DataFrame:
        """Return one status row per file: ``loaded`` with the header and row count, or another status with an error."""
        typed_list_columns = (name for name, _ in decoders.TYPED_LIST_COLUMNS.values())
        return self._rows_for(FILE_STATUS_TARGET).drop(
            "row_no", "cells", "other_cells", *typed_list_columns, "target"
        )

    def problem(self) -> str | None:
        """Return an error summary for the files that could not be fully read, or ``None`` if all were loaded."""
        unreadable_files = self.receipts().where(F.col("status") != "loaded")
        count, sample_error = unreadable_files.agg(
            F.count("*"), F.min(F.concat_ws(": ", "file_name", "error"))
        ).first()
        return f"{count} unreadable file(s), such as {sample_error}" if count else None

    def text_rows(self, dataset: str) -> DataFrame:
        """Return ``file_id``, ``row_no`` and the dataset's declared columns as raw strings."""
        column_names = self.schemas[dataset].columns
        text_cols = (
            F.col("cells")[index].cast("string").alias(name)
            for index, name in enumerate(column_names)
        )
        return self._rows_for(dataset).select(*LINEAGE_COLUMNS, *text_cols)

    def typed_rows(
        self,
        dataset: str,
        other_columns: Iterable[str] = (),
        origin: Iterable[ColumnOrName] = LINEAGE_COLUMNS,
    ) -> DataFrame:
        """Return the ``origin`` columns, the declared columns cast to their types, and ``other_columns`` as strings."""
        declared_types = self.schemas[dataset].columns
        cells = {
            name: F.col("cells")[index] for index, name in enumerate(declared_types)
        }
        cells |= {name: F.col("other_cells")[name] for name in other_columns}
        cast_types = {
            name: declared_types.get(name, "string")
            for name in cells
            if declared_types.get(name) != "binary"
        }
        raw_cols = {
            name: cell.cast("string") if name in cast_types else cell
            for name, cell in cells.items()
        }
        source_struct = F.struct(
            "file_format", *(name for name, _ in decoders.TYPED_LIST_COLUMNS.values())
        ).alias("_source")
        raw_df = self._rows_for(dataset).select(
            *origin, source_struct, *named(raw_cols)
        )
        coalesced_cols = {
            name: F.coalesce(F.col("_source")[list_column][index], F.col(f"`{name}`"))
            for dtype, (list_column, _) in decoders.TYPED_LIST_COLUMNS.items()
            for index, name in enumerate(
                name for name in declared_types if declared_types[name] == dtype
            )
        }
        return (
            cast_text_columns(raw_df, cast_types, F.col("_source.file_format"))
            .withColumns(coalesced_cols)
            .drop("_source")
        )

    def unfit_cells(self, dataset: str) -> dict[str, int]:
        """Count the values that fail to cast in each declared column, omitting columns with no failures."""
        column_names = self.schemas[dataset].columns
        presence_checks = (
            ~F.col("_cells")[index].cast("string").isin(*MISSING_TOKENS)
            for index in range(len(column_names))
        )
        typed_df = self.typed_rows(dataset, origin=[F.col("cells").alias("_cells")])
        counts = typed_df.agg(
            *(
                F.count_if(is_present & F.isnull(f"`{name}`"))
                for name, is_present in zip(column_names, presence_checks)
            )
        ).first()
        return {name: count for name, count in zip(column_names, counts) if count}

    def undeclared_rows(self) -> DataFrame:
        """Return the rows of datasets with no declared schema, as maps from column name to raw bytes."""
        return self._rows_for(UNDECLARED).select(
            "dataset", *LINEAGE_COLUMNS, F.col("other_cells").alias("cells")
        )

    def _rows_for(self, target: str) -> DataFrame:
        return self.decoded.where(F.col("target") == target)


def decode_files(
    files: DataFrame,
    schemas: Mapping[str, Schema] = SCHEMAS,
    rules: decoders.DecodeOptions = decoders.DecodeOptions(),
    in_place: bool = False,
) -> DecodedFiles:
    """Decode each file according to its format. Columns are matched by header name, ignoring order and case.

    Small inputs are first repartitioned across the available cores, unless ``in_place`` is set.
    """
    prefer_small_batches(files.sparkSession)
    columns_by_dataset = {
        dataset: schema.columns for dataset, schema in schemas.items()
    }
    files = files.select(*SCHEMAS["landed_files"].columns)
    decoded_df = (files if in_place else spread(files)).mapInArrow(
        partial(decoders.decode_batches, declared=columns_by_dataset, rules=rules),
        from_arrow_schema(decoders.DECODED_SCHEMA, prefer_timestamp_ntz=True),
    )
    target = F.when(F.isnotnull("status"), FILE_STATUS_TARGET).otherwise(
        target_table_for_dataset(schemas)
    )
    return DecodedFiles(decoded_df.withColumn("target", target), schemas)


def target_table_for_dataset(schemas: Mapping[str, Schema] = SCHEMAS) -> Column:
    """Return the target table for each row's dataset. Only declared dataset names are used as directory names."""
    return F.when(F.col("dataset").isin(list(schemas)), F.col("dataset")).otherwise(
        UNDECLARED
    )


def filter_landed_files(
    landed_files: DataFrame, dataset: str, file_format: str
) -> DataFrame:
    """Filter landed files by dataset and file format."""
    return landed_files.where(
        (F.col("dataset") == dataset) & (F.col("file_format") == file_format)
    )


def read_binary_files(
    spark: SparkSession, path: str, dataset: str, file_format: str
) -> DataFrame:
    """Read the file at ``path``, or all files under it with the format's extension (case-insensitive).

    Each ``file_id`` is a hash of the file's path.
    """
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in file_format)
    glob_filter = f"*.{extension_glob}" if filesystem.is_directory(spark, path) else "*"
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    # Spark lists zero-byte files, but the scan returns no rows for them.
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    empty_files = listed_files.join(
        files.select(F.input_file_name().alias("path")), "path", "left_anti"
    )
    return union_by_name([files, empty_files.withColumn("content", F.lit(b""))]).select(
        F.xxhash64("path").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("path").alias("file_name"),
        F.lit(file_format).alias("file_format"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )
