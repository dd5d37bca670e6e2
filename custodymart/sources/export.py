"""Export a table to multiple file formats that all round-trip to the same rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from custodymart import filesystem
from custodymart.operators.relational import drop_columns
from custodymart.session import run_in_parallel
from custodymart.sources.store import Version

EXPORT_FORMATS = ("parquet", "csv", "json")
EXPORT_MARKER = "_EXPORTED"

# RFC 4180 quoting with no whitespace trimming. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_flat_export(
    df: DataFrame, version: Version, formats: Sequence[str] = EXPORT_FORMATS
) -> dict[str, DataFrame]:
    """Write ``df`` without geometry columns to one directory per format under ``version``, and read each back.

    ``df`` is evaluated once per format, so pass a materialized table rather than an expensive plan.
    """
    flat_df = drop_columns(df, containing="geometry_")

    def export_format(file_format: str) -> DataFrame:
        with version.new_table(file_format) as table_dir:
            flat_df.write.save(
                table_dir, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
            )
        return read_export(version, file_format, flat_df.schema)

    return dict(zip(formats, run_in_parallel(df.sparkSession, export_format, formats)))


def replace_export(
    df: DataFrame, export_dir: str, formats: Sequence[str] = EXPORT_FORMATS
) -> dict[str, DataFrame]:
    """Overwrite ``<export_dir>/<format>``, so that external readers see each row once, and read each format back.

    The new export is staged and replaces the previous one only after every format has been written. The previous
    export is archived under ``<export_dir>/_replaced``. Directories not written by this function are never modified.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    existing_formats = [
        file_format
        for file_format in formats
        if filesystem.exists(spark, f"{export_dir}/{file_format}")
    ]
    for file_format in existing_formats:
        if not filesystem.exists(spark, f"{export_dir}/{file_format}/{EXPORT_MARKER}"):
            raise FileExistsError(
                f"{export_dir}/{file_format} is not an earlier export"
            )

    staging = Version(spark, f"{export_dir}/_drafts/{run_id}", 0)
    archive_dir = f"{export_dir}/_replaced/{run_id}"
    staged_dfs = write_flat_export(df, staging, formats)
    for file_format in formats:
        filesystem.touch(spark, f"{staging.path}/{file_format}/{EXPORT_MARKER}")
        if file_format in existing_formats:
            filesystem.make_directory(spark, archive_dir)
            filesystem.move(
                spark, f"{export_dir}/{file_format}", f"{archive_dir}/{file_format}"
            )
        filesystem.move(
            spark, f"{staging.path}/{file_format}", f"{export_dir}/{file_format}"
        )
    return {
        file_format: read_export(
            Version(spark, export_dir, 0), file_format, staged_dfs[file_format].schema
        )
        for file_format in formats
    }


def read_export(version: Version, file_format: str, schema: StructType) -> DataFrame:
    """Read one format of an export, failing on any record that does not match ``schema``."""
    options = {"mode": "FAILFAST"}
    if file_format == "csv":
        # By default Spark also reads "" as null. A random nullValue that matches no field preserves empty strings.
        options |= {**CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return version.spark.read.load(
        version.folder_of(file_format), file_format, schema, **options
    )
