"""Read source manifests, which specify the path and read options for each of the mart's sources.

A manifest is a JSON object with one entry per source. An entry is a path or an object with the fields of ``Location``::

    {
        "detention_stints": {"path": "downloads/Stints (May).XLSX", "columns": {"departed_date": "date"}},
        "holdroom_research": "s3a://newsroom/research.csv",
        "offices": {"path": "/data/out/office_directory", "format": "directory"}
    }

Relative paths resolve against the manifest's directory. The format is inferred from the extension, defaulting to Parquet.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.ingest.loading import decode_dataset
from custodymart.sources.schemas import SCHEMAS, SchemaError
from custodymart.sources.store import VersionedFolder
from custodymart.sources.tables import FORMATS, Location, read_source

# Two additional formats: "directory" reads the flat copy of the latest office directory published in a folder, and
# "landed" reads the workbooks for the source's dataset from a Parquet table of landed files.
PUBLISHED_DIRECTORY = "directory"
LANDED_WORKBOOKS = "landed"


def read_manifest(
    spark: SparkSession, manifest_file: str | None
) -> dict[str, Location]:
    """Return the location of each source listed in ``manifest_file``, or an empty dict if no file is given."""
    if manifest_file is None:
        return {}
    entries = json.loads(spark.read.text(manifest_file, wholetext=True).first().value)
    if unknown_sources := sorted(entries.keys() - SCHEMAS.keys()):
        raise SchemaError(
            f"{manifest_file} names unknown sources: {', '.join(unknown_sources)}"
        )

    def parse_location(entry: str | dict) -> Location:
        fields = {"path": entry} if isinstance(entry, str) else entry
        path = (
            fields["path"]
            if ":/" in fields["path"]
            else posixpath.join(posixpath.dirname(manifest_file), fields["path"])
        )
        extension = path.rpartition(".")[2].lower()
        return Location(
            **{
                "format": extension if extension in FORMATS else "parquet",
                **fields,
                "path": path,
            }
        )

    return {source: parse_location(entry) for source, entry in entries.items()}


def read_manifest_entry(
    spark: SparkSession, source: str, location: Location
) -> DataFrame:
    if location.format == LANDED_WORKBOOKS:
        landed_files = read_source(
            spark, "landed_files", Location(location.path, "parquet")
        )
        return (
            decode_dataset(landed_files, source, "xlsx")
            .typed_rows(source)
            .withColumnRenamed("row_no", "sheet_row")
        )
    if location.format == PUBLISHED_DIRECTORY:
        return SCHEMAS[source].check(
            VersionedFolder(spark, location.path).current().read("parquet"),
            location.path,
        )
    return read_source(spark, source, location)
