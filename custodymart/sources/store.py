"""Versioned output directories with atomic publishing, so that readers never see a partial write.

Files are never overwritten. Each run writes Parquet tables to a new directory and then creates a
single marker file, which publishes all of them atomically::

    <root>/v0000000006-1c9e44ab/fact_stints/part-...      superseded
    <root>/v0000000006-1c9e44ab/_PUBLISHED
    <root>/v0000000007-9b02d7f3/fact_stints/part-...      current
    <root>/v0000000007-9b02d7f3/_PUBLISHED
    <root>/v0000000008-57aa30c1/fact_stints/part-...      in progress or abandoned; ignored by readers
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custodymart import filesystem
from custodymart.operators.relational import empty_table, union_by_name
from custodymart.session import run_in_parallel, resolve_output_dir

PUBLISHED_MARKER = "_PUBLISHED"
SUCCESS_MARKER = "_SUCCESS"
# A compacted table <table>_since_<n> holds the rows appended to <table> from version n through its own version.
SINCE_PREFIX = "_since_"


@dataclass(frozen=True)
class Version:
    """A set of tables that are published atomically."""

    spark: SparkSession
    path: str
    number: int

    @contextmanager
    def new_table(self, table: str) -> Iterator[str]:
        """Yield an unused output directory for ``table``, and write its success marker if the block succeeds."""
        table_dir = f"{self.path}/{table}"
        if filesystem.exists(self.spark, table_dir):
            # An interrupted write left files here. They have no success marker, so they are never read.
            table_dir = f"{table_dir}.{_random_suffix()}"
        yield table_dir
        filesystem.touch(self.spark, f"{table_dir}/{SUCCESS_MARKER}")

    def write(
        self, table: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table. Compression defaults to the session's codec."""
        with self.new_table(table) as table_dir:
            df.write.parquet(table_dir, compression=compression)
        return self.spark.read.schema(df.schema).parquet(table_dir)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables in parallel and return the stored tables by name."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, lambda table: self.write(table, tables[table]), tables
                ),
            )
        )

    def folder_of(self, table: str) -> str | None:
        """Return the directory of ``table``, or None if it has no completed write."""
        completed_dirs = filesystem.glob_parent_names(
            self.spark, f"{self.path}/{table}{{,.*}}/{SUCCESS_MARKER}"
        )
        return f"{self.path}/{completed_dirs[0]}" if completed_dirs else None

    def read(self, table: str) -> DataFrame:
        table_dir = self.folder_of(table)
        if table_dir is None:
            raise FileNotFoundError(f"{self.path} has no table {table}")
        return self.spark.read.parquet(table_dir)

    def publish(self) -> None:
        filesystem.touch(self.spark, f"{self.path}/{PUBLISHED_MARKER}")


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def published(self, version_number: int | None = None) -> list[Version]:
        """List published versions, oldest first, optionally filtered by number. Retries are deduplicated by number."""
        pattern = "v[0-9]*" if version_number is None else f"v{version_number:010d}-*"
        names = filesystem.glob_parent_names(
            self.spark, f"{self.root}/{pattern}/{PUBLISHED_MARKER}"
        )
        return list(
            {version.number: version for version in map(self._version, names)}.values()
        )

    def begun(self) -> list[Version]:
        """List all versions that have a directory (published, in progress or abandoned), oldest first."""
        return list(
            map(
                self._version,
                filesystem.glob_names(self.spark, f"{self.root}/v{'[0-9]' * 10}-*"),
            )
        )

    def _version(self, name: str) -> Version:
        return Version(
            self.spark, f"{self.root}/{name}", int(name[1:].partition("-")[0])
        )

    def current(self) -> Version:
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return versions[-1]

    def begin(
        self, version_number: int | None = None, name: str | None = None
    ) -> Version:
        """Return an unpublished version, which defaults to the next version number.

        Repeated calls with the same ``name`` return the same directory until it is published, which
        lets a restarted job reuse the tables that it has already written.
        """
        if version_number is None:
            version_number = (
                max((version.number for version in self.published()), default=0) + 1
            )
        return Version(
            self.spark,
            f"{self.root}/v{version_number:010d}-{name or _random_suffix()}",
            version_number,
        )

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[Version]:
        """Begin a version, and publish it if the block succeeds."""
        version = self.begin(version_number)
        yield version
        version.publish()

    def read_appended(
        self, table: str, schema: str | None = None, before: int | None = None
    ) -> DataFrame:
        """Read an append-only table across versions, optionally only those numbered below ``before``.

        If no version has the table yet, return an empty DataFrame when ``schema`` is given, and raise otherwise.
        """
        if before is None:
            before = (
                max((version.number for version in self.published()), default=-1) + 1
            )
        if paths := self._appended_folders(table, 0, before)[0]:
            return self.spark.read.load(paths, "parquet", schema)
        if schema is None:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        return empty_table(self.spark, schema)

    def compact(
        self,
        version: Version,
        table: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        since: int = 0,
    ) -> None:
        """Compact rows appended from version ``since`` on into the published ``version``, applying ``merge`` if set."""
        paths, since = self._appended_folders(table, since, version.number + 1)
        if len(paths) > 1:
            df = self.spark.read.parquet(*paths)
            version.write(f"{table}{SINCE_PREFIX}{since}", merge(df) if merge else df)

    def _appended_folders(
        self, table: str, since: int, before: int
    ) -> tuple[list[str], int]:
        """Return the table's paths and first version covered, scanning back from ``before`` and using compactions."""
        paths = []
        while before > since:
            before -= 1
            for version in self.published(before):
                compacted_names = filesystem.glob_parent_names(
                    self.spark,
                    f"{version.path}/{table}{SINCE_PREFIX}*/{SUCCESS_MARKER}",
                )
                before = min(
                    [
                        before,
                        *(
                            int(
                                name.removeprefix(table + SINCE_PREFIX).partition(".")[
                                    0
                                ]
                            )
                            for name in compacted_names
                        ),
                    ]
                )
                paths.append(
                    version.folder_of(
                        f"{table}{SINCE_PREFIX}{before}" if compacted_names else table
                    )
                )
        return [path for path in paths if path], before


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the date column ``month`` and updated by overwriting individual partitions.

    A version holds only the partitions it overwrote. Each partition is read from the latest version that has it.
    """

    folder: VersionedFolder
    table: str
    month: str

    def months_in(self, df: DataFrame) -> list[date]:
        """Return the sorted distinct months in ``df``. Their cardinality is low, so they are safe to collect."""
        return sorted(month for (month,) in df.select(self.month).distinct().collect())

    def replace_months(self, df: DataFrame, months: Iterable[date] = ()) -> DataFrame:
        """Overwrite the partitions present in ``df``, truncate any others in ``months``, and return the full table."""
        with self.folder.publishing() as version, version.new_table(self.table) as path:
            df.hint("rebalance", self.month).write.partitionBy(self.month).parquet(path)
            for month in months:
                filesystem.make_directory(version.spark, f"{path}/{self.month}={month}")
        return self.read(df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        spark = self.folder.spark
        version_dfs = [empty_table(spark, schema)]
        seen_partitions = set()
        for version in reversed(self.folder.published()):
            path = version.folder_of(self.table)
            if (
                partitions := set(
                    filesystem.glob_names(spark, f"{path}/{self.month}=*")
                )
                - seen_partitions
            ):
                reader = spark.read.schema(schema).option("basePath", path)
                version_dfs.append(
                    reader.parquet(
                        *(f"{path}/{partition}" for partition in sorted(partitions))
                    )
                )
                seen_partitions |= partitions
        return union_by_name(version_dfs)


def open_folder(spark: SparkSession, out_dir: str | None, name: str) -> VersionedFolder:
    """Return the versioned directory ``name`` under ``out_dir``, or under a new scratch directory if that is unset."""
    return VersionedFolder(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")


def overwrite_table(df: DataFrame, out_dir: str | None, table: str) -> DataFrame:
    """Overwrite the data and schema of ``table`` in ``out_dir``, and return the stored table.

    ``df`` may be derived from the table being overwritten.
    """
    with open_folder(df.sparkSession, out_dir, table).publishing() as version:
        return version.write(table, df)


def read_stored_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read the latest version of a table written by :func:`overwrite_table`."""
    return open_folder(spark, out_dir, table).current().read(table)


def _random_suffix() -> str:
    return uuid.uuid4().hex[:8]
