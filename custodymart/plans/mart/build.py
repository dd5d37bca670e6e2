"""Rebuild, publish and query the mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart import filesystem
from custodymart.operators.relational import tagged_union
from custodymart.plans.mart.derived import (
    build_facility_profiles,
    build_hold_room_profiles,
    sort_for_report,
    stint_facts,
)
from custodymart.plans.mart.lookups import with_office_id, with_research_id
from custodymart.plans.mart.manifest import LANDED_WORKBOOKS, read_manifest_entry
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import run_in_parallel
from custodymart.sources.schemas import SchemaError
from custodymart.sources.store import Version, VersionedFolder
from custodymart.sources.tables import Location, find_table

log = logging.getLogger(__name__)

SourceLoader = Callable[[], DataFrame]

# Maps each loaded table to its source dataset.
LOADED_TABLES = {
    "raw_arrests": "arrests",
    "raw_detainers": "detainers",
    "raw_detention_stays": "detention_stays",
    "raw_detention_stints": "detention_stints",
    "raw_facility_population": "facility_population",
    "ref_holdroom_research": "holdroom_research",
    "ref_holdroom_office_xwalk": "holdroom_office_xwalk",
    "ref_ncic_offense_codes": "offense_codes",
    "dim_ice_offices": "offices",
}
KEYED_SOURCES = {"holdroom_research": with_research_id, "offices": with_office_id}

# Maps each derived table to the loaded tables it depends on.
DERIVED_TABLES = {
    "fact_stints": ("raw_detention_stints",),
    "dim_detention_facilities": ("raw_detention_stints", "raw_facility_population"),
    "dim_hold_rooms": (
        "raw_detention_stints",
        "ref_holdroom_research",
        "ref_holdroom_office_xwalk",
        "dim_ice_offices",
    ),
}

TABLES = (*LOADED_TABLES, *DERIVED_TABLES)
REQUIRED_TABLES = frozenset().union(*DERIVED_TABLES.values())

# Opaque string IDs make up most of the mart's size, and Spark's default codec, Snappy, compresses them poorly.
COMPRESSION = "zstd"


class MartBuildError(RuntimeError):
    """Raised when a derived table's dependency is missing. The published mart is left unchanged."""


def resolve_sources(
    spark: SparkSession, data_dir: str, manifest: Mapping[str, Location] | None = None
) -> dict[str, SourceLoader]:
    """Return a loader for each loaded table, using its ``manifest`` location and falling back to ``data_dir``."""

    def resolve_location(source: str) -> Location:
        try:
            return (manifest or {}).get(source) or find_table(spark, data_dir, source)
        except FileNotFoundError:
            if source != "detention_stays":
                raise
            return Location(
                find_table(spark, data_dir, "landed_files").path, LANDED_WORKBOOKS
            )

    def read_source(source: str) -> DataFrame:
        df = read_manifest_entry(spark, source, resolve_location(source))
        return KEYED_SOURCES[source](df) if source in KEYED_SOURCES else df

    return {
        table: partial(read_source, source) for table, source in LOADED_TABLES.items()
    }


def audit_row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return one row per table: ``present`` with its row count, or ``missing`` if the table is None."""
    missing_df = spark.sql(
        "SELECT 'missing' AS status, CAST(NULL AS bigint) AS row_count"
    )
    present_aggs = F.lit("present").alias("status"), F.count("*").alias("row_count")
    counts = {
        name: missing_df if df is None else df.agg(*present_aggs)
        for name, df in tables.items()
    }
    return tagged_union(counts, "table_name")


def query_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement against them."""
    register_views(tables)
    return spark.sql(statement)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


class MartBuild:
    """A single rebuild of the mart. Its output is not visible to readers until :meth:`publish` is called."""

    def __init__(self, version: Version, policy: Policy):
        self.version = version
        self.tables: dict[str, DataFrame] = {}
        self.failures: dict[str, str] = {}
        self._derivations = {
            "fact_stints": stint_facts,
            "dim_detention_facilities": lambda *inputs: sort_for_report(
                build_facility_profiles(*inputs, policy)
            ),
            "dim_hold_rooms": lambda *inputs: sort_for_report(
                build_hold_room_profiles(*inputs, policy)
            ),
        }

    def load(self, sources: Mapping[str, SourceLoader]) -> None:
        """Load every source. Failures are logged and recorded in ``failures`` without stopping the other loads."""

        def load_table(name: str) -> None:
            try:
                self._store(name, sources[name])
            except (OSError, SchemaError, PySparkException, Py4JJavaError) as error:
                self.failures[name] = " ".join(str(error).splitlines()[:2])
                log.warning("Could not load %s: %s", name, self.failures[name])

        run_in_parallel(self.version.spark, load_table, sources)

    def derive(self, *names: str) -> None:
        """Build derived tables from this build's stored inputs, so they are consistent with the raw tables."""
        missing_sources = sorted(
            {source for name in names for source in DERIVED_TABLES[name]}
            - self.tables.keys()
        )
        if missing_sources:
            reasons = "; ".join(
                f"{source} ({self.failures.get(source, 'no source given')})"
                for source in missing_sources
            )
            raise MartBuildError(f"Cannot build {', '.join(names)} without {reasons}")

        def derive_table(name: str) -> None:
            self._store(
                name,
                partial(
                    self._derivations[name],
                    *(self.tables[s] for s in DERIVED_TABLES[name]),
                ),
            )

        run_in_parallel(self.version.spark, derive_table, names)

    def publish(self) -> None:
        self.version.publish()

    def _store(self, name: str, loader: SourceLoader) -> None:
        version = self.version
        already_written = version.folder_of(name) is not None
        self.tables[name] = (
            version.read(name)
            if already_written
            else version.write(name, loader(), COMPRESSION)
        )


class Mart:
    """A versioned mart stored in one directory. All tables are updated atomically when a rebuild completes."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.policy = policy
        self._versions = VersionedFolder(spark, folder)
        self._own_folders: set[str] = set()

    def begin(self, build_id: str | None = None) -> MartBuild:
        """Start a rebuild to be run step by step."""
        version = self._versions.begin(name=build_id)
        if build_id is None:
            self._own_folders.add(version.path)
        return MartBuild(version, self.policy)

    def rebuild(
        self, sources: Mapping[str, SourceLoader], build_id: str | None = None
    ) -> DataFrame:
        """Load, derive and publish all tables, register them as views, and return the row count audit.

        Call this again to retry an interrupted rebuild. Reusing a ``build_id`` assumes the sources are
        unchanged and keeps the tables already written; otherwise the rebuild starts from scratch.
        """
        build = self.begin(build_id)

        def load_and_derive() -> None:
            build.load(
                {name: sources[name] for name in sources.keys() & REQUIRED_TABLES}
            )
            build.derive(*DERIVED_TABLES)

        def load_optional_tables() -> None:
            build.load(
                {name: sources[name] for name in sources.keys() - REQUIRED_TABLES}
            )

        run_in_parallel(
            self.spark, lambda task: task(), [load_and_derive, load_optional_tables]
        )
        build.publish()
        self._replace_views(build.tables)
        return self._audit(build.tables)

    def tables(self) -> dict[str, DataFrame]:
        """Return the published tables by name, all from the same build."""
        version = self._versions.current()
        names = [name for name in TABLES if version.folder_of(name)]
        return dict(zip(names, run_in_parallel(self.spark, version.read, names)))

    def audit(self) -> DataFrame:
        """Return the status and row count of each of the twelve tables in the published mart."""
        return self._audit(self.tables())

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query that references the published tables by name."""
        self._replace_views(self.tables())
        return self.spark.sql(statement)

    def builds(self) -> dict[Version, str]:
        """Return every build, oldest first, with its status: ``published``, ``replaced`` or ``unfinished``.

        The published mart does not depend on any replaced build. An unfinished build may still be running.
        """
        published = self._versions.published()
        statuses = {
            **dict.fromkeys(published, "replaced"),
            **dict.fromkeys(published[-1:], "published"),
        }
        return {
            version: statuses.get(version, "unfinished")
            for version in self._versions.begun()
        }

    def storage(self) -> DataFrame:
        """Return each build's number, status, size in bytes and path, to show which builds can be deleted."""
        builds = [
            (
                version.number,
                status,
                filesystem.get_size_bytes(self.spark, version.path),
                version.path,
            )
            for version, status in self.builds().items()
        ]
        return self.spark.createDataFrame(
            builds, "build_no int, status string, bytes bigint, folder string"
        )

    def reclaim(self) -> None:
        """Delete the replaced builds that this instance created without an explicit ``build_id``. Idempotent.

        Builds from other runs are never deleted; :meth:`storage` lists them. A build's marker is deleted last, so
        a partially deleted build still counts as replaced.
        """
        for version, status in self.builds().items():
            if status == "replaced" and version.path in self._own_folders:
                for folder in (
                    *(f"{version.path}/{table}" for table in TABLES),
                    version.path,
                ):
                    fs, path = filesystem.resolve_path(self.spark, folder)
                    fs.delete(path, True)

    def _audit(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return audit_row_counts(self.spark, {name: tables.get(name) for name in TABLES})

    def _replace_views(self, tables: Mapping[str, DataFrame]) -> None:
        """Register this build's views and drop stale views of tables it does not include."""
        for name in TABLES - tables.keys():
            self.spark.catalog.dropTempView(name)
        register_views(tables)
