"""Build the office directory, with coordinates and area geometry, and publish it as a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ADDRESS, LATITUDE, LONGITUDE
from custodymart.functions.geo import point_geometry
from custodymart.functions.text import replace_first
from custodymart.operators.joins import lookup_join
from custodymart.plans.directory.geocoding import (
    Resolver,
    attach_coordinates,
    geocode_incrementally,
)
from custodymart.plans.directory.listings import (
    ENFORCEMENT_AGENCY,
    build_office_list,
    extract_office_cards,
)
from custodymart.session import checkpointed
from custodymart.sources.export import EXPORT_FORMATS, write_flat_export
from custodymart.sources.store import VersionedFolder

AREA_NAME = "area_of_responsibility_name"
SNAPSHOT_TABLE = "office_directory"

# Field offices whose area of responsibility name cannot be derived from the office name.
AREA_NAME_OVERRIDES = {
    "Miramar Sub Office": "Miami",
    "St. Paul Field Office": "St Paul",
}
FIELD_OFFICE_SUFFIX = " Field Office"


def area_join_key() -> Column:
    """Return the name of an office's area of responsibility, or null for sub-offices and other agencies."""
    overrides = (
        F.when(F.col("office_name") == office, area)
        for office, area in AREA_NAME_OVERRIDES.items()
    )
    derived_name = F.when(
        F.col("agency") == ENFORCEMENT_AGENCY,
        replace_first("office_name", FIELD_OFFICE_SUFFIX, ""),
    )
    return F.when(~F.col("sub_office"), F.coalesce(*overrides, derived_name))


def join_areas(offices: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each office's area columns with a null-safe join on area name, renaming ``geometry`` to ``geometry_aor``."""
    areas = areas.drop("office_name").withColumnRenamed("geometry", "geometry_aor")
    return lookup_join(
        offices.withColumn(AREA_NAME, area_join_key()),
        areas,
        [AREA_NAME],
        null_matches=True,
    ).drop(AREA_NAME)


@dataclass(frozen=True)
class DirectoryRunResult:
    """The snapshot written by a run, and the geocoded addresses with the origin of their coordinates."""

    snapshot: DataFrame
    places: DataFrame

    def summary(self) -> DataFrame:
        """Return a single row with the snapshot's office counts and the run's geocoding lookup counts."""
        lookups = self.places.filter((F.col("origin") == "new") & F.isnotnull(ADDRESS))
        return self.snapshot.agg(
            F.count("*").alias("directory_rows"),
            F.count(LATITUDE).alias("located_rows"),
            F.count("geometry_aor").alias("area_rows"),
        ).withColumns(
            {
                "addresses_looked_up": lookups.agg(F.count("*")).scalar(),
                "addresses_resolved": lookups.agg(F.count(LATITUDE)).scalar(),
            }
        )


def read_latest_snapshot(folder: VersionedFolder) -> DataFrame | None:
    """Return the latest published snapshot in ``folder``, or None if nothing has been published yet."""
    return folder.current().read(SNAPSHOT_TABLE) if folder.published() else None


def publish_directory(
    folder: VersionedFolder,
    pages: DataFrame,
    areas: DataFrame,
    resolver: Resolver,
    first_cache: DataFrame | None = None,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> DirectoryRunResult:
    """Build the directory from stored pages and publish it atomically, with flat exports in ``formats``.

    The folder's latest snapshot serves as the geocoding cache. If there is none yet, ``first_cache`` is used.
    """
    previous_snapshot = read_latest_snapshot(folder)
    cards = checkpointed(extract_office_cards(pages))
    geocoded = geocode_incrementally(
        cards, first_cache if previous_snapshot is None else previous_snapshot, resolver
    )
    directory = join_areas(
        attach_coordinates(build_office_list(cards), geocoded), areas
    )
    with folder.publishing() as version:
        snapshot = version.write(
            SNAPSHOT_TABLE,
            directory.withColumn(
                "geometry_office", point_geometry(LONGITUDE, LATITUDE)
            ),
        )
        write_flat_export(snapshot, version, formats)
    return DirectoryRunResult(snapshot, geocoded)
