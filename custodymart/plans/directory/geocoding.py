"""Geocode addresses incrementally, calling the geocoder only on cache misses.

The previous directory serves as the cache. A cached address is never looked up again, even if its
lookup failed, and an address that is no longer listed is evicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ADDRESS, LATITUDE, LONGITUDE
from custodymart.functions.geo import is_complete_pair
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import empty_table, tagged_union
from custodymart.session import checkpointed
from custodymart.sources.schemas import SCHEMAS

# Takes distinct, non-null address_full values. Returns address_full, latitude and longitude, with any
# number of rows per address.
Resolver = Callable[[DataFrame], DataFrame]


def make_gazetteer_resolver(gazetteer: DataFrame) -> Resolver:
    """Create a resolver that looks up addresses by exact match in a table of known coordinates."""
    return lambda addresses: lookup_join(gazetteer, addresses, [ADDRESS], "left_semi")


def make_function_resolver(
    geocode: Callable[[str], tuple[float, float] | None],
    num_partitions: int | None = None,
) -> Resolver:
    """Create a resolver that runs on the executors and calls ``geocode``, which returns (latitude, longitude) or None.

    ``num_partitions`` caps concurrency, for a rate-limited service. The results are checkpointed,
    so ``geocode`` is called again for an address only if its task fails and is retried.
    """

    def geocode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = [
                (address, *(geocode(address) or (None, None)))
                for address in batch[ADDRESS]
            ]
            yield pd.DataFrame(records, columns=[ADDRESS, "latitude", "longitude"])

    def resolve(addresses: DataFrame) -> DataFrame:
        partitioned = addresses.repartition(
            num_partitions or addresses.sparkSession.sparkContext.defaultParallelism,
            ADDRESS,
        )
        return checkpointed(
            partitioned.mapInPandas(
                geocode_batches, f"{ADDRESS} string, latitude double, longitude double"
            )
        )

    return resolve


def lookup_coordinates(addresses: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return one row per distinct address, with its smallest complete coordinate pair from ``lookup_df``.

    The ``known`` column indicates whether the address appears in ``lookup_df`` at all. Both inputs contain
    duplicate addresses, so they are unioned and grouped in a single shuffle. Matching is null-safe.
    """
    is_requested = F.col("asked")
    coordinates = F.when(
        is_complete_pair(LATITUDE, LONGITUDE), F.struct(LATITUDE, LONGITUDE)
    )
    return (
        tagged_union(
            {
                True: addresses.select(ADDRESS),
                False: lookup_df.select(ADDRESS, LATITUDE, LONGITUDE),
            },
            "asked",
        )
        .groupBy(ADDRESS)
        .agg(
            F.bool_or(is_requested).alias("asked"),
            F.bool_or(~is_requested).alias("known"),
            F.min(coordinates).alias("pair"),
        )
        .where(is_requested)
        .select(ADDRESS, "known", "pair.*")
    )


def resolve_addresses(addresses: DataFrame, resolver: Resolver) -> DataFrame:
    """Add coordinates to distinct addresses. Unresolved addresses get null coordinates."""
    resolved = resolver(addresses.select(ADDRESS).where(F.isnotnull(ADDRESS)))
    return lookup_coordinates(
        addresses,
        resolved.withColumnsRenamed({"latitude": LATITUDE, "longitude": LONGITUDE}),
    ).drop("known")


def geocode_incrementally(
    current: DataFrame, previous: DataFrame | None, resolver: Resolver
) -> DataFrame:
    """Return one row per distinct address in ``current``, with coordinates and their ``origin`` (``cached`` or ``new``)."""
    cache = (
        empty_table(current.sparkSession, SCHEMAS["offices"].ddl)
        if previous is None
        else previous
    )
    addresses = checkpointed(lookup_coordinates(current, cache))
    by_origin = {
        "new": resolve_addresses(addresses.where(~F.col("known")), resolver),
        "cached": addresses.where("known"),
    }
    return tagged_union(by_origin, "origin").select(
        ADDRESS, "origin", LATITUDE, LONGITUDE
    )


def attach_coordinates(offices: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Add coordinates to each office using a null-safe join on address."""
    return lookup_join(
        offices,
        geocoded.select(ADDRESS, LATITUDE, LONGITUDE),
        [ADDRESS],
        null_matches=True,
    )
