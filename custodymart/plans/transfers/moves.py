"""Collapse each stay's bookings into facility visits and aggregate the transfers between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, FACILITY_CODE, STAY_ID
from custodymart.operators.joins import with_group_totals
from custodymart.operators.ordered import NEAREST_NON_NULL, earlier, scan_groups
from custodymart.operators.relational import drop_missing
from custodymart.plans.stints import filter_non_duplicates
from custodymart.session import checkpointed


def visits(stints: DataFrame, two_back: bool = False) -> DataFrame:
    """Return one row per facility visit, collapsing consecutive bookings at the same facility.

    ``came_from`` is the facility of the stay's previous visit. With ``two_back``, also add ``before_that``,
    the facility two visits earlier.
    """
    is_new_visit = ~F.col(FACILITY_CODE).eqNullSafe(F.col("came_from"))
    scan_steps = [{"came_from": earlier(NEAREST_NON_NULL, FACILITY_CODE)}]
    if two_back:
        scan_steps.append(
            {
                "before_that": earlier(
                    NEAREST_NON_NULL, F.when(is_new_visit, F.col("came_from"))
                )
            }
        )
    bookings = filter_non_duplicates(stints, STAY_ID, BOOK_IN, FACILITY_CODE).select(
        STAY_ID, BOOK_IN, FACILITY_CODE
    )
    return scan_groups(
        bookings, [STAY_ID], [BOOK_IN, FACILITY_CODE], *scan_steps
    ).filter(is_new_visit)


def compute_transfer_flows(stints: DataFrame) -> DataFrame:
    """Count transfers per origin-destination pair and compute each pair's share of the origin's outflow."""
    transfers = drop_missing(visits(stints), "came_from")
    flows = transfers.groupBy(
        F.col("came_from").alias("from_code"), F.col(FACILITY_CODE).alias("to_code")
    ).agg(
        F.count("*").alias("transfers"),
        F.count_distinct(STAY_ID).alias("stays"),
        F.min(BOOK_IN).alias("first_transfer"),
        F.max(BOOK_IN).alias("last_transfer"),
    )
    return with_group_totals(
        flows, ["from_code"], F.sum("transfers").alias("outflow")
    ).select(
        "from_code",
        "to_code",
        "transfers",
        "stays",
        (F.col("transfers") / F.col("outflow")).alias("share_of_outflow"),
        "first_transfer",
        "last_transfer",
    )


def find_frequent_routes(
    stints: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return the three-visit routes that make up at least ``1 / support_denominator`` of all three-visit sequences.

    The counts are exact: partial aggregation reduces the data before the shuffle, so a sketch would save little.
    """
    routes = drop_missing(visits(stints, two_back=True), "before_that").select(
        "before_that", "came_from", FACILITY_CODE
    )
    routes = routes.toDF("first_code", "second_code", "third_code")
    counts = checkpointed(
        routes.groupBy(routes.columns).agg(F.count("*").alias("approx_occurrences"))
    )
    return counts.filter(
        F.col("approx_occurrences") * support_denominator
        >= counts.agg(F.sum("approx_occurrences")).scalar()
    )
