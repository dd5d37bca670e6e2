"""Maintain the current version of each stint and build its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    PUBLISHED_AT,
    RELEASE_REASON,
    STINT_ID,
)
from custodymart.functions.times import period_start
from custodymart.operators.ordered import (
    MIN,
    NEAREST_NON_NULL,
    SUM,
    earlier,
    later,
    scan_groups,
)
from custodymart.operators.relational import last_per_key
from custodymart.plans.mart.derived import FACT_COLUMNS
from custodymart.plans.stints import filter_non_duplicates
from custodymart.session import checkpointed
from custodymart.sources.store import MonthlyTable, VersionedFolder

CURRENT_STINTS_TABLE = "current_stints"
RELEASE_MONTH = "release_month"

# A stint's highest row by these columns is kept. Every column is included, so arrival order never breaks a tie.
PRECEDENCE_COLUMNS = (
    PUBLISHED_AT,
    BOOK_OUT,
    *(name for name in FACT_COLUMNS if name not in (STINT_ID, BOOK_OUT)),
)

# A change in any of these columns starts a new version. Their order resolves conflicts within a release.
TRACKED_COLUMNS = (BOOK_OUT, BOOK_IN, FACILITY_CODE, RELEASE_REASON)


def upsert_stints(folder: VersionedFolder, release_df: DataFrame) -> DataFrame:
    """Upsert raw stint rows into the current stints table, creating it if needed, and return the table.

    The upsert is idempotent and independent of release order. The table is partitioned by publication month,
    and only partitions that gain or lose a row are rewritten.
    """
    table = MonthlyTable(folder, CURRENT_STINTS_TABLE, RELEASE_MONTH)
    incoming_df = last_per_key(
        filter_non_duplicates(release_df, STINT_ID, PUBLISHED_AT),
        [STINT_ID],
        PRECEDENCE_COLUMNS,
    )
    incoming_df = incoming_df.select(
        *FACT_COLUMNS,
        PUBLISHED_AT,
        period_start(PUBLISHED_AT, "month").alias(RELEASE_MONTH),
    )
    if not folder.published():
        return table.replace_months(incoming_df).drop(RELEASE_MONTH)

    target_df = table.read(incoming_df.schema)
    existing_df = target_df.select(
        STINT_ID,
        F.struct(*PRECEDENCE_COLUMNS).alias("rival"),
        F.col(RELEASE_MONTH).alias("rival_month"),
    )
    should_upsert = F.isnull("rival") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("rival"))
    changes_df = checkpointed(
        incoming_df.join(existing_df, STINT_ID, "left")
        .filter(should_upsert)
        .drop("rival")
    )
    new_and_old_months = F.explode(
        F.array_compact(F.array(RELEASE_MONTH, "rival_month"))
    )
    if affected_months := table.months_in(
        changes_df.select(new_and_old_months.alias(RELEASE_MONTH))
    ):
        unchanged_df = target_df.filter(
            F.col(RELEASE_MONTH).isin(affected_months)
        ).join(changes_df, STINT_ID, "left_anti")
        target_df = table.replace_months(
            unchanged_df.unionByName(changes_df.drop("rival_month")), affected_months
        )
    return target_df.drop(RELEASE_MONTH)


def build_version_history(stints: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per stint version, valid from its release until the next version."""
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(F.col("tracked_before"))
    scanned_df = scan_groups(
        filter_non_duplicates(stints, STINT_ID).select(
            STINT_ID, PUBLISHED_AT, *TRACKED_COLUMNS
        ),
        [STINT_ID],
        [PUBLISHED_AT],
        {"tracked_before": earlier(NEAREST_NON_NULL, tracked_values)},
        {
            "versions_before": earlier(SUM, is_new_version.cast("int")),
            "valid_to": later(MIN, F.when(is_new_version, F.col(PUBLISHED_AT))),
        },
        collapse=lambda df: last_per_key(df, [STINT_ID, PUBLISHED_AT], TRACKED_COLUMNS),
    )
    return scanned_df.filter(is_new_version).select(
        STINT_ID,
        (F.zeroifnull("versions_before") + 1).cast("int").alias("version_no"),
        BOOK_IN,
        BOOK_OUT,
        FACILITY_CODE,
        RELEASE_REASON,
        F.col(PUBLISHED_AT).alias("valid_from"),
        "valid_to",
    )
