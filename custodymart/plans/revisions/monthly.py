"""Maintain a monthly series of hold-room use, overwriting only the partitions affected by a release."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN
from custodymart.functions.times import period_start
from custodymart.operators.relational import drop_missing
from custodymart.plans.hold_rooms.breaches import hold_room_rows, build_monthly_series
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.sources.store import MonthlyTable, VersionedFolder

SERIES_TABLE = "hold_room_monthly"
MONTH = "book_in_month"


def write_series(
    folder: VersionedFolder, stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite only the month partitions covered by ``stints`` and return the full series."""
    return MonthlyTable(folder, SERIES_TABLE, MONTH).replace_months(
        build_monthly_series(stints, policy)
    )


def refresh_series(
    folder: VersionedFolder,
    stints: DataFrame,
    release_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute the months in which ``release_df`` has a hold-room book-in and flag them as ``refreshed``.

    Distinct counts are not additive, so those months are recomputed from all ``stints``, including the release.
    """
    affected_months = MonthlyTable(folder, SERIES_TABLE, MONTH).months_in(
        drop_missing(hold_room_rows(release_df, policy), BOOK_IN)
    )
    # This lower bound is redundant with the month filter, but can be pushed down so the scan skips old files.
    recent_df = stints.filter(
        F.col(BOOK_IN) >= F.lit(min(affected_months, default=date.max))
    )
    series_df = write_series(
        folder,
        recent_df.filter(period_start(BOOK_IN, "month").isin(affected_months)),
        policy,
    )
    return series_df.withColumn("refreshed", F.col(MONTH).isin(affected_months))
