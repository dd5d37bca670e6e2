"""Entry points for incremental table updates.

Given a ``release_dir``, a directory with the ``detention_stints`` of one release, a job applies that release once
to the table in ``out_dir``. Otherwise it runs a full load: first the rows published before ``cutoff``, then the
remaining rows, then those rows again to simulate a retry, which is idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custodymart.columns import FACILITY_CODE, HEAD_COUNT, PUBLISHED_AT, REPORT_DATE
from custodymart.functions.times import split_at_cutoff
from custodymart.operators.relational import union_by_name
from custodymart.plans.revisions import monthly, population, stints
from custodymart.plans.stints import read_stints
from custodymart.sources.store import open_folder, overwrite_table
from custodymart.sources.tables import read_table


def fact_stints_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1),
    release_dir: str | None = None,
) -> DataFrame:
    """Upsert stints into a table with one current row per stint, where later releases take precedence."""
    folder = open_folder(spark, out_dir, stints.CURRENT_STINTS_TABLE)
    if release_dir:
        return stints.upsert_stints(folder, read_stints(spark, release_dir))
    initial_df, incremental_df = map(
        read_stints(spark, data_dir).where, split_at_cutoff(PUBLISHED_AT, cutoff)
    )
    stints.upsert_stints(folder, initial_df)
    stints.upsert_stints(folder, incremental_df)
    return stints.upsert_stints(folder, incremental_df)


def stint_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each stint's version history across releases, so that earlier results can be reproduced."""
    return overwrite_table(
        stints.build_version_history(read_stints(spark, data_dir)),
        out_dir,
        "stint_history",
    )


def hold_room_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 1),
    release_dir: str | None = None,
) -> DataFrame:
    """Refresh monthly hold-room totals, recomputing only the affected months and flagging them as ``refreshed``."""
    all_stints_df = read_stints(spark, data_dir)
    folder = open_folder(spark, out_dir, monthly.SERIES_TABLE)
    if release_dir:
        release_df = read_stints(spark, release_dir)
        return monthly.refresh_series(
            folder, union_by_name([all_stints_df, release_df]), release_df
        )
    initial_df, release_df = map(
        all_stints_df.where, split_at_cutoff(PUBLISHED_AT, cutoff)
    )
    monthly.write_series(folder, initial_df)
    monthly.refresh_series(folder, all_stints_df, release_df)
    return monthly.refresh_series(folder, all_stints_df, release_df)


def population_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections from landed CSV files into the daily population, quarantining malformed records."""
    folder = open_folder(spark, out_dir, population.DAILY_POPULATION_TABLE)
    population.write_population(
        folder, read_table(spark, data_dir, "facility_population")
    )
    corrected_df = population.apply_corrections(
        folder, read_table(spark, data_dir, "landed_files")
    )
    return corrected_df.select(FACILITY_CODE, REPORT_DATE, HEAD_COUNT, "file_id")
