"""Entry points for the models.

Jobs that take ``out_dir`` publish a single version containing the fitted ``model``, its ``scores`` for
the held-out rows from ``cutoff`` onwards, and the ``quality`` metrics for those scores.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.models import at_book_in, duplicates, forecast, peers
from custodymart.plans.stints import read_stints
from custodymart.sources.store import open_folder
from custodymart.sources.tables import read_table


def breach_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Predict at book-in whether a hold-room stint will last 12 hours or more."""
    with open_folder(spark, out_dir, "breach_risk_model").publishing() as version:
        return at_book_in.predict_breach_risk(
            read_stints(spark, data_dir), cutoff, version
        )


def stint_length_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Predict at book-in how long a non-hold-room stint will last, to help identify outliers."""
    with open_folder(spark, out_dir, "stint_length_model").publishing() as version:
        return at_book_in.predict_stint_length(
            read_stints(spark, data_dir), cutoff, version
        )


def duplicate_flag_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Score the probability that each new row is a duplicate, including rows that the publisher left unflagged."""
    with open_folder(spark, out_dir, "duplicate_flag_model").publishing() as version:
        return duplicates.score_duplicates(
            read_stints(spark, data_dir), cutoff, version
        )


def facility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into five peer groups by size, time held and case mix."""
    return peers.cluster_facilities(read_stints(spark, data_dir))


def population_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 18)
) -> DataFrame:
    """Forecast each facility's population for the two weeks from ``start``, alongside the reported actuals."""
    return forecast.forecast_population(
        read_table(spark, data_dir, "facility_population"), start
    )
