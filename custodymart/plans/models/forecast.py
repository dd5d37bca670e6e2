"""Forecast each facility's daily population.

A facility's head count fluctuates around a baseline, with one-day spikes. The forecast starts at the
recent level and decays towards the baseline; both are medians, which are robust to spikes. The decay
factor for each day ahead is fitted by least squares on earlier periods, pooled across all facilities.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE, HEAD_COUNT, REPORT_DATE
from custodymart.functions.measures import array_median
from custodymart.plans.population.reports import deduplicate_daily_reports
from custodymart.session import checkpointed

RECENT_REPORT_COUNT = 5
BASELINE_WINDOW_DAYS = 91

# A facility is forecast only if it reported on at least ACTIVE_REPORTS of the last ACTIVE_DAYS days.
ACTIVE_REPORTS, ACTIVE_DAYS = 14, 28


def forecast_population(
    population: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``predicted`` and ``actual`` for ``horizon_days`` days from ``start``. Predictions use only earlier reports."""
    features = checkpointed(
        _compute_level_features(
            deduplicate_daily_reports(population), start, horizon_days
        )
    )
    features = features.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    features = features.withColumn("actual", F.try_element_at("outcomes", "day"))

    def relative_deviation(level_col: str) -> Column:
        return F.least(
            (F.col(level_col) - F.col("usual")) / (F.col("usual") + 1), F.lit(1.0)
        )

    # Weight larger facilities more heavily, since their relative deviations are less noisy.
    weighted_deviation = F.col("usual") * relative_deviation("recent")
    slope = F.try_divide(
        F.sum(weighted_deviation * relative_deviation("actual")),
        F.sum(weighted_deviation * relative_deviation("recent")),
    )
    train_df = features.filter((F.col("periods_back") > 0) & F.isnotnull("actual"))
    decay_factors = train_df.groupBy("day").agg(
        F.greatest(F.least(slope, F.lit(1.0)), F.lit(0.0)).alias("remaining")
    )

    predicted = F.col("usual") + F.coalesce("remaining", F.lit(1.0)) * (
        F.col("recent") - F.col("usual")
    )
    # The decay factors are safe to broadcast: there is one row per day ahead.
    return (
        features.filter(F.col("periods_back") == 0)
        .join(F.broadcast(decay_factors), "day", "left")
        .select(
            FACILITY_CODE,
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            "actual",
            predicted.alias("predicted"),
        )
    )


def _compute_level_features(
    reports: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Compute each facility's recent level, baseline and subsequent actuals at each forecast origin.

    The origins are ``start`` and every ``horizon_days`` days before it.
    """
    offset = F.datediff(REPORT_DATE, F.lit(start))
    min_periods_back = F.greatest(
        F.ceil((-BASELINE_WINDOW_DAYS - offset) / horizon_days), F.lit(0)
    )
    day = F.col("day")
    report = F.struct("day", HEAD_COUNT)
    # Each group has one report per date, so its size is bounded by BASELINE_WINDOW_DAYS + horizon_days.
    counts_newest_first = F.sort_array(
        F.collect_list(F.when(day < 0, report)), asc=False
    )[HEAD_COUNT]
    return (
        reports.filter(offset < horizon_days)
        .repartition(FACILITY_CODE)
        .withColumn(
            "periods_back",
            F.explode(F.sequence(min_periods_back, F.ceil(-offset / horizon_days))),
        )
        .withColumn("day", (offset + F.col("periods_back") * horizon_days).cast("int"))
        .groupBy(FACILITY_CODE, "periods_back")
        .agg(
            array_median(F.slice(counts_newest_first, 1, RECENT_REPORT_COUNT)).alias(
                "recent"
            ),
            array_median(counts_newest_first).alias("usual"),
            F.map_from_entries(F.collect_list(F.when(day >= 0, report))).alias(
                "outcomes"
            ),
            (F.count_if(day.between(-ACTIVE_DAYS, -1)) >= ACTIVE_REPORTS).alias(
                "active"
            ),
        )
        .filter("active")
    )
