"""Predict stint outcomes from features available at book-in.

Both models train on stints that ended before a cutoff and score those that began at or after it. Their
strongest feature is the facility's target encoding, which is stored as a table alongside the model so
that model size does not grow with the number of facilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    BIRTH_YEAR,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    CRIMINALITY,
    STINT_ID,
)
from custodymart.functions.times import (
    duration_at_least,
    split_at_cutoff,
    timestamp_ntz_literal,
)
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import drop_missing
from custodymart.plans.models.regression import (
    SCORES_TABLE,
    Regression,
    report_auc,
    report_metrics,
)
from custodymart.plans.stints import is_completed, merge_stint_versions, time_held
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed
from custodymart.sources.store import Version

TARGET_ENCODING_TABLE = "track_records"

# Pseudo-count that shrinks a facility's mean towards the global mean, as if it had this many extra average stints.
SMOOTHING_WEIGHT = 3


@dataclass(frozen=True)
class StintModel:
    """A regression with the target-encoded feature ``track_record``: the smoothed mean label of the stint's facility."""

    regression: Regression

    def fit(self, train_df: DataFrame, version: Version) -> None:
        totals = train_df.groupBy(FACILITY_CODE).agg(
            F.count("*").alias("stints"), F.sum("label").alias("label_sum")
        )
        facility_stats = version.write(TARGET_ENCODING_TABLE, totals)
        # Exclude each training stint from its own facility's encoding to prevent target leakage.
        leave_one_out_stats = F.col("stints") - 1, F.col("label_sum") - F.col("label")
        self.regression.fit(
            self._with_track_record(train_df, facility_stats, *leave_one_out_stats),
            version,
        )

    def predict(self, stints: DataFrame, version: Version) -> DataFrame:
        """Add ``prediction`` to rows from :func:`build_book_in_features`, using the model stored in ``version``."""
        encoding_stats = F.zeroifnull("stints"), F.zeroifnull("label_sum")
        return self.regression.predict(
            self._with_track_record(
                stints, version.read(TARGET_ENCODING_TABLE), *encoding_stats
            ),
            version,
        )

    def backtest(
        self, labelled: DataFrame, cutoff: datetime, version: Version
    ) -> DataFrame:
        """Fit on the stints booked out before ``cutoff``, and score those booked in at or after it."""
        labelled = checkpointed(labelled)
        self.fit(
            drop_missing(labelled, "label").filter(
                F.col(BOOK_OUT) < timestamp_ntz_literal(cutoff)
            ),
            version,
        )
        return self.predict(
            labelled.filter(F.col(BOOK_IN) >= timestamp_ntz_literal(cutoff)), version
        )

    def _with_track_record(
        self,
        df: DataFrame,
        facility_stats: DataFrame,
        stint_count: Column,
        label_sum: Column,
    ) -> DataFrame:
        global_mean = facility_stats.agg(
            (F.zeroifnull(F.sum("label_sum")) + 0.5)
            / (F.zeroifnull(F.sum("stints")) + 1)
        ).scalar()
        mean = F.col("facility_mean")
        link_scale_mean = (
            F.log(mean / (1 - mean)) if self.regression.family == "binomial" else mean
        )
        return (
            lookup_join(df, facility_stats, [FACILITY_CODE])
            .withColumn(
                "facility_mean",
                (label_sum + global_mean * SMOOTHING_WEIGHT)
                / (stint_count + SMOOTHING_WEIGHT),
            )
            .withColumn("track_record", F.rint(link_scale_mean * 10) / 10)
        )


BREACH_RISK_MODEL = StintModel(
    Regression(
        "binomial",
        ["track_record"],
        {"hour": range(2, 24, 2), "weekday": range(1, 7), "era": (1, 2)},
    )
)
STINT_LENGTH_MODEL = StintModel(
    Regression(
        "gaussian",
        ["track_record"],
        {"criminality": (1, 2, 3), "final_order": (1,), "child": (1,)},
    )
)


def build_book_in_features(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one row per facility and stint, with its timestamps and model features."""
    merged = merge_stint_versions(
        stints,
        F.min(F.left(F.trim(CRIMINALITY), F.lit(1)).try_cast("int")).alias(
            "criminality"
        ),
        F.min(policy.has_final_order().cast("int")).alias("final_order"),
        F.min(BIRTH_YEAR).alias(BIRTH_YEAR),
    )
    _, since_split = split_at_cutoff(BOOK_IN, policy.reporting_split)
    _, since_waiver = split_at_cutoff(BOOK_IN, policy.waiver_start)
    return merged.withColumns(
        {
            "hour": F.floor(F.hour(BOOK_IN) / 2) * 2,
            "weekday": F.weekday(BOOK_IN),
            "era": since_split.cast("int") + since_waiver.cast("int"),
            "child": policy.is_child().cast("int"),
        }
    )


def predict_breach_risk(
    stints: DataFrame,
    cutoff: datetime,
    version: Version,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability that each hold-room stint starting at or after ``cutoff`` reaches the pre-waiver time limit."""
    is_long_hold = F.when(
        is_completed(), duration_at_least(BOOK_IN, BOOK_OUT, policy.limit_hours)
    )
    features = build_book_in_features(stints.filter(policy.is_hold_room()), policy)
    predictions = BREACH_RISK_MODEL.backtest(
        features.withColumn("label", is_long_hold.cast("double")), cutoff, version
    )
    risks = predictions.select(
        FACILITY_CODE,
        STINT_ID,
        is_long_hold.alias("long_hold"),
        F.col("prediction").alias("risk"),
    )
    scores = version.write(SCORES_TABLE, risks)
    report_auc(version, scores, "long_hold", "risk")
    return scores


def predict_stint_length(
    stints: DataFrame,
    cutoff: datetime,
    version: Version,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the typical length of each non-hold-room stint starting at or after ``cutoff``.

    Lengths are heavily skewed, so they are modelled and evaluated as ln(1 + days).
    """
    actual_days = F.when(is_completed(), time_held("day"))
    labelled = build_book_in_features(
        stints.filter(~policy.is_hold_room()), policy
    ).withColumn("label", F.log1p(actual_days))
    predictions = STINT_LENGTH_MODEL.backtest(labelled, cutoff, version)
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    scores = version.write(
        SCORES_TABLE,
        predictions.select(
            FACILITY_CODE, STINT_ID, actual_days.alias("actual_days"), predicted_days
        ),
    )
    abs_log_error = F.abs(F.log1p("predicted_days") - F.log1p("actual_days"))
    report_metrics(
        version,
        scores.agg(
            F.count(abs_log_error).alias("held_out_rows"),
            F.avg(abs_log_error).alias("mean_log_error"),
        ),
    )
    return scores
