"""Predict the publisher's duplicate flag by comparing each row with other rows for the same booking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    DUPLICATE_FLAG,
    PERSON_ID,
    PUBLISHED_AT,
    STAY_ID,
    STINT_ID,
)
from custodymart.functions.times import split_at_cutoff
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import drop_missing
from custodymart.plans.models.regression import SCORES_TABLE, Regression, report_auc
from custodymart.session import checkpointed
from custodymart.sources.store import Version

# Match keys that identify the same booking. The second still works when the person ID or facility code is null.
BOOKING_KEYS = {
    "person": (PERSON_ID, FACILITY_CODE, BOOK_IN),
    "stay": (STAY_ID, BOOK_IN),
}

# Values of ``likeness``: how the rows of a booking differ from each other. Null if the booking has only one row.
RENUMBERED, REPEATED, REVISED = 1, 2, 3

DUPLICATE_MODEL = Regression(
    "binomial", categories={"likeness": (RENUMBERED, REPEATED, REVISED), "copies": (3,)}
)


def with_duplicate_features(stints: DataFrame) -> DataFrame:
    """Add the model features to every raw row. The features do not depend on the duplicate flag."""
    base_df = stints.select(
        STINT_ID,
        STAY_ID,
        PERSON_ID,
        FACILITY_CODE,
        BOOK_IN,
        BOOK_OUT,
        PUBLISHED_AT,
        DUPLICATE_FLAG,
    )

    def has_multiple_values(*columns: str) -> Column:
        return F.min(F.xxhash64(*columns)) != F.max(F.xxhash64(*columns))

    duplicate_type = (
        F.when(has_multiple_values(STINT_ID), RENUMBERED)
        .when(has_multiple_values(BOOK_OUT, PUBLISHED_AT), REVISED)
        .otherwise(REPEATED)
    )
    group_features = F.struct(
        duplicate_type.alias("likeness"),
        F.least(F.count("*"), F.lit(3)).alias("copies"),
    )
    enriched_df = base_df
    for name, keys in BOOKING_KEYS.items():
        duplicate_groups = (
            drop_missing(base_df, *keys)
            .groupBy(*keys)
            .agg(group_features.alias(name))
            .filter(F.col(name)["copies"] > 1)
        )
        enriched_df = lookup_join(enriched_df, checkpointed(duplicate_groups), keys)
    return enriched_df.withColumn("kin", F.coalesce(*BOOKING_KEYS)).select(
        *base_df.columns, "kin.*"
    )


def score_duplicates(
    stints: DataFrame, cutoff: datetime, version: Version
) -> DataFrame:
    """Train on the flags published before ``cutoff``, and score every row published at or after it."""
    features = checkpointed(with_duplicate_features(stints))
    before_cutoff, since_cutoff = split_at_cutoff(PUBLISHED_AT, cutoff)
    train_df = drop_missing(features.filter(before_cutoff), DUPLICATE_FLAG)
    DUPLICATE_MODEL.fit(
        train_df.withColumn("label", F.col(DUPLICATE_FLAG).cast("double")), version
    )
    predictions = DUPLICATE_MODEL.predict(
        features.filter(since_cutoff), version
    ).withColumnRenamed("prediction", "duplicate_score")
    scores = version.write(
        SCORES_TABLE,
        predictions.select(
            STINT_ID,
            FACILITY_CODE,
            BOOK_IN,
            PUBLISHED_AT,
            DUPLICATE_FLAG,
            "duplicate_score",
        ),
    )
    report_auc(version, scores, DUPLICATE_FLAG, "duplicate_score")
    return scores
