"""Sample stints for manual review against source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE, STINT_ID
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import top_n_per_key
from custodymart.plans.stints import filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy


def review_sample(
    stints: DataFrame,
    per_room: int = 20,
    salt: str = "review:",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Draw a reproducible sample: the ``per_room`` stints in each hold room with the lowest salted SHA-256 of their ID.

    ``weight`` is the sampling weight, the number of the room's stints that each sampled stint represents.
    """
    candidates_df = (
        filter_non_duplicates(stints, STINT_ID)
        .filter(policy.is_hold_room())
        .select(FACILITY_CODE, STINT_ID)
        .distinct()
    )
    salted_hash = F.sha2(F.concat(F.lit(salt), STINT_ID), 256)
    sample_df = top_n_per_key(
        candidates_df.withColumn("ticket", salted_hash),
        [FACILITY_CODE],
        ["ticket"],
        per_room,
        "draw_no",
    )
    weights_df = candidates_df.groupBy(FACILITY_CODE).agg(
        F.greatest(F.count("*") / per_room, F.lit(1.0)).alias("weight")
    )
    return lookup_join(sample_df, weights_df, [FACILITY_CODE]).select(
        FACILITY_CODE, "draw_no", STINT_ID, "weight"
    )
