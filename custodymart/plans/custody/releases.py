"""Release reasons and bond amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOND_AMOUNT, BOOK_OUT, RELEASE_REASON, STATE, STINT_ID
from custodymart.functions import is_finite
from custodymart.functions.text import null_if_empty
from custodymart.operators.joins import lookup_join, with_group_totals
from custodymart.operators.quantiles import exact_percentiles
from custodymart.plans.stints import filter_non_duplicates

STATE_YEAR_KEYS = [STATE, "book_out_year"]
OUTCOME_KEYS = [*STATE_YEAR_KEYS, "release_reason"]


def summarize_releases_and_bonds(stints: DataFrame) -> DataFrame:
    """Compute stint counts, stint shares and bond statistics per state, book-out year and release reason."""
    reason = F.coalesce(
        null_if_empty(F.lower(F.trim(RELEASE_REASON))), F.lit("unknown")
    )
    closed = filter_non_duplicates(stints, STINT_ID, BOOK_OUT)
    closed = closed.withColumns(
        {"book_out_year": F.year(BOOK_OUT), "release_reason": reason}
    )

    counts = closed.groupBy(OUTCOME_KEYS).agg(
        F.count_distinct(STINT_ID).alias("stints")
    )
    counts = with_group_totals(
        counts, STATE_YEAR_KEYS, F.sum("stints").alias("all_stints")
    )
    bond_stats = exact_percentiles(
        closed.filter(is_finite(BOND_AMOUNT) & (F.col(BOND_AMOUNT) > 0))
        .select(*OUTCOME_KEYS, STINT_ID, BOND_AMOUNT)
        .distinct(),
        OUTCOME_KEYS,
        BOND_AMOUNT,
        {"bond_median": 0.5},
        F.sum("frequency").alias("bonds"),
        F.sum(F.col(BOND_AMOUNT) * F.col("frequency")).alias("bond_total"),
    )
    return lookup_join(counts, bond_stats, OUTCOME_KEYS, null_matches=True).select(
        *OUTCOME_KEYS,
        "stints",
        (F.col("stints") / F.col("all_stints")).alias("stint_share"),
        F.zeroifnull("bonds").alias("bonds"),
        F.zeroifnull("bond_total").alias("bond_total"),
        "bond_median",
    )
