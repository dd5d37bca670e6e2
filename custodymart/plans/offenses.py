"""Classify conviction codes using the offense code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import CONVICTION_CODE
from custodymart.functions.text import offense_code
from custodymart.operators.joins import lookup_join


def with_offense_category(df: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Add the normalized ``offense_code`` and its ``offense_category``, taking the minimum if a code has several."""
    by_code = offense_codes.groupBy(offense_code("code").alias("offense_code"))
    categories_df = by_code.agg(F.min("category").alias("offense_category"))
    normalized_df = df.withColumn("offense_code", offense_code(CONVICTION_CODE))
    # Normalized codes have four digits, so the broadcast table has at most 10,000 rows.
    return lookup_join(normalized_df, F.broadcast(categories_df), ["offense_code"])
