"""Forward as-of join: match each row to the first event at or after its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.functions import nulls_last_fields
from custodymart.operators.ordered import NEAREST_NON_NULL, later, scan_groups
from custodymart.operators.relational import drop_missing, union_by_name


def next_event_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    event_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the first event with the same ``key`` at or after ``time_col``, or null.

    The first of ``event_cols`` is the event timestamp; the rest are tiebreakers, sorted nulls last. Rows in ``df``
    must be distinct. Both sides are unioned and sorted into one timeline per key to avoid a many-to-many join.
    """
    event_time_col = event_cols[0]
    event_struct = F.struct(event_time_col, *nulls_last_fields(*event_cols[1:]))
    timeline_df = union_by_name(
        [
            drop_missing(df, key, time_col).select(
                key,
                F.col(time_col).cast("timestamp_ntz").alias("time"),
                F.struct("*").alias("row"),
            ),
            drop_missing(events_df, key, event_time_col).select(
                key, F.col(event_time_col).alias("time"), event_struct.alias("event")
            ),
        ]
    )
    # Rows from df have a null event, so they sort before events with the same timestamp.
    backfilled_df = scan_groups(
        timeline_df,
        [key],
        ["time", "event", "row"],
        {output_col: later(NEAREST_NON_NULL, "event")},
    )
    joined_df = drop_missing(backfilled_df, "row").select("row.*", output_col)
    return union_by_name([joined_df, df.filter(F.isnull(key) | F.isnull(time_col))])
