"""Per-person timeline analysis of stints: chained holds and overdue open stints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, BOOK_OUT, FACILITY_CODE, PERSON_ID, STINT_ID
from custodymart.functions import is_true
from custodymart.functions.times import (
    duration_at_least,
    elapsed,
    hours,
    timestamp_ntz_literal,
)
from custodymart.operators.joins import lookup_join
from custodymart.operators.ordered import (
    MAX,
    MIN,
    NEAREST_NON_NULL,
    earlier,
    later,
    scan_groups,
)
from custodymart.operators.relational import drop_missing, union_by_name
from custodymart.plans.stints import (
    is_completed,
    merge_stint_versions,
    time_held,
    filter_non_duplicates,
)
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed


def find_chained_holds(
    stints: DataFrame, max_gap_hours: int = 2, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sessionize each person's hold-room stints into chains of two or more, with gaps of at most ``max_gap_hours``.

    ``hidden_breach`` flags a chain that reached the limit although none of its individual stints did.
    """
    completed_holds = filter_non_duplicates(stints, PERSON_ID).filter(
        policy.is_hold_room() & is_completed()
    )
    order_cols = [BOOK_IN, BOOK_OUT, STINT_ID, FACILITY_CODE]
    continues_chain = is_true(
        F.col(BOOK_IN) - F.col("held_until") <= hours(max_gap_hours)
    )
    new_chain_start = F.when(~continues_chain, F.col(BOOK_IN))
    windowed = scan_groups(
        completed_holds.select(PERSON_ID, *order_cols),
        [PERSON_ID],
        order_cols,
        {"held_until": earlier(MAX, BOOK_OUT), "next_book_in": later(MIN, BOOK_IN)},
        {"earlier_start": earlier(MAX, new_chain_start)},
    )
    # Most holds are not part of a chain. Filter them out before the expensive distinct counts.
    chained_holds = windowed.filter(
        continues_chain
        | (F.col("next_book_in") - F.col(BOOK_OUT) <= hours(max_gap_hours))
    )
    chains = chained_holds.groupBy(
        PERSON_ID, F.coalesce(new_chain_start, "earlier_start").alias("chain_start")
    ).agg(
        F.max(BOOK_OUT).alias("chain_end"),
        F.count_distinct(STINT_ID).alias("stints"),
        F.count_distinct(FACILITY_CODE).alias("rooms"),
        elapsed(F.min(BOOK_IN), F.max(BOOK_OUT), "hour").alias("chain_hours"),
        F.max(time_held("hour")).alias("longest_hours"),
    )
    limit_hours = policy.limit_in_force("chain_end")
    is_hidden_breach = (F.col("chain_hours") >= limit_hours) & (
        F.col("longest_hours") < limit_hours
    )
    return chains.filter(F.col("stints") > 1).withColumn(
        "hidden_breach", is_hidden_breach
    )


def find_overdue_open_stints(
    stints: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return hold-room stints still open past the waiver limit, with the person's next book-in under another stint.

    A later book-in suggests that the book-out was never recorded, rather than that the person is still there.
    """
    as_of = timestamp_ntz_literal(policy.as_of)
    hold_stints = merge_stint_versions(
        stints.filter(policy.is_hold_room()), F.min(PERSON_ID).alias(PERSON_ID)
    )
    overdue = hold_stints.filter(
        F.isnull(BOOK_OUT)
        & duration_at_least(BOOK_IN, as_of, policy.waiver_limit_hours)
    )
    hours_open = elapsed(BOOK_IN, as_of, "hour").alias("hours_open")
    overdue = checkpointed(
        overdue.select(FACILITY_CODE, STINT_ID, PERSON_ID, BOOK_IN, hours_open)
    )
    bookings = filter_non_duplicates(stints, PERSON_ID, STINT_ID, BOOK_IN)
    return lookup_join(
        overdue,
        _find_next_other_book_in(overdue, bookings),
        [PERSON_ID, BOOK_IN, STINT_ID],
    )


def _find_next_other_book_in(probes: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each probe row (person, book-in, stint), find the person's next book-in with a different stint ID.

    This is the next booking timestamp, unless all bookings at that time belong to the probe's own stint. In that
    case it is the first timestamp after the run of bookings that belong only to that stint.
    """
    probes = drop_missing(probes, PERSON_ID).select(
        PERSON_ID, BOOK_IN, F.col(STINT_ID).alias("asker"), STINT_ID
    )
    bookings = lookup_join(
        bookings, probes.select(PERSON_ID).distinct(), [PERSON_ID], "left_semi"
    )
    # A timestamp keeps its stint ID only if all its bookings share it. Bookings have a null `asker`, so they sort before probes.
    unique_stint_id = F.when(F.min(STINT_ID) == F.max(STINT_ID), F.min(STINT_ID)).alias(
        STINT_ID
    )
    is_booking = F.isnull("asker")
    next_is_other_stint = ~is_true(F.col(f"next.{STINT_ID}") == F.col(STINT_ID))
    other_book_in = F.when(next_is_other_stint, F.col(f"next.{BOOK_IN}"))
    windowed = scan_groups(
        checkpointed(
            union_by_name([probes, bookings.select(PERSON_ID, BOOK_IN, STINT_ID)])
        ),
        [PERSON_ID],
        [BOOK_IN, "asker"],
        {
            "next": later(
                NEAREST_NON_NULL, F.when(is_booking, F.struct(BOOK_IN, STINT_ID))
            )
        },
        {"run_end": later(NEAREST_NON_NULL, F.when(is_booking, other_book_in))},
        collapse=lambda df: df.groupBy(PERSON_ID, BOOK_IN, "asker").agg(
            unique_stint_id
        ),
    )
    next_book_in = F.coalesce(other_book_in, "run_end").alias("next_book_in")
    return windowed.filter(~is_booking).select(
        PERSON_ID, BOOK_IN, STINT_ID, next_book_in
    )
