"""Parameters and row-level predicates for the detention standard used by the reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.columns import (
    BIRTH_YEAR,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    CRIMINALITY,
    FINAL_ORDER,
)
from custodymart.functions import ColumnOrName
from custodymart.functions.text import matches_ilike
from custodymart.functions.times import (
    age_band,
    calendar_age,
    duration_at_least,
    split_at_cutoff,
)


@dataclass(frozen=True)
class Policy:
    """Policy limits, dates and category patterns. Pass a modified copy to any report for what-if analysis.

    Detention in a hold room is limited to ``limit_hours``. A waiver raised the limit to ``waiver_limit_hours``
    for people booked out on or after ``waiver_start``. Children and the elderly must not be placed in
    hold rooms at all. ``as_of`` is the data cutoff, used as the end time when measuring open stints.
    """

    hold_room_pattern: str = "%HOLD"
    limit_hours: int = 12
    waiver_limit_hours: int = 72
    waiver_start: datetime = datetime(2025, 6, 24)
    reporting_split: datetime = datetime(2025, 1, 1)
    as_of: datetime = datetime(2026, 1, 1)
    child_below: int = 18
    elderly_above: int = 70
    non_criminal_pattern: str = "1%"
    final_order_value: str = "YES"

    def is_hold_room(self, facility_code: ColumnOrName = FACILITY_CODE) -> Column:
        return matches_ilike(facility_code, self.hold_room_pattern)

    def limit_in_force(self, book_out: ColumnOrName = BOOK_OUT) -> Column:
        """Return the limit in hours for a hold ending at ``book_out``, or null if the hold is still open."""
        is_pre_waiver, is_under_waiver = split_at_cutoff(book_out, self.waiver_start)
        return F.when(is_pre_waiver, self.limit_hours).when(
            is_under_waiver, self.waiver_limit_hours
        )

    def is_breach(self) -> Column:
        """Return whether a stint lasted at least the applicable limit, or null if either timestamp is null."""
        return duration_at_least(BOOK_IN, BOOK_OUT, self.limit_in_force())

    def age_band(self) -> Column:
        """Classify age in the book-in year as ``child``, ``adult``, ``elderly`` or ``unknown``."""
        return age_band(
            calendar_age(BOOK_IN, BIRTH_YEAR), self.child_below, self.elderly_above
        )

    def is_child(self) -> Column:
        return self.age_band() == "child"

    def is_elderly(self) -> Column:
        return self.age_band() == "elderly"

    def is_non_criminal(self, criminality: ColumnOrName = CRIMINALITY) -> Column:
        return matches_ilike(criminality, self.non_criminal_pattern)

    def has_final_order(self) -> Column:
        return F.col(FINAL_ORDER) == self.final_order_value


DEFAULT_POLICY = Policy()
