"""Column expressions for timestamps, durations and ages.

Source records hold wall-clock times without a time zone. All expressions use ``timestamp_ntz``, so
results do not depend on the session time zone or its daylight saving rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName, as_column

SECONDS_PER_UNIT = {"second": 1, "hour": 3_600, "day": 86_400}

# Supported timestamp formats, as regular expressions that must match the whole string.
ISO_DATE = r"\d{4}-\d\d-\d\d"
ISO_TIME = ISO_DATE + r" \d\d:\d\d:\d\d"
ISO_TIME_WITH_T = ISO_DATE + r"T\d\d:\d\d:\d\d"
ISO_ANY_PRECISION = ISO_DATE + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
US_DATE = r"(?<month>\d\d)/(?<day>\d\d)/(?<year>\d{4})"

# Excel serial dates count days from this epoch; the range covers the years 1 to 9999.
SERIAL_EPOCH = datetime(1899, 12, 30)
SERIAL_RANGE = (-693_593, 2_958_465.99999)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would apply the local time zone instead."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours(num_hours: int | Column) -> Column:
    """Return an interval of ``num_hours`` hours, for timestamp arithmetic and duration comparisons."""
    return F.lit(timedelta(hours=1)) * num_hours


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds, hours or days; negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / SECONDS_PER_UNIT[unit]


def duration_at_least(
    start: ColumnOrName, end: ColumnOrName, min_hours: int | Column
) -> Column:
    """Return true if the duration is at least ``min_hours``, with microsecond precision."""
    return as_column(end) - as_column(start) >= hours(min_hours)


def split_at_cutoff(time: ColumnOrName, cutoff: datetime) -> tuple[Column, Column]:
    """Return the predicates ``time < cutoff`` and ``time >= cutoff``. A null timestamp satisfies neither."""
    return as_column(time) < timestamp_ntz_literal(cutoff), as_column(
        time
    ) >= timestamp_ntz_literal(cutoff)


def period_start(time: ColumnOrName, unit: str) -> Column:
    """Truncate ``time`` to the first date of its week (Monday), month, quarter or year."""
    return F.trunc(as_column(time).cast("date"), unit)


def first_midnight(time: ColumnOrName) -> Column:
    """Return the date of the first midnight at or after ``time``."""
    return F.date_add(
        (as_column(time) - F.lit(timedelta(microseconds=1))).cast("date"), 1
    )


def calendar_age(time: ColumnOrName, birth_year: ColumnOrName) -> Column:
    """Return the year of ``time`` minus the birth year. Full birth dates are not published."""
    return F.year(time) - as_column(birth_year).cast("long")


def age_band(age: Column, min_adult_age: int, max_adult_age: int) -> Column:
    """Bucket ``age`` as ``child``, ``adult`` (bounds inclusive) or ``elderly``, or ``unknown`` if null."""
    return (
        F.when(age < min_adult_age, "child")
        .when(age > max_adult_age, "elderly")
        .when(age.isNull(), "unknown")
        .otherwise("adult")
    )


def parse_timestamp(
    text: ColumnOrName, forms: Iterable[str] = (ISO_ANY_PRECISION,)
) -> Column:
    """Parse text matching one of the patterns in ``forms``. Return null for other text and invalid dates or times."""
    text, forms = as_column(text), tuple(forms)
    iso_text = (
        F.regexp_replace(text, US_DATE, "${year}-${month}-${day}")
        if US_DATE in forms
        else text
    )
    return F.when(
        text.rlike(rf"\A(?:{'|'.join(forms)})\z"), iso_text.try_cast("timestamp_ntz")
    )


def from_excel_serial(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest second."""
    seconds = F.floor(days * SECONDS_PER_UNIT["day"] + 0.5)
    return F.when(
        days.between(*SERIAL_RANGE),
        timestamp_ntz_literal(SERIAL_EPOCH) + F.lit(timedelta(seconds=1)) * seconds,
    )
