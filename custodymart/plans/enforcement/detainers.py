"""Normalize manually entered detainer records and link them to arrests and detention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ARRESTED_AT, BOOK_IN, PERSON_ID
from custodymart.functions.text import is_blank, null_if_empty, squish
from custodymart.functions.times import (
    ISO_DATE,
    ISO_TIME,
    ISO_TIME_WITH_T,
    US_DATE,
    hours,
    parse_timestamp,
)
from custodymart.operators.asof import next_event_join
from custodymart.plans.enforcement.arrests import BOOKING_WINDOW_HOURS
from custodymart.plans.offenses import with_offense_category
from custodymart.plans.stints import filter_non_duplicates
from custodymart.session import checkpointed

LIFTED_TIME_FORMATS = (ISO_TIME, ISO_TIME_WITH_T, ISO_DATE, US_DATE)

# An arrest is attributed to a detainer request only if it occurs within this many days after it.
ARREST_WINDOW_DAYS = 90


def normalize_detainers(detainers: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Return one normalized row per detainer. ``lifted_unparsed`` flags non-blank lift times that failed to parse."""
    lifted_at = parse_timestamp(F.trim("lifted_text"), LIFTED_TIME_FORMATS)
    return with_offense_category(detainers, offense_codes).select(
        "detainer_id",
        PERSON_ID,
        "prepare_date",
        null_if_empty(F.upper(squish("jail_name"))).alias("jail_name"),
        lifted_at.alias("lifted_at"),
        (~is_blank("lifted_text") & lifted_at.isNull()).alias("lifted_unparsed"),
        "offense_code",
        "offense_category",
    )


def outcomes(detainers: DataFrame, arrests: DataFrame, stints: DataFrame) -> DataFrame:
    """Compute the funnel from detainer request to arrest to book-in, per jail state and request year."""
    arrest_events = arrests.select(PERSON_ID, ARRESTED_AT)
    arrest_bookings = next_event_join(
        arrest_events,
        filter_non_duplicates(stints),
        PERSON_ID,
        ARRESTED_AT,
        [BOOK_IN],
        "booking",
    )
    is_detained = F.col("booking")[BOOK_IN] - F.col(ARRESTED_AT) <= hours(
        BOOKING_WINDOW_HOURS
    )
    arrest_bookings = checkpointed(
        arrest_bookings.select(PERSON_ID, ARRESTED_AT, is_detained.alias("detained"))
    )

    requests = detainers.select("detainer_id", PERSON_ID, "prepare_date", "jail_state")
    joined = next_event_join(
        requests,
        arrest_bookings,
        PERSON_ID,
        "prepare_date",
        [ARRESTED_AT, "detained"],
        "arrest",
    )
    days_to_arrest = F.datediff(
        F.col("arrest")[ARRESTED_AT].cast("date"), "prepare_date"
    )
    is_arrested = days_to_arrest <= ARREST_WINDOW_DAYS
    return joined.groupBy(
        "jail_state", F.year("prepare_date").alias("prepare_year")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.isnotnull(PERSON_ID) & F.isnotnull("prepare_date")).alias(
            "linkable"
        ),
        F.count_if(is_arrested).alias("arrested"),
        F.count_if(is_arrested & F.col("arrest.detained")).alias("detained"),
        F.avg(F.when(is_arrested, days_to_arrest)).alias("average_days_to_arrest"),
    )
