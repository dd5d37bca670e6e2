"""Streaming change feeds for stints, arrests, population reports and listing pages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import (
    ADDRESS,
    ARREST_ID,
    ARRESTED_AT,
    BOOK_IN,
    BOOK_OUT,
    FACILITY_CODE,
    HEAD_COUNT,
    OFFICE_ID,
    PERSON_ID,
    PUBLISHED_AT,
    REPORT_DATE,
    ROOM_CODE,
    STINT_ID,
)
from custodymart.functions import is_true
from custodymart.functions.times import elapsed, hours, period_start
from custodymart.operators.joins import lookup_join, anti_join
from custodymart.operators.relational import last_per_key, drop_missing
from custodymart.plans.directory.geocoding import Resolver, resolve_addresses
from custodymart.plans.directory.listings import extract_addresses
from custodymart.plans.hold_rooms.breaches import filter_breaches, with_limit_and_hours
from custodymart.plans.mart.derived import stint_facts
from custodymart.plans.stints import filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed
from custodymart.streaming.feed import (
    ChangeFeed,
    deduplicate_append_stream,
    deduplicate_update_stream,
)


def build_fact_feed(stints: DataFrame, feed_dir: str) -> ChangeFeed:
    """Build a feed of distinct fact rows. Redelivered rows are deduplicated no matter how late they arrive."""
    return ChangeFeed(deduplicate_update_stream(stint_facts(stints)), feed_dir)


def build_breach_alert_feed(
    stints: DataFrame,
    xwalk: DataFrame,
    research: DataFrame,
    feed_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> ChangeFeed:
    """Build a feed of breach alerts, enriched with each room's office and researched city.

    Emits one alert per distinct combination of stint, room, book-in time and book-out time.
    """
    offices = xwalk.groupBy(F.col(ROOM_CODE).alias(FACILITY_CODE)).agg(
        F.max(OFFICE_ID).alias(OFFICE_ID)
    )
    cities = research.groupBy(F.col(ROOM_CODE).alias(FACILITY_CODE)).agg(
        F.max("address_city").alias("research_city")
    )

    def enrich_breaches(breaches: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(
                with_limit_and_hours(breaches, policy), offices, [FACILITY_CODE]
            ),
            cities,
            [FACILITY_CODE],
        )

    return ChangeFeed(
        deduplicate_update_stream(filter_breaches(stints, policy)),
        feed_dir,
        per_batch=enrich_breaches,
    )


def build_book_in_feed(
    stints: DataFrame, feed_dir: str, policy: Policy = DEFAULT_POLICY
) -> ChangeFeed:
    """Build a feed of distinct stint counts, total and for children, per facility and book-in date.

    A stint is added to the total when it first arrives, and to the child count when it first arrives as a
    child's stint. Each micro-batch stores the count deltas.
    """
    group_keys = [FACILITY_CODE, "book_in_date"]
    child_flags = F.when(is_true(policy.is_child()), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    book_ins = filter_non_duplicates(stints, STINT_ID, BOOK_IN).select(
        FACILITY_CODE,
        F.col(BOOK_IN).cast("date").alias("book_in_date"),
        STINT_ID,
        F.explode(child_flags).alias("as_child"),
    )

    def compute_deltas(new_book_ins: DataFrame) -> DataFrame:
        return new_book_ins.groupBy(group_keys).agg(
            F.count_if(~F.col("as_child")).alias("book_ins"),
            F.count_if("as_child").alias("child_book_ins"),
        )

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(group_keys).agg(
            *(F.sum(name).alias(name) for name in ("book_ins", "child_book_ins"))
        )

    return ChangeFeed(
        deduplicate_update_stream(book_ins),
        feed_dir,
        per_batch=compute_deltas,
        merge=sum_deltas,
    )


def build_open_stint_feed(stints: DataFrame, feed_dir: str) -> ChangeFeed:
    """Build a feed of open and closed stint counts per facility, using each stint's latest published version."""

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return last_per_key(
            versions, [STINT_ID], [PUBLISHED_AT, BOOK_OUT, BOOK_IN, FACILITY_CODE]
        )

    def aggregate_by_facility(latest_stints: DataFrame) -> DataFrame:
        is_open = F.isnull(BOOK_OUT)
        return latest_stints.groupBy(FACILITY_CODE).agg(
            F.count_if(is_open).alias("open_stints"),
            F.count_if(~is_open).alias("closed_stints"),
            F.min(F.when(is_open, F.col(BOOK_IN))).alias("oldest_open_book_in"),
        )

    return ChangeFeed(
        get_latest_versions(filter_non_duplicates(stints, STINT_ID)),
        feed_dir,
        merge=get_latest_versions,
        report=aggregate_by_facility,
    )


def build_arrest_booking_feed(
    arrests: DataFrame,
    stints: DataFrame,
    feed_dir: str,
    window_hours: int = 48,
    policy: Policy = DEFAULT_POLICY,
    num_salts: int = 3,
) -> ChangeFeed:
    """Join each arrest to the person's hold-room book-ins within the window, regardless of arrival order.

    The join key includes a time bucket at least as long as the window. This spreads a skewed person id over
    many tasks and only compares rows in the same or adjacent buckets. Within a bucket, each side is salted by
    its id and replicated across the other side's salt values, so each pair matches in exactly one of the
    ``num_salts ** 2`` combinations. ``num_salts`` must not change for the lifetime of a feed.
    """

    def time_bucket(time_col: str) -> Column:
        return F.floor(
            F.unix_date(F.col(time_col).cast("date")) / math.ceil(window_hours / 24)
        )

    def with_salts(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        df = df.withColumn(salt_col, F.pmod(F.hash(id_col), F.lit(num_salts)))
        return df.withColumn(other_salt_col, F.explode(F.lit(list(range(num_salts)))))

    arrests = deduplicate_append_stream(
        drop_missing(arrests, PERSON_ID, ARRESTED_AT).select(
            ARREST_ID, PERSON_ID, ARRESTED_AT
        )
    )
    arrests = arrests.withColumn(
        "slot",
        F.explode(F.array(time_bucket(ARRESTED_AT), time_bucket(ARRESTED_AT) + 1)),
    )
    bookings = filter_non_duplicates(stints, STINT_ID, PERSON_ID, BOOK_IN).filter(
        policy.is_hold_room()
    )
    bookings = deduplicate_append_stream(
        bookings.select(PERSON_ID, STINT_ID, FACILITY_CODE, BOOK_IN)
    ).withColumn("slot", time_bucket(BOOK_IN))
    pairs = (
        with_salts(arrests, ARREST_ID, "arrest_salt", "stint_salt")
        .join(
            with_salts(bookings, STINT_ID, "stint_salt", "arrest_salt"),
            [PERSON_ID, "slot", "arrest_salt", "stint_salt"],
        )
        .filter(
            (F.col(BOOK_IN) - F.col(ARRESTED_AT)).between(hours(0), hours(window_hours))
        )
        .select(
            ARREST_ID,
            STINT_ID,
            FACILITY_CODE,
            BOOK_IN,
            elapsed(ARRESTED_AT, BOOK_IN, "hour").alias("hours_to_book_in"),
        )
    )
    return ChangeFeed(pairs, feed_dir, output_mode="append")


def build_population_window_feed(
    population: DataFrame, feed_dir: str, weeks: int = 4
) -> ChangeFeed:
    """Build a feed of mean and peak head count per facility over ``weeks``-week sliding windows starting each Monday."""
    week_start = period_start(REPORT_DATE, "week")
    window_keys = [FACILITY_CODE, "window_start"]
    metric_cols = ["reports", "average_population", "max_population"]
    window_stats = (
        drop_missing(population, REPORT_DATE, HEAD_COUNT)
        .withColumn(
            "window_start",
            F.explode(
                F.array(
                    *(
                        F.date_sub(week_start, 7 * weeks_back)
                        for weeks_back in range(weeks)
                    )
                )
            ),
        )
        .groupBy(window_keys)
        .agg(F.count("*"), F.avg(HEAD_COUNT), F.max(HEAD_COUNT))
        .toDF(*window_keys, *metric_cols)
    )
    # A window's report count increases with every update, so the row with the highest count is the latest.
    return ChangeFeed(
        window_stats,
        feed_dir,
        merge=lambda updates: last_per_key(updates, window_keys, metric_cols),
    )


def build_new_address_feed(
    pages: DataFrame, published: DataFrame, resolver: Resolver, feed_dir: str
) -> ChangeFeed:
    """Build a feed of listed addresses missing from the ``published`` directory, geocoding each once on first arrival."""

    def geocode_new_addresses(addresses: DataFrame) -> DataFrame:
        return resolve_addresses(
            checkpointed(anti_join(addresses, published, [ADDRESS])), resolver
        )

    return ChangeFeed(
        deduplicate_update_stream(drop_missing(extract_addresses(pages), ADDRESS)),
        feed_dir,
        per_batch=geocode_new_addresses,
    )
