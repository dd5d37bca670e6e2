"""Entry points that run a feed over all available data and return its output table.

With ``inbox_dir`` and ``out_dir``, a job incrementally processes the files that have arrived since its last run.
Without them, it replays the tables in ``data_dir`` from the start. Lookup tables always come from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.directory.geocoding import make_gazetteer_resolver
from custodymart.session import resolve_output_dir
from custodymart.sources.tables import read_tables
from custodymart.streaming import records
from custodymart.streaming.arrivals import Inbox, ReplayInbox
from custodymart.streaming.deliveries import DeliveryFeed


def stream_fact_stints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Append incoming stint rows to the fact table, dropping redelivered duplicates."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "fact_stints_feed")
    return inbox.run(
        records.build_fact_feed(inbox.stream("detention_stints"), feed_dir)
    )


def stream_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per hold-room breach as it is published, enriched with the room's office and city."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "breach_alerts_feed")
    xwalk_df, research_df = read_tables(
        spark, data_dir, "holdroom_office_xwalk", "holdroom_research"
    )
    return inbox.run(
        records.build_breach_alert_feed(
            inbox.stream("detention_stints"), xwalk_df, research_df, feed_dir
        )
    )


def stream_daily_book_ins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain daily book-in counts per facility, including all late-arriving rows."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "daily_book_ins_feed")
    return inbox.run(
        records.build_book_in_feed(inbox.stream("detention_stints"), feed_dir)
    )


def stream_open_stints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Track the open stints in each facility as book-outs and corrections arrive."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "open_stints_feed")
    return inbox.run(
        records.build_open_stint_feed(inbox.stream("detention_stints"), feed_dir)
    )


def stream_arrest_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Match arrests to hold-room book-ins within 48 hours, using a stream-stream join."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "arrest_bookings_feed")
    return inbox.run(
        records.build_arrest_booking_feed(
            inbox.stream("arrests"), inbox.stream("detention_stints"), feed_dir
        )
    )


def stream_population_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each facility's four-week mean and peak population as daily counts arrive."""
    inbox, feed_dir = _open(
        spark, data_dir, out_dir, inbox_dir, "population_windows_feed"
    )
    return inbox.run(
        records.build_population_window_feed(
            inbox.stream("facility_population"), feed_dir
        )
    )


def stream_new_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Geocode addresses missing from the published office directory, once each, as listing pages arrive."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "new_addresses_feed")
    offices_df, gazetteer_df = read_tables(spark, data_dir, "offices", "gazetteer")
    pages_df = inbox.stream("listing_pages")
    return inbox.run(
        records.build_new_address_feed(
            pages_df, offices_df, make_gazetteer_resolver(gazetteer_df), feed_dir
        )
    )


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest files as they land, deduplicating redelivered files so that their rows are loaded only once."""
    inbox, feed_dir = _open(spark, data_dir, out_dir, inbox_dir, "landed_files_feed")
    return inbox.run(DeliveryFeed(inbox.stream("landed_files"), feed_dir))


def _open(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    inbox_dir: str | None,
    feed_name: str,
) -> tuple[Inbox, str]:
    """Return the feed's inbox and output directory. A checkpoint is tied to one inbox, so set both or neither."""
    if bool(out_dir) != bool(inbox_dir):
        raise ValueError(
            "Give a feed both an inbox and an output folder, or neither to replay the stored tables."
        )
    inbox = Inbox(spark, inbox_dir) if inbox_dir else ReplayInbox(spark, data_dir)
    return inbox, f"{resolve_output_dir(spark, out_dir)}/{feed_name}"
