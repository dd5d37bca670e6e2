"""Tests for stream restarts and redelivery. Feed results are also compared with their ``.sql`` files."""

from collections import Counter
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from custodymart.session import settings
from custodymart.sources.files import DecodedFiles
from custodymart.sources.store import Version
from custodymart.streaming import records
from custodymart.streaming.arrivals import Inbox
from custodymart.streaming.deliveries import DeliveryFeed
from custodymart.streaming.feed import (
    STATE_STORE_SETTINGS,
    ChangeFeed,
    deduplicate_update_stream,
)
from custodymart.streaming.jobs import stream_arrest_bookings, stream_landed_files
from tests.support.compare import assert_same_rows, read_source_rows
from tests.support.files import landed, read_landed_file
from tests.support.spark import get_query_plan, stint, write_tables


@pytest.fixture
def inbox(spark, tmp_path):
    for table in ("detention_stints", "arrests", "landed_files"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox):
    def write_delivery(delivery_name: str, **tables: list[dict]):
        for table, rows in tables.items():
            write_tables(Path(inbox.folder, table, delivery_name), **{table: rows})

    return write_delivery


def run_with_injected_failure(monkeypatch, feed, after_publishing: bool):
    """Run the feed and fail its next batch, just before or just after the batch is published."""
    original_publish = Version.publish

    def failing_publish(version):
        if after_publishing:
            original_publish(version)
        raise OSError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patcher.setattr(Version, "publish", failing_publish)
        feed.catch_up()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_batch_is_counted_exactly_once(
    spark, tmp_path, inbox, deliver, monkeypatch, after_publishing
):
    def build_feed():
        return records.build_book_in_feed(
            inbox.stream("detention_stints"), f"{tmp_path}/feed"
        )

    def collect_counts():
        return build_feed().table().select("book_ins", "child_book_ins").collect()

    assert collect_counts() == []
    deliver("first", detention_stints=[stint("a", "2025-01-01", None)])
    build_feed().catch_up()
    deliver(
        "second",
        detention_stints=[
            stint("a", "2025-01-01", 5, birth_year=2015),
            stint("b", "2025-01-01", 5),
        ],
    )
    run_with_injected_failure(monkeypatch, build_feed(), after_publishing)
    assert collect_counts() == ([(2, 1)] if after_publishing else [(1, 0)])
    build_feed().catch_up()
    assert collect_counts() == [(2, 1)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_aqe_is_enabled_for_batches_of_stateful_stream(tmp_path, inbox, deliver):
    plans = []

    def count_by_stint(batch_df):
        plans.append(get_query_plan(counts_df := batch_df.groupBy("stint_id").count()))
        return counts_df

    deliver("first", detention_stints=[stint("a", "2025-01-01", 5)])
    ChangeFeed(
        deduplicate_update_stream(inbox.stream("detention_stints")),
        f"{tmp_path}/feed",
        per_batch=count_by_stint,
    ).catch_up()
    assert "AdaptiveSparkPlan" in plans[0]


def test_compaction_replaces_earlier_batches_and_preserves_results(
    spark, tmp_path, inbox, deliver
):
    feed = records.build_open_stint_feed(
        inbox.stream("detention_stints"), f"{tmp_path}/feed"
    )
    deliver(
        "first",
        detention_stints=[stint("a", "2025-01-01", 5), stint("b", "2025-01-02", None)],
    )
    feed.catch_up()
    deliver(
        "older",
        detention_stints=[
            stint("a", "2025-01-01", None, published_at=datetime(2025, 2, 1))
        ],
    )
    feed.catch_up()
    feed.compact()
    deliver("third", detention_stints=[stint("c", "2025-01-03", None)])
    feed.catch_up()
    assert_same_rows(feed.table(), [("AHOLD", 2, 1, datetime(2025, 1, 2))])
    assert not [
        file
        for file in feed.table().inputFiles()
        if feed.log.published()[0].path in file
    ]


def test_feed_runs_tiered_compaction_automatically(tmp_path, inbox, deliver):
    for day in range(7):
        deliver(f"day {day}", detention_stints=[stint(str(day), "2025-01-01", 5)])
    feed = ChangeFeed(
        inbox.stream("detention_stints", maxFilesPerTrigger="1"),
        f"{tmp_path}/feed",
        fan_in=2,
    )
    feed.catch_up()
    assert sorted(row.stint_id for row in feed.table().collect()) == list("0123456")
    folders = {Path(file).parent.name for file in feed.table().inputFiles()}
    assert folders == {"changes_since_0", "changes_since_4", "changes"}


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path, inbox, deliver):
    bookings = [
        stint(str(i), "2025-01-01 10:00", None, unique_identifier="unknown")
        for i in range(30)
    ]
    arrest = {
        "unique_identifier": "unknown",
        "apprehension_date_time": datetime(2025, 1, 1, 9),
    }
    deliver(
        "all",
        arrests=[arrest | {"arrest_id": i} for i in range(30)],
        detention_stints=bookings,
    )
    pairs_df = stream_arrest_bookings(
        spark, str(tmp_path), str(tmp_path / "out"), inbox.folder
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        pairs_df.distinct().count() == sum(rows_per_task) == 900
        and len(rows_per_task) > 1
    )


def test_file_content_is_not_shuffled(spark, tmp_path, inbox, deliver, monkeypatch):
    plans, original_staged = [], DecodedFiles.staged
    monkeypatch.setattr(
        DecodedFiles,
        "staged",
        lambda files: plans.append(get_query_plan(files.decoded))
        or original_staged(files),
    )
    deliver(
        "first", landed_files=[landed(1, "holdroom_research", "csv", b"reason\nsome\n")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        DeliveryFeed(inbox.stream("landed_files"), f"{tmp_path}/feed").catch_up()
    decode_node, *upstream_nodes = plans[0][plans[0].index("MapInArrow") :].splitlines()
    nodes_above_scan = takewhile(lambda line: "Scan" not in line, upstream_nodes)
    assert "content" in decode_node and not any(
        "Exchange" in line for line in nodes_above_scan
    )


def test_joined_pair_is_stored_once_despite_late_arrival_and_redelivery(
    spark, tmp_path, inbox, deliver
):
    booking = stint("a", "2025-01-03", None)
    arrest = {"arrest_id": 1, "unique_identifier": "person a"}
    arrest["apprehension_date_time"] = booking["book_in_date_time"].replace(day=1)
    for name, arrests, stints in (
        ("first", [], [booking]),
        ("second", [arrest], []),
        ("again", [arrest], [booking]),
    ):
        deliver(name, arrests=arrests, detention_stints=stints)
        pairs_df = stream_arrest_bookings(
            spark, str(tmp_path), str(tmp_path / "out"), inbox.folder
        )
    assert_same_rows(pairs_df, [(1, "a", "AHOLD", booking["book_in_date_time"], 48.0)])


def test_redelivered_file_is_deduplicated(spark, tmp_path, inbox, deliver, monkeypatch):
    def make_research_file(file_id, content):
        return landed(file_id, "holdroom_research", "csv", content)

    # The undecodable bytes are synthetic test data.
    duplicate_csv = b"reason\nsame\nsame\n"
    corrupt_csv = b"\xff"
    feed = DeliveryFeed(inbox.stream("landed_files"), f"{tmp_path}/feed")
    deliver(
        "first",
        landed_files=[
            make_research_file(5, duplicate_csv),
            make_research_file(6, duplicate_csv),
            make_research_file(7, corrupt_csv),
            make_research_file(8, None),
        ],
    )
    feed.catch_up()
    second_delivery = [
        make_research_file(1, duplicate_csv),
        make_research_file(2, corrupt_csv),
        make_research_file(3, b"reason\nnew\n"),
        landed(4, "notes", "csv", duplicate_csv),
    ]
    deliver("second", landed_files=second_delivery)
    run_with_injected_failure(monkeypatch, feed, after_publishing=True)
    feed.catch_up()

    assert_same_rows(
        feed.table(),
        [("holdroom_research", 7, 1, 2, 2, 2, 3), ("notes", 1, 0, 0, 1, 0, 2)],
    )
    assert_same_rows(
        feed.rows("holdroom_research").select("file_id", "reason"),
        [(5, "same"), (5, "same"), (3, "new")],
    )
    assert all(
        file.error for file in feed.ledger().filter("status != 'loaded'").collect()
    )


def test_delivery_counts_match_sample_files(spark, sample_dir):
    counts, seen_keys = Counter(), set()
    for file in read_source_rows(sample_dir, "landed_files"):
        dataset, rows = file["dataset"], read_landed_file(file)
        dedup_key = dataset, file["file_format"], file["content"]
        error_status = "missing" if file["content"] is None else "failed"
        status = (
            error_status
            if rows is None
            else "repeated" if dedup_key in seen_keys else "loaded"
        )
        counts.update({(dataset, "seen"): 1, (dataset, status): 1})
        counts[dataset, "rows"] += len(rows) - 1 if status == "loaded" else 0
        seen_keys.add(dedup_key)
    columns = ("seen", "missing", "failed", "loaded", "repeated", "rows")
    expected = {
        (dataset, *(counts[dataset, column] for column in columns))
        for dataset, _ in counts
    }
    assert_same_rows(stream_landed_files(spark, sample_dir), expected)
