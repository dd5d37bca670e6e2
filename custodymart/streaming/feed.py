"""Write a stream to a stored table with fault tolerance across restarts, retries and executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodymart.operators.relational import empty_table
from custodymart.session import checkpointed, is_local, settings, temporary_scratch
from custodymart.sources.store import Version, VersionedFolder

CHANGES_TABLE = "changes"

# State is never evicted, so keep it on disk in RocksDB and upload only the changelog with each micro-batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_update_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. This aggregates them before the shuffle.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_append_stream(stream_df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_update_stream`, but for the ``append`` output mode required by stream-stream joins."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).distinct()


@dataclass(frozen=True)
class ChangeFeed:
    """A stream and the directory that stores its change log.

    Each micro-batch writes only its changes and is published as a version numbered by its batch ID. A retried
    batch reuses its ID, which makes writes idempotent. There are three optional transformations:
    ``per_batch`` converts a micro-batch into the changes to store, ``merge`` reduces the changes from many
    batches to one row per key, and ``report`` builds the output table from the merged rows.

    Compaction is tiered: every ``fan_in`` batches are compacted into one directory, as are every ``fan_in`` of
    those, and so on. Read and write amplification therefore grow logarithmically with the number of batches.
    """

    stream: DataFrame
    folder: str
    per_batch: Callable[[DataFrame], DataFrame] | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    report: Callable[[DataFrame], DataFrame] | None = None
    output_mode: str = "update"
    fan_in: int = 8

    @property
    def log(self) -> VersionedFolder:
        return VersionedFolder(self.stream.sparkSession, self.folder)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._publish
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        spark = self.stream.sparkSession
        with settings(spark, _stream_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def table(self) -> DataFrame:
        """Return the output table as of the last published micro-batch."""
        if self.log.published():
            changes_df = self.log.read_appended(CHANGES_TABLE)
        else:
            changes_df = empty_table(self.stream.sparkSession, self.stream.schema)
            changes_df = self.per_batch(changes_df) if self.per_batch else changes_df
        merged_df = self.merge(changes_df) if self.merge else changes_df
        return self.report(merged_df) if self.report else merged_df

    def compact(self) -> None:
        """Compact all published micro-batches into one directory. Safe to call while the feed is running."""
        if self.log.published():
            self.log.compact(self.log.current(), CHANGES_TABLE, self.merge)

    def store(self, batch_df: DataFrame, version: Version) -> None:
        """Write one micro-batch's changes to ``version``."""
        if self.per_batch:
            # Evaluating a batch commits the stream's state, so materialize it once and in full. Stateful
            # streams also disable adaptive query execution, so run joins in the session that started the feed.
            batch_df = self.per_batch(
                checkpointed(batch_df, read_in=self.stream.sparkSession)
            )
        version.write(CHANGES_TABLE, batch_df)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession), self.log.publishing(
            batch_id
        ) as version:
            self.store(batch_df, version)
        compaction_span = 1
        while self.fan_in > 1 and (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        if compaction_span > 1:
            self.log.compact(
                version, CHANGES_TABLE, self.merge, since=batch_id + 1 - compaction_span
            )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config overrides for starting a query. Its checkpoint pins them for later runs."""
    overrides = {
        name: value
        for name, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        # Stateful stages are not coalesced at runtime, and local mode gains nothing from more state stores than cores.
        overrides["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return overrides
