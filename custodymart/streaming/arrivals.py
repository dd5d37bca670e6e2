"""Streaming input sources: a live inbox directory, or a replay of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart import filesystem
from custodymart.session import new_scratch_path
from custodymart.sources.schemas import SCHEMAS
from custodymart.sources.tables import read_table
from custodymart.streaming.feed import ChangeFeed


class Inbox:
    """A landing directory with one subdirectory per source table, scanned recursively for new Parquet files."""

    def __init__(self, spark: SparkSession, inbox_dir: str):
        self.spark = spark
        self.folder = inbox_dir

    def stream(self, table: str, **options: str) -> DataFrame:
        """Stream the table's files using its declared schema. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.schema(SCHEMAS[table].ddl).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(f"{self.folder}/{table}")

    def run(self, feed: ChangeFeed) -> DataFrame:
        """Process the files that have arrived since the feed's last run, and return its output table."""
        feed.catch_up()
        return feed.table()


class ReplayInbox(Inbox):
    """An inbox that replays every row of stored source tables, unchanged, over several deliveries.

    Rows are hash-partitioned into deliveries regardless of event time, so they arrive out of order. The feed
    is stopped after each delivery and resumed from its checkpoint for the next.
    """

    def __init__(self, spark: SparkSession, data_dir: str, num_deliveries: int = 3):
        super().__init__(spark, new_scratch_path(spark))
        self._data_dir = data_dir
        self._deliveries = num_deliveries
        self._waiting: dict[str, str] = {}

    def stream(self, table: str, **options: str) -> DataFrame:
        source_df = read_table(self.spark, self._data_dir, table)
        deliveries_df = source_df.withColumn(
            "delivery", F.pmod(F.xxhash64("*"), F.lit(self._deliveries))
        )
        self._waiting[table] = new_scratch_path(self.spark)
        deliveries_df.write.partitionBy("delivery").parquet(self._waiting[table])
        filesystem.make_directory(self.spark, f"{self.folder}/{table}")
        return super().stream(table, **options)

    def run(self, feed: ChangeFeed) -> DataFrame:
        for delivery in range(self._deliveries):
            for table, staging_dir in self._waiting.items():
                partition_dir = f"{staging_dir}/delivery={delivery}"
                if filesystem.exists(self.spark, partition_dir):
                    filesystem.move(
                        self.spark, partition_dir, f"{self.folder}/{table}/{delivery}"
                    )
            feed.catch_up()
        return feed.table()
