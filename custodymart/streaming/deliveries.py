"""Ingest files as they land, deduplicating them by dataset, file format and content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.functions.measures import total
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import union_by_name
from custodymart.plans.ingest.loading import write_datasets
from custodymart.session import checkpointed
from custodymart.sources.files import decode_files
from custodymart.sources.store import Version
from custodymart.streaming.feed import CHANGES_TABLE, ChangeFeed

DELIVERY_KEY = ["dataset", "file_format", "digest"]
OUTCOME_COLUMNS = ["status", "row_count", "error"]
LEDGER_SCHEMA = (
    "file_id bigint, file_name string, dataset string, file_format string, digest string, "
    "status string, row_count bigint, error string, repeat boolean"
)


class DeliveryFeed(ChangeFeed):
    """Appends each new file's rows to its dataset's table, and records every file's outcome in a ledger.

    The ledger also serves as the deduplication state. Each file is decoded by the task that reads it, so its
    content is never shuffled; duplicates are detected by digest and their rows dropped. A micro-batch's rows and
    ledger entries are published atomically.
    """

    def store(self, batch_df: DataFrame, version: Version) -> None:
        digest = F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest")
        files_df = checkpointed(
            batch_df.select("file_id", "file_name", "dataset", "file_format", digest)
        )
        prior_outcomes_df = (
            self.ledger(before=version.number)
            .filter(~F.col("repeat"))
            .select(*DELIVERY_KEY, *OUTCOME_COLUMNS)
        )

        new_files_df = (
            files_df.groupBy(DELIVERY_KEY)
            .agg(F.min("file_id").alias("file_id"))
            .join(prior_outcomes_df, DELIVERY_KEY, "left_anti")
        )
        decoded = (
            decode_files(batch_df, in_place=True)
            .of_files(checkpointed(new_files_df.select("file_id")))
            .staged()
        )
        write_datasets(decoded, version)

        new_outcomes_df = decoded.receipts().join(
            files_df.select("file_id", "digest"), "file_id"
        )
        outcomes_df = union_by_name(
            [
                prior_outcomes_df,
                new_outcomes_df.select(
                    *DELIVERY_KEY,
                    *OUTCOME_COLUMNS,
                    F.col("file_id").alias("decoded_file"),
                ),
            ]
        )
        is_duplicate = ~F.col("file_id").eqNullSafe(F.col("decoded_file"))
        version.write(
            CHANGES_TABLE,
            lookup_join(files_df, outcomes_df, DELIVERY_KEY)
            .withColumn("repeat", is_duplicate)
            .drop("decoded_file"),
        )

    def ledger(self, before: int | None = None) -> DataFrame:
        """Return one row per file seen, with its status, row count or error message, and duplicate flag."""
        return self.log.read_appended(CHANGES_TABLE, LEDGER_SCHEMA, before)

    def rows(self, dataset: str) -> DataFrame:
        """Return all rows loaded for ``dataset`` so far."""
        return self.log.read_appended(dataset)

    def table(self) -> DataFrame:
        """Return file counts by outcome and the number of rows loaded for each dataset."""
        status = F.col("status")
        is_duplicate = F.col("repeat")
        is_first_load = (status == "loaded") & ~is_duplicate
        return (
            self.ledger()
            .groupBy("dataset")
            .agg(
                F.count("*").alias("files_seen"),
                F.count_if(status == "missing").alias("files_missing"),
                F.count_if(status == "failed").alias("files_failed"),
                F.count_if(is_first_load).alias("files_loaded"),
                F.count_if((status == "loaded") & is_duplicate).alias("files_repeated"),
                total(F.when(is_first_load, F.col("row_count"))).alias("rows_loaded"),
            )
        )
