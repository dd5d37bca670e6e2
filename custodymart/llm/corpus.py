"""Shared helpers for the corpus operators, including document keys and pass-through of input columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from custodymart.session import checkpointed

# Replaces a null doc_id in document keys, so null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_KEYS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a key that identifies and orders documents, even if ``doc_id`` is null or shared by different texts.

    Rows with the same id and text get the same key and are treated as duplicates of one document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest"))


def doc_id_from_key(key: str) -> Column:
    """Extract the ``doc_id`` from a document key column."""
    return F.nullif(F.col(key)["id"], F.lit(NULL_ID_SENTINEL))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_with_results(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the :func:`pack_row` struct and add ``results``, replacing any input columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame inlined in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def materialize_join_keys(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table of numeric join keys. It is broadcast if its row count is small, else shuffled."""
    keys_df = checkpointed(keys_df)
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, each joined with its ``label_col`` from ``labels_df``.

    Null ids and labels are ignored. Each id is deduplicated to its maximum label and its first row by document
    key. Only the sampled labels are broadcast, so the texts of other documents are never shuffled.
    """
    valid_labels_df = (
        labels_df.filter(F.isnotnull("doc_id") & F.isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = docs.select("doc_id", document_key().alias("doc"), pack_row()).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = labelled_df.groupBy("doc_id", "label").agg(
        F.min_by("row", "doc").alias("row")
    )
    return unpack_with_results(examples_df, {label_col: F.col("label")})
