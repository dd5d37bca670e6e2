"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the previous stage's output, and the data directory, whose ``labels`` table is used to
train the two classifiers. All stages but the last return only the ``documents`` columns. Null ids, languages and
sources pass through every stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.llm import queries
from custodymart.llm.batches import prefer_small_batches
from custodymart.llm.corpus import read_corpus_table
from custodymart.llm.domains import with_domain_posteriors
from custodymart.llm.line_dedup import dedup_lines
from custodymart.llm.mixing import resample, with_sampling_rates
from custodymart.llm.near_dedup import drop_near_duplicates
from custodymart.llm.packing import pack_documents, explode_pieces
from custodymart.llm.toxicity import score_toxicity
from custodymart.session import build_session, checkpointed, temporary_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null or empty texts and duplicate rows are kept."""
    prefer_small_batches(spark)
    model = queries.train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, model)
        .filter(F.col("score") < queries.TOXICITY_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents left with only whitespace as a result.

    Texts that were already null or blank, and duplicate rows, are unchanged.
    """
    has_removed_lines = F.col("removed_lines") > 0
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS)).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate repeated rows. Blank texts are kept."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain and source proportions. Texts with no words are dropped."""
    prefer_small_batches(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    classifier = queries.train_domain_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    mixture = queries.fit_target_mixture(
        queries.build_membership_table(docs, classifier), classifier
    )
    # Reclassifying the texts is cheaper than shuffling them for a join with their sampling rates.
    return resample(
        with_sampling_rates(with_domain_posteriors(docs, classifier), mixture)
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return one row per piece, with its position and token ids."""
    prefer_small_batches(spark)
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
