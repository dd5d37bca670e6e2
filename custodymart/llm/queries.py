"""Queries that run the LLM operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodymart.llm import domains
from custodymart.llm.corpus import (
    read_corpus_table,
    sample_labelled_docs,
    text_or_empty,
)
from custodymart.llm.licenses import scan_licenses
from custodymart.llm.line_dedup import dedup_lines
from custodymart.llm.mixing import (
    Mixture,
    fit_mixture,
    compute_tempered_source_weights,
    with_sampling_rates,
)
from custodymart.llm.near_dedup import find_near_duplicates
from custodymart.llm.neighbours import build_index, search_index
from custodymart.llm.packing import pack_documents, explode_pieces
from custodymart.llm.sharding import assign_shards
from custodymart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from custodymart.session import checkpointed

NUM_NEIGHBOURS = 20
# Vectors whose id is a multiple of this are used as queries.
QUERY_STRIDE = 20
MIN_INDEX_SHARDS = 8

NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5

# The target mixture. A high-quality document's domain is its language; low-quality documents share one domain.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.11, LOW_QUALITY: 0.03}
SOURCE_EXPONENT = 0.5
# Sample half of the corpus's tokens, without repeating any document.
TOKEN_BUDGET, MAX_RATE = 0.5, 1.0

NUM_SHARDS = 24
# Storage overhead per document, in addition to its text.
RECORD_HEADER_BYTES = 8

# DuckDB reference query for near_dedup. It compares every pair of documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words
    WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the positions of those runs."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(embeddings, min_shards=MIN_INDEX_SHARDS)
    return search_index(
        index, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the ``held_out`` fold (20%) are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
        "matched_clauses",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = train_domain_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    memberships = build_membership_table(docs, classifier)
    posteriors = [
        F.col("posteriors")[i].alias(f"p_{name}")
        for i, name in enumerate(classifier.domains)
    ]
    with_rates = with_sampling_rates(
        memberships, fit_target_mixture(memberships, classifier)
    )
    return with_rates.select(
        "doc_id", "source", "tokens", "rate", "copies", *posteriors
    )


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest that assigns all documents to 24 shards whose row counts differ by at most one."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    balance_policy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        *records.columns, balance_policy, "shard", "slot", grown_shard, "hops"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed 2,048-token sequences."""
    return explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame
) -> domains.DomainClassifier:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` on documents that have a quality label."""
    examples = sample_labelled_docs(
        docs.select("doc_id", "text", "lang"), labels, "quality", domains.MAX_EXAMPLES
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    return domains.fit_domain_classifier(
        examples.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )


def build_membership_table(
    docs: DataFrame, classifier: domains.DomainClassifier
) -> DataFrame:
    return checkpointed(
        domains.with_domain_posteriors(docs, classifier).select(
            "doc_id", "source", "tokens", "posteriors"
        )
    )


def fit_target_mixture(
    memberships: DataFrame, classifier: domains.DomainClassifier
) -> Mixture:
    source_weights = compute_tempered_source_weights(memberships, SOURCE_EXPONENT)
    return fit_mixture(
        memberships,
        classifier.domains,
        DOMAIN_WEIGHTS,
        source_weights,
        TOKEN_BUDGET,
        MAX_RATE,
    )


def _is_held_out() -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)
