"""Test the queries and the corpus pipeline against the sample tables."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from custodymart.llm import queries
from custodymart.llm.corpus import read_corpus_table
from custodymart.llm.license_templates import PHRASES
from custodymart.llm.tokenizing import TOKEN_DTYPE, read_tokenizer
from custodymart.session import checkpointed
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows, run_sql, read_source_rows


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)
    result = queries.near_dedup(spark, sample_dir)
    assert result.columns == columns and not all(is_kept for *_, is_kept in expected)
    assert_same_rows(result, expected)


def test_license_scan_matches_brute_force_search(spark, sample_dir):
    expected = []
    for doc in read_source_rows(sample_dir, "documents"):
        words = [
            word.decode()
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", doc["text"].encode().lower())
        ]
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        span = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(matches),
                *span,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = queries.license_scan(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(row.base_labels in row.labels for row in actual) and any(
        "gpl-3" in row.labels for row in actual
    )


def test_nearest_neighbours_have_high_recall_against_exact_search(spark, sample_dir):
    rows = sorted(
        read_source_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    scores = vectors @ vectors.T - np.diag(np.full(len(rows), np.inf))
    exact = {
        (query, vec_id)
        for query in range(0, len(rows), 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(exact) and sum(
        (row.query_id, row.vec_id) in exact for row in actual
    ) >= 0.99 * len(exact)
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], abs=1e-14
    )


def test_toxicity_accuracy_on_held_out_split(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_source_rows(sample_dir, "labels")
    }
    rows = queries.toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )


def test_source_mixing_matches_domain_weights(spark, sample_dir):
    pdf = queries.source_mixing(spark, sample_dir).toPandas()
    budget = queries.TOKEN_BUDGET * pdf["tokens"].sum()
    shares = {
        name: pdf["rate"] * pdf["tokens"] @ pdf[f"p_{name}"] / budget
        for name in queries.DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1e-3)


def test_shard_manifest_covers_every_document(spark, tiny_dir):
    rows = queries.ring_sharding(spark, tiny_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_source_rows(tiny_dir, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, len(text) + 8, zlib.crc32(text)) for key, text in texts.items()],
    )
    assert set(Counter(row.shard for row in rows).values()) == {
        len(rows) // 24,
        len(rows) // 24 + 1,
    }


def test_pipeline_applies_every_stage_and_handles_edge_cases(spark, tiny_dir):
    passage = " ".join(f"word{i}" for i in range(200))
    # The abusive text is synthetic test data.
    added = {
        1001: "You stupid idiot. You moron.",
        1002: passage,
        1003: f"{passage}\nown line",
        1004: f"{passage} more",
    }
    added |= {
        1005: passage,
        1006: None,
        1007: "",
        None: "no id",
        1008: "very long " * 100_000,
    }
    docs = read_corpus_table(spark, tiny_dir, "documents")
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*added.items(), (1002, passage)]
    ]
    docs = with_clashing_columns(
        docs.union(spark.createDataFrame(edge_case_rows, docs.schema))
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpointed(stage(spark, docs, tiny_dir))
        assert name == "packing" or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs[name] = docs.collect()

    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs.values()]
    line_dup_ids, near_dup_ids, unsampled_ids, _ = (
        (before - after).keys() for before, after in pairwise(id_counts)
    )
    assert (
        added.keys() - id_counts[0] == {1001}
        and line_dup_ids & added == {1005}
        and near_dup_ids & added == {1002, 1004}
    )
    assert id_counts[2][1002] == 1 and unsampled_ids > {1006, 1007}
    assert (1003, "own line", None, None, 8) in stage_outputs["line_dedup"]

    packed = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for chunk in sorted(stage_outputs["packing"], key=lambda chunk: chunk.start):
        packed[chunk.doc_id] += np.frombuffer(chunk.token_ids, TOKEN_DTYPE).tolist()
    assert packed == {
        row.doc_id: [*tokenizer.encode(row.text).ids, 1]
        for row in stage_outputs["mixing"]
    }


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
