import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custodymart.llm.domains import fit_domain_classifier, with_domain_posteriors
from custodymart.llm.mixing import (
    fit_mixture,
    resample,
    compute_tempered_source_weights,
    with_sampling_rates,
)
from custodymart.session import settings
from tests.llm.support import documents, random_text, with_clashing_columns

DOMAINS = "a", "b", "c"
MEMBERS_SCHEMA = "doc_id long, source string, tokens long, posteriors array<double>"


def test_classifier_labels_held_out_texts_and_splits_posterior_for_mixed_text(spark):
    rng = random.Random(1)
    alphabets = {"a": "abcdef", "b": "defghi", "c": "hijklm"}
    examples = [
        (random_text(rng, 80, alphabets[domain]), domain) for domain in DOMAINS * 40
    ] + [("x", None), ("y", "other")]
    classifier = fit_domain_classifier(
        spark.createDataFrame(examples, "text string, domain string"),
        DOMAINS,
        max_examples=90,
    )
    assert classifier.domains == DOMAINS

    texts = [random_text(rng, 80, alphabets[domain]) for domain in DOMAINS * 10]
    texts.append(f"{texts[0]}\n{texts[2]}")
    *single_domain_rows, mixed_row = with_domain_posteriors(
        documents(spark, enumerate(texts)), classifier
    ).collect()
    assert all(
        row.tokens == 80 and row.posteriors[row.doc_id % 3] > 0.9
        for row in single_domain_rows
    )
    assert mixed_row.tokens == 160 and mixed_row.posteriors[1] < 0.15 < min(
        mixed_row.posteriors[::2]
    )


def test_expected_totals_meet_targets_with_soft_memberships_and_skewed_source(spark):
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([0.8, 0.3, 0.15], 6000)
    tokens = rng.integers(1, 300, 6000)
    sources = rng.choice(["hot", "x", "y"], 6000, p=[0.7, 0.2, 0.1])
    columns = {
        "doc_id": np.arange(6000),
        "source": sources,
        "tokens": tokens,
        "posteriors": posteriors.tolist(),
    }
    memberships = spark.createDataFrame(pa.table(columns))
    mixture = fit_mixture(
        memberships,
        DOMAINS,
        {"a": 1, "b": 1, "c": 1},
        {"hot": 2, "x": 1, "y": 1},
        budget=0.6,
    )

    rates_df = with_sampling_rates(memberships, mixture)
    rates, copies = np.array(
        rates_df.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    token_budget = 0.6 * tokens.sum()
    assert (
        rates.min() == 0 and 1 < rates.max() <= 4 and np.abs(copies - rates).max() < 1
    )
    assert rates * tokens @ posteriors / token_budget == pytest.approx(
        [1 / 3] * 3, abs=1e-3
    )
    assert rates * tokens @ (sources == "hot") / token_budget == pytest.approx(
        0.5, abs=1e-3
    )
    assert copies * tokens @ posteriors / token_budget == pytest.approx(
        [1 / 3] * 3, abs=0.02
    )
    assert resample(rates_df).count() == copies.sum()


def test_many_sources_meet_their_targets_without_auto_broadcast(spark):
    rng = np.random.default_rng(4)
    sources = np.concatenate(
        [np.zeros(3000, int), np.repeat(np.arange(1, 301), rng.integers(5, 40, 300))]
    )
    posteriors = rng.dirichlet([0.3, 0.3, 0.3], len(sources))
    tokens = rng.integers(1, 300, len(sources))
    columns = {
        "source": sources.astype(str),
        "tokens": tokens,
        "posteriors": posteriors.tolist(),
    }
    memberships = spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(sources)), **columns})
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixture = fit_mixture(
            memberships,
            DOMAINS,
            {"a": 4, "b": 3, "c": 3},
            compute_tempered_source_weights(memberships, 0.5),
            0.5,
        )
        rates = np.array(
            with_sampling_rates(memberships, mixture)
            .orderBy("doc_id")
            .select("rate")
            .collect()
        ).ravel()

    shares = rates * tokens / (0.5 * tokens.sum())
    weights = np.sqrt(np.bincount(sources, tokens))
    assert np.abs(np.bincount(sources, shares) - weights / weights.sum()).sum() <= 1e-3
    assert shares @ posteriors == pytest.approx([0.4, 0.3, 0.3], abs=1e-3)


def test_null_and_unlisted_sources_share_one_weight(spark):
    rows = [
        (doc_id, source, 100, [1.0, 0.0, 0.0])
        for doc_id, source in enumerate(["named", "other", "third", None])
    ]
    memberships = spark.createDataFrame(rows, MEMBERS_SCHEMA)
    rates_df = with_sampling_rates(
        memberships, fit_mixture(memberships, DOMAINS, {"a": 1}, {"named": 1, None: 1})
    )
    assert [row.rate for row in rates_df.orderBy("doc_id").collect()] == pytest.approx(
        [2, 2 / 3, 2 / 3, 2 / 3], abs=4e-3
    )
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(memberships, DOMAINS, {"a": 1}, {"named": -1})


def test_infeasible_target_is_approximated_with_a_warning(spark, caplog):
    memberships = spark.createDataFrame(
        [(1, "s", 900, [1.0, 0.0, 0.0]), (2, "s", 100, [0.0, 1.0, 0.0])], MEMBERS_SCHEMA
    )
    mixture = fit_mixture(memberships, DOMAINS, {"a": 1, "b": 1, "c": 1}, max_rate=2.0)
    # Weighted least squares between domain a's target of 500 (weight 1/900) and the remaining budget of 800 (weight 1/1,000).
    assert mixture.expected[:3] == pytest.approx(
        [(500 / 900 + 0.8) / (1 / 900 + 0.001), 200, 0], rel=1e-3
    )
    assert "cannot meet" in caplog.text


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "long " * 300_000),
        (4, "same"),
        (4, "same"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "source", F.when(F.col("doc_id") == 4, "s")
    )
    classifier = fit_domain_classifier(
        docs.withColumn("domain", F.lit("unlisted")), DOMAINS
    )
    memberships = with_domain_posteriors(docs, classifier)
    source_weights = compute_tempered_source_weights(memberships, 1.0)
    assert dict(source_weights.collect()) == {"s": 2, None: 300_002}
    mixture = fit_mixture(
        memberships,
        classifier.domains,
        dict.fromkeys(DOMAINS, 1),
        source_weights,
        budget=2.0,
    )
    resampled = resample(with_sampling_rates(memberships, mixture))
    assert resampled.columns == [*docs.columns, "posteriors", "rate", "copies"]
    assert [row.doc_id for row in resampled.collect()] == [None] * 2 + [3] * 2 + [4] * 4


def test_empty_input(spark):
    memberships = spark.createDataFrame([], MEMBERS_SCHEMA)
    mixture = fit_mixture(
        memberships,
        DOMAINS,
        {"a": 1},
        compute_tempered_source_weights(memberships, 0.5),
    )
    assert resample(with_sampling_rates(memberships, mixture)).count() == 0
