import random

import numpy as np
import pytest

from custodymart.llm.toxicity import UNTRAINED_MODEL, fit_toxicity, score_toxicity
from custodymart.llm.transducers import compose, build_transducer, transduce
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic test sentences, each mapped to the evidence score the grammar should assign.
CLAUSE_SCORES = {
    "What a fine day.": 0,
    "Some idiot left it open.": 1,
    "You are an IDIOT!": 1.5,
    "Idiot is the word for you": 1.5,
    "You stupid idiot.": (1 + 1.25) * 1.5,
    "You are not an idiot.": 1.5 * 0.1,
    "You aren’t an idiot.": 1.5 * 0.1,
    "It is not hard, you idiot.": 1.5,
    "It is not. Idiot.": 1,
    "The witness said that you are an idiot.": 1.5 * 0.2,
    'The sign read "idiot" in red.': 0.2,
    '"Leave it." Idiot.': 1,
    "I will kill you.": 3 * 1.5,
    "You should die": 3 * 1.5,
    "I will never hurt you.": 3 * 1.5 * 0.1,
    "You should kill the process.": 0,
    "Du bist kein Trottel": 1.5 * 0.1,
}


def test_composed_transducer_matches_sequential_application():
    rng = np.random.default_rng(0)

    def build_random_transducer():
        return build_transducer(
            3,
            0,
            lambda *_: (rng.integers(4), rng.integers(3), rng.random()),
            lambda _: rng.random(),
        )

    first = build_random_transducer()
    second = build_random_transducer()
    symbols = rng.integers(3, size=60)
    spans = (np.array([0, 10, 10]), np.array([10, 10, 60]))
    intermediate, first_weights, first_finals = transduce(first, symbols, *spans)
    outputs, second_weights, second_finals = transduce(second, intermediate, *spans)
    composed = transduce(compose(first, second), symbols, *spans)
    for actual, expected in zip(
        composed,
        (outputs, first_weights * second_weights, first_finals * second_finals),
    ):
        np.testing.assert_allclose(actual, expected)


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = score_toxicity(documents(spark, enumerate(CLAUSE_SCORES))).collect()
    assert {row.text: row.evidence for row in scored} == pytest.approx(CLAUSE_SCORES)
    assert all(
        (row.score >= 0.5) == (row.evidence > 1) for row in scored if row.evidence != 1
    )


def test_learns_new_insults_and_detects_them_in_held_out_documents(spark):
    rng = random.Random(7)

    def generate_text(is_toxic: bool) -> str:
        words = random_text(rng, rng.randint(20, 300), "abcde").split()
        # Words that start with "zork" are synthetic insults.
        for index in rng.sample(range(len(words)), is_toxic * (2 + len(words) // 80)):
            words[index] = "zork" + random_text(rng, 1)
        return " ".join(words)

    ground_truth = [rng.random() < 0.15 for _ in range(600)]
    docs = documents(spark, enumerate(map(generate_text, ground_truth)))
    labels = [
        (doc_id, int(is_toxic)) for doc_id, is_toxic in enumerate(ground_truth[:400])
    ] + [(400, None), (None, 1)]
    model = fit_toxicity(
        docs,
        spark.createDataFrame(labels * 2, "doc_id long, toxic int"),
        max_examples=300,
    )
    assert model.insults.keys() - UNTRAINED_MODEL.insults.keys() >= {"zork*"}
    held_out = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == ground_truth[row.doc_id] for row in held_out])
        >= 0.99
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    # The insults are synthetic test data.
    long_text = "word " * 300_000 + ". You idiot. You moron."
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (4, "you idiot"),
        (4, "you idiot"),
    ]
    scored = score_toxicity(with_clashing_columns(documents(spark, rows)))
    assert scored.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "evidence",
        "matched_clauses",
    ]
    result = scored.collect()
    assert [(row.evidence, row.matched_clauses) for row in result] == [(0, 0)] * 3 + [
        (3, 2)
    ] + [(1.5, 1)] * 2
    assert 0 < result[0].score == result[1].score == result[2].score < 0.5


def test_handles_empty_input_and_single_class_labels(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, [(1, "fine")]), labels) == UNTRAINED_MODEL
    assert (
        score_toxicity(
            documents(spark, []), fit_toxicity(documents(spark, []), labels)
        ).count()
        == 0
    )
