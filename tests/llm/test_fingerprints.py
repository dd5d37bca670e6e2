import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from custodymart.llm.fingerprints import (
    HEX_DIGITS,
    NUM_SAMPLES,
    fingerprint_documents,
    likeness,
)
from tests.llm.support import (
    assert_native_plan,
    documents,
    random_text,
    with_clashing_columns,
)


def generalised_jaccard(left: str, right: str) -> float:
    a = Counter(left.split())
    b = Counter(right.split())
    return (a & b).total() / (a | b).total()


def estimate_similarities(spark, pairs: list[tuple[str, str]]) -> np.ndarray:
    fingerprints = fingerprint_documents(
        documents(spark, enumerate(text for pair in pairs for text in pair))
    )
    assert_native_plan(fingerprints)
    paired = fingerprints.groupBy(F.shiftright("doc_id", 1).alias("pair")).agg(
        F.collect_list("fingerprint").alias("both")
    )
    similarities = paired.select("pair", likeness(F.col("both")[0], F.col("both")[1]))
    return np.array([estimate for _, estimate in sorted(similarities.collect())])


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng = random.Random(5)
    pairs = []
    for max_weight in (1, 3, 40):
        for _ in range(150):
            words = random_text(rng, rng.choice([4, 30, 200])).split()
            texts = (
                "".join(f" {word}" * rng.randint(0, max_weight) for word in words)
                for _ in range(2)
            )
            pairs.append(tuple(words[0] + text for text in texts))
    exact = np.array([generalised_jaccard(*pair) for pair in pairs])
    errors = (estimate_similarities(spark, pairs) - exact).reshape(3, -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    assert 0.8 < np.mean(errors**2) / np.mean(exact * (1 - exact) / NUM_SAMPLES) < 1.2


def test_term_frequency_affects_similarity_of_identical_word_sets(spark):
    rng = random.Random(6)
    texts = [random_text(rng, 50) for _ in range(100)]
    assert (
        abs(
            estimate_similarities(
                spark, [(text, f"{text} " * 4) for text in texts]
            ).mean()
            - 0.25
        )
        < 0.02
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(random.Random(0), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b A a"),
        (4, "b A a"),
        (None, "a b a"),
        (5, long_text),
        (5, "other"),
    ]
    result = fingerprint_documents(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    fingerprints = dict(result)
    assert Counter(row.doc_id for row in result) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        None: 1,
        5: 2,
    }
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
    )
    assert {len(row.fingerprint) for row in result} == {NUM_SAMPLES * HEX_DIGITS}
    assert len({row.fingerprint for row in result}) == 4


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
