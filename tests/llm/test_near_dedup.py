import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from custodymart.llm import corpus, minhash, near_dedup
from custodymart.llm.batches import lists_to_matrix
from custodymart.llm.minhash import SimilarityCriterion
from custodymart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support.compare import assert_same_rows


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "width, threshold, block_bytes, broadcast",
    [(3, 0.85, 8_000, 10**5), (5, 0.8, 1 << 20, 0)],
)
def test_connected_components_match_brute_force(
    strained, monkeypatch, width, threshold, block_bytes, broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast)
    rng = random.Random(width)
    texts = [random_text(rng, 120) for _ in range(30)]
    for base_text in texts[:3]:
        variants = [base_text]
        for _ in range(80):
            variants.append(mutate_text(rng, rng.choice(variants), rng.randint(0, 4)))
        texts += variants
    rng.shuffle(texts)

    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    assert_same_rows(
        find_near_duplicates(
            documents(strained, enumerate(texts)), width, threshold, block_bytes
        ),
        [
            (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
            for doc_id, label in enumerate(component_ids)
        ],
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    original_tiles = near_dedup._tiles
    captured_tiles = []
    boilerplate = random_text(rng, 150)
    texts = [f"{boilerplate} {random_text(rng, 50)}" for _ in range(400)]
    texts.append(mutate_text(rng, texts[-1], 1))
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members: captured_tiles.append(original_tiles(members))
        or captured_tiles[0],
    )
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=20_000
    )
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "component_id"), [(400, 399)]
    )
    assert captured_tiles[0].filter("right > 1").isEmpty()


def test_odd_sketches_estimate_high_similarities_accurately():
    rng = random.Random(1)
    criterion = SimilarityCriterion(3, 0.85)
    originals = [random_text(rng, 300) for _ in range(200)]
    variants = [mutate_text(rng, text, rng.randint(1, 8)) for text in originals]
    original_sketches, variant_sketches = (
        lists_to_matrix(minhash.sign(criterion, pa.array(texts)).field("sketch"))
        for texts in (originals, variants)
    )
    hamming_distances = np.bitwise_count(
        (original_sketches ^ variant_sketches).view(np.uint64)
    ).sum(axis=1)
    exact = np.array(
        [jaccard(shingles(a, 3), shingles(b, 3)) for a, b in zip(originals, variants)]
    )
    errors = minhash.estimate_jaccard(hamming_distances) - exact
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025
    assert (
        hamming_distances[exact >= 0.85].max()
        <= criterion.max_differing_bits
        < 0.3 * minhash.SKETCH_BITS
    )


def test_threshold_is_inclusive(spark):
    def make_sequential_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    docs = documents(
        spark,
        enumerate(
            [
                make_sequential_text("a", 102),
                make_sequential_text("a", 87),
                make_sequential_text("b", 102),
                make_sequential_text("b", 86),
            ]
        ),
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(find_near_duplicates(docs, 3, 0.85), expected)


def test_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 250_000)
    unique_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (6, "TWÖ words"),
        (7, "twö words"),
        (8, long_text),
    ]
    unique_rows += [(None, "alone"), (5, "shares an id")]
    duplicate_rows = [
        (4, "Two  words"),
        (5, "\ttwo\x0bWORDS "),
        (None, "two words"),
        (9, mutate_text(rng, long_text, 100)),
    ]
    docs = with_clashing_columns(documents(spark, unique_rows + duplicate_rows))

    result = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    expected_duplicates = [(4, 4, True), (5, 4, False), (None, 4, False), (9, 8, False)]
    assert_same_rows(
        result,
        [(doc_id, doc_id, True) for doc_id, _ in unique_rows] + expected_duplicates,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), unique_rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
