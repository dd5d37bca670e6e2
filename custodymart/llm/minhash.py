"""MinHash LSH bands, odd sketches and exact Jaccard verification for the texts in a single task.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a small bitmap for each MinHash sample.
Samples shared by two texts cancel out when their bitmaps are XORed, so the popcount reflects only their
differences. The more similar the texts, the more precise the estimate.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from custodymart.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    split_words,
    matrix_to_lists,
    lists_to_matrix,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
# Maximum probability that a pair exactly at the threshold shares no band. Bands are as long as this allows.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its sketch estimate is this many standard deviations below the threshold.
SKETCH_MARGIN = 6.0
# Shingles hashed per chunk, small enough to stay in the CPU cache across all permutations.
CHUNK_SIZE = 1 << 15

SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest array<long>, bands array<long>, sketch array<long>"
)


class SimilarityCriterion(NamedTuple):
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets meets ``threshold``."""

    shingle_words: int
    threshold: float

    @property
    def band_rows(self) -> int:
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (NUM_PERMUTATIONS // rows)
            for rows in range(1, NUM_PERMUTATIONS + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance between two sketches at which the texts may still match."""
        expected_flips = 2 * NUM_PERMUTATIONS * (1 - self.threshold)
        collision_variance = (
            SKETCH_BITS
            / 4
            * (
                math.expm1(4 * expected_flips / SKETCH_BITS)
                - 4 * expected_flips / SKETCH_BITS
            )
        )
        variance = (
            self.threshold * (1 - self.threshold) / NUM_PERMUTATIONS
            + collision_variance / (2 * NUM_PERMUTATIONS) ** 2
        )
        lower_bound = self.threshold - SKETCH_MARGIN * math.sqrt(variance)
        return int(
            np.flatnonzero(estimate_jaccard(np.arange(SKETCH_BITS + 1)) >= lower_bound)[
                -1
            ]
        )

    def holds(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        min_jaccard = Fraction(self.threshold).limit_denominator(10**6)
        return min_jaccard.denominator * intersection_size >= min_jaccard.numerator * (
            size + other_size - intersection_size
        )


def estimate_jaccard(hamming_distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(
        1 - 2 * hamming_distance / SKETCH_BITS, np.finfo(float).tiny
    )
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        pd.util.hash_array(vocabulary, categorize=False)[words.codes],
        np.zeros(shingle_size, np.uint64),
    )
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_size + 1, 1)
    )
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], shingle_counts)
    text_lengths = np.repeat(words.counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = _splitmix64_mix(
            shingles + word_hashes[starts + offset] * (offset < text_lengths)
        )
    return [
        _sorted_distinct(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts))[:-1]
    ]


def shingle_lists(likeness: SimilarityCriterion, texts: pa.Array) -> pa.ListArray:
    shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        np.array([len(shingle_set) for shingle_set in shingle_sets]),
    )


def sign(likeness: SimilarityCriterion, texts: pa.Array) -> pa.StructArray:
    """Compute each text's signature (``SIGNATURE_SCHEMA``). Identical shingle sets share a 128-bit ``set_digest``."""
    shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    shingles = np.concatenate(shingle_sets)
    digests = np.zeros((len(texts), 2), np.uint64)
    for half, values in enumerate((shingles, _splitmix64_mix(shingles))):
        digests[sizes > 0, half] = np.add.reduceat(values, offsets[:-1][sizes > 0])

    permutation_salts = np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32)
    samples = _splitmix64_mix(
        _compute_minhashes(shingles.astype(np.uint32), offsets) | permutation_salts
    )
    rows_per_band = likeness.band_rows
    bands = (
        samples[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % rows_per_band]
        .reshape(len(texts), -1, rows_per_band)
        .sum(axis=2)
    )
    bit_indices = np.arange(len(texts))[:, None] * SKETCH_BITS + (
        samples % np.uint64(SKETCH_BITS)
    ).astype(np.int64)
    parity = np.bincount(bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS) % 2
    sketches = np.packbits(parity).view(np.uint64).reshape(len(texts), -1)
    list_arrays = [
        matrix_to_lists(matrix.astype(np.int64))
        for matrix in (digests, bands, sketches)
    ]
    return pa.StructArray.from_arrays(
        [sizes, *list_arrays], ["n_shingles", "set_digest", "bands", "sketch"]
    )


def confirm_pairs(
    likeness: SimilarityCriterion, texts: pa.Array, others: pa.Array
) -> pa.Array:
    """Return whether each row-wise pair of ``texts`` and ``others`` matches, using exact Jaccard similarity."""
    pairs = zip(
        build_shingle_sets(texts, likeness.shingle_words),
        build_shingle_sets(others, likeness.shingle_words),
    )
    sizes = np.array(
        [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
    )
    return pa.array(likeness.holds(*sizes.T))


def find_tile_edges(likeness: SimilarityCriterion, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of component edges (``a``, ``b``) connecting the matching texts in one bucket tile.

    Rows with ``block == left`` are compared against rows with ``block == right``. A pair is skipped if it is
    already connected, is pruned by the sketch filter, or also collides in an earlier band.
    """
    components = tile["component"].combine_chunks()
    component_keys = np.column_stack(
        [field.to_numpy() for field in components.flatten()]
    )
    labels = np.unique(component_keys, axis=0, return_inverse=True)[1]
    block, left, right = (tile[name].to_numpy() for name in ("block", "left", "right"))
    sketches = lists_to_matrix(tile["sketch"]).view(np.uint64)
    bands = lists_to_matrix(tile["bands"])
    earlier_bands = bands[:, : np.argmax(bands[0] == tile["band"][0].as_py())]

    shingle_sets = None
    edges = []
    max_distance = likeness.max_differing_bits
    is_candidate = block == right
    for row in np.flatnonzero(block == left):
        is_candidate[row] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= max_distance
        ]
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
        ]
        if len(candidates):
            shingle_sets = shingle_sets or _DenseIdSets(
                build_shingle_sets(
                    tile["text"].combine_chunks(), likeness.shingle_words
                )
            )
            for matched_row in candidates[
                likeness.holds(
                    shingle_sets.shared(row, candidates),
                    shingle_sets.sizes[row],
                    shingle_sets.sizes[candidates],
                )
            ]:
                if labels[matched_row] != labels[row]:
                    labels[labels == labels[matched_row]] = labels[row]
                    edges.append((row, matched_row))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {"a": components.take(endpoints[:, 0]), "b": components.take(endpoints[:, 1])}
    )


class _DenseIdSets:
    """Sets encoded as dense zero-based ids, so one set can be intersected with many others using a bitmap."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self._starts = lengths_to_offsets(self.sizes)
        self._elements, uniques = pd.factorize(np.concatenate(shingle_sets))
        self._marked = np.zeros(len(uniques), bool)

    def shared(self, row: int, others: np.ndarray) -> np.ndarray:
        row_elements = self._elements[self._starts[row] : self._starts[row + 1]]
        self._marked[row_elements] = True
        hits = self._marked[
            self._elements[concat_ranges(self._starts[others], self.sizes[others])]
        ]
        self._marked[row_elements] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum hash per set and permutation. Each permutation multiplies by an odd constant."""
    multipliers = _splitmix64_mix(
        np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    minhashes = np.full(
        (len(offsets) - 1, NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    set_ids = np.repeat(np.arange(len(minhashes)), np.diff(offsets))
    for start in range(0, len(shingles), CHUNK_SIZE):
        chunk, chunk_set_ids = (
            shingles[start : start + CHUNK_SIZE],
            set_ids[start : start + CHUNK_SIZE],
        )
        set_starts = np.flatnonzero(np.diff(chunk_set_ids, prepend=-1))
        chunk_minhashes = np.column_stack(
            [
                np.minimum.reduceat(chunk * multiplier, set_starts)
                for multiplier in multipliers
            ]
        )
        minhashes[chunk_set_ids[set_starts]] = np.minimum(
            minhashes[chunk_set_ids[set_starts]], chunk_minhashes
        )
    return minhashes


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
