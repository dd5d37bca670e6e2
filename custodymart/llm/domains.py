"""Predict domain probabilities for each text using softmax regression on hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.llm.batches import (
    get_string_buffers,
    map_texts,
    lengths_to_offsets,
    matrix_to_lists,
    lists_to_matrix,
)
from custodymart.llm.corpus import pack_row, text_or_empty, unpack_with_results

MAX_EXAMPLES = 5_000
BUCKET_BITS = 10
# One feature per trigram bucket, plus one for the text length.
NUM_FEATURES = 2**BUCKET_BITS + 1
TRAINING_STEPS, PENALTY = 200, 1e-4


class DomainClassifier(NamedTuple):
    """A fitted model: the ``domains`` seen in training, each with a ``weights`` column and a ``bias`` term."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def fit_domain_classifier(
    examples_df: DataFrame, domains: Sequence[str], max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train a classifier on a hash-based sample of up to ``max_examples`` rows of ``text`` and ``domain``.

    Rows whose domain is null or not in ``domains`` are ignored. If there are no training examples, the model
    predicts a uniform distribution over all domains.
    """
    labelled_df = examples_df.filter(F.col("domain").isin(list(domains))).select(
        "domain", text_or_empty().alias("text")
    )
    features = map_texts(
        lambda texts: matrix_to_lists(_features(texts)), "array<float>", F.col("text")
    )
    features_df = labelled_df.select(
        F.xxhash64("text").alias("order"), "domain", features.alias("features")
    )
    train_table = features_df.orderBy("order", "domain").limit(max_examples).toArrow()
    if not train_table.num_rows:
        return DomainClassifier(
            tuple(domains),
            np.zeros((NUM_FEATURES, len(domains)), np.float32),
            np.zeros(len(domains)),
        )
    classes, class_indices = np.unique(
        train_table["domain"].to_pylist(), return_inverse=True
    )
    one_hot_labels = np.eye(len(classes), dtype=np.float32)[class_indices]
    return DomainClassifier(
        tuple(classes.tolist()),
        *_fit_softmax_regression(
            lists_to_matrix(train_table["features"]), one_hot_labels
        ),
    )


def with_domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``tokens`` (the whitespace-delimited word count) and ``posteriors`` (in ``classifier.domains`` order).

    Null text is treated as empty. Other columns are preserved unless their names collide with an output column.
    """
    prediction = map_texts(
        partial(_classify, classifier),
        "tokens long, posteriors array<double>",
        text_or_empty(),
    )
    predictions_df = docs.select(pack_row(), prediction.alias("found"))
    return unpack_with_results(
        predictions_df,
        {name: F.col("found")[name] for name in ("tokens", "posteriors")},
    )


def _classify(classifier: DomainClassifier, texts: pa.Array) -> pa.StructArray:
    data, offsets = get_string_buffers(texts)
    is_token_byte = data > ord(" ")
    follows_boundary = np.concatenate([[True], ~is_token_byte])
    follows_boundary[offsets] = True
    token_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_token_byte & follows_boundary[:-1]), offsets)
    )
    posteriors = _softmax(
        _features(texts).astype(np.float64) @ classifier.weights + classifier.bias
    )
    return pa.StructArray.from_arrays(
        [token_counts, matrix_to_lists(posteriors)], ["tokens", "posteriors"]
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Return each text's square-rooted trigram frequencies (a unit vector) and its log-scaled length."""
    data, offsets = get_string_buffers(texts)
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(2, np.uint8)).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    # Fibonacci hashing.
    buckets = trigrams * np.uint32(2_654_435_769) >> (32 - BUCKET_BITS)
    # Send trigrams that cross a text boundary to the last column, which the length feature overwrites below.
    for distance_from_end in (1, 2):
        buckets[offsets[1:][lengths >= distance_from_end] - distance_from_end] = (
            NUM_FEATURES - 1
        )
    flat_indices = (
        np.repeat(lengths_to_offsets(np.full(len(texts), NUM_FEATURES))[:-1], lengths)
        + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * NUM_FEATURES).reshape(
        -1, NUM_FEATURES
    )
    features = np.sqrt(counts / np.maximum(lengths - 2, 1)[:, None]).astype(np.float32)
    features[:, -1] = np.log1p(lengths) / 10
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(
    features: np.ndarray, one_hot_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with Nesterov's accelerated gradient method.

    Half the mean squared row norm bounds the curvature of the loss, which determines the step size.
    """
    feature_means = features.mean(axis=0)
    design_matrix = np.column_stack(
        [features - feature_means, np.full(len(features), 0.5, np.float32)]
    )
    step_size = 1 / (np.square(design_matrix).sum(axis=1).mean() / 2 + PENALTY)
    weights = lookahead = np.zeros(
        (design_matrix.shape[1], one_hot_labels.shape[1]), np.float32
    )
    for iteration in range(TRAINING_STEPS):
        gradient = (
            design_matrix.T
            @ (_softmax(design_matrix @ lookahead) - one_hot_labels)
            / len(design_matrix)
            + PENALTY * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights[:-1], 0.5 * weights[-1] - feature_means @ weights[:-1]
