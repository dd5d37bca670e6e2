"""Score toxicity per clause using the weighted transducer from :mod:`custodymart.llm.abuse_grammar`.

A clause's weight is the sum of its match weights times the final weight of its end state, and a text's evidence
is the sum of its clause weights. Training on labelled documents learns additional insult terms (words or stems
in any language) and the coefficients that map evidence and text length to a toxicity probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.llm.abuse_grammar import LEXICON, Symbol, build_abuse_transducer
from custodymart.llm.batches import (
    EncodedWords,
    map_texts,
    split_words,
    iter_text_slices,
)
from custodymart.llm.corpus import (
    sample_labelled_docs,
    pack_row,
    text_or_empty,
    unpack_with_results,
)
from custodymart.llm.transducers import Transducer, transduce
from custodymart.session import checkpointed

MAX_EXAMPLES = 20_000
MAX_LEARNED_INSULTS = 10_000
STEM_LENGTHS = (4, 5, 6, 7)

# Thresholds for learning a term: the number of toxic examples containing it, the share of its occurrences in
# toxic examples, and the likelihood-ratio (G-test) statistic of its occurrences (24 corresponds to p ~ 1e-6).
MIN_TOXIC_EXAMPLES = 2
MIN_TOXIC_SHARE = 0.75
MIN_G_STATISTIC = 24.0

# With these defaults, one targeted insult makes a short text toxic. Training uses them as the prior mean.
UNTRAINED_COEFFICIENTS = (-4.0, 1.0, 5.0)
PRIOR_STRENGTH = 0.5


class ToxicityModel(NamedTuple):
    """Term weights for ``insults`` (stems end in ``*``) and regression ``coefficients`` for :func:`_features`."""

    insults: Mapping[str, float]
    coefficients: tuple[float, ...]


UNTRAINED_MODEL = ToxicityModel(
    dict.fromkeys(LEXICON[Symbol.INSULT].split(), 1.0), UNTRAINED_COEFFICIENTS
)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel = UNTRAINED_MODEL
) -> DataFrame:
    """Add ``score`` (the probability that the whole ``text`` is toxic), ``evidence`` and ``matched_clauses``.

    Scores depend only on the text, so null IDs and duplicate rows need no special handling. Null or empty text
    has zero evidence and scores the same as any text with no matches. Input columns are preserved unless their
    names collide with an output column.
    """
    stats_df = docs_df.select(
        pack_row(), _match_stats(model.insults).alias("found")
    ).select("row", "found.*")
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    detail_cols = {name: F.col(name) for name in ("evidence", "matched_clauses")}
    return unpack_with_results(
        stats_df, {"score": 1 / (1 + F.exp(-logit)), **detail_cols}
    )


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents labelled ``toxic`` (1) or not (0) in ``labels_df``.

    Null labels are ignored. Returns ``UNTRAINED_MODEL`` unless both classes are present.
    """
    examples_df = sample_labelled_docs(
        docs_df.select("doc_id", "text"), labels_df, "toxic", max_examples
    )
    examples_df = examples_df.select(
        (F.col("toxic").cast("int") > 0).alias("toxic"), text_or_empty().alias("text")
    )
    examples_df = checkpointed(_deduplicate_examples(examples_df))
    bytes_by_label = dict(
        examples_df.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return UNTRAINED_MODEL

    insults = {
        **_learn_insult_weights(
            examples_df, bytes_by_label[True] / sum(bytes_by_label.values())
        ),
        **UNTRAINED_MODEL.insults,
    }
    stats_df = examples_df.select("toxic", _match_stats(insults).alias("found")).select(
        "toxic", "found.*"
    )
    training_data = np.array(
        stats_df.select(F.col("toxic").cast("double"), *_features()).collect()
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])
    )


def _features() -> list[Column]:
    density = 100 * F.col("evidence") / (F.col("n_tokens") + 100)
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(density)]


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split into lowercase words and punctuation. A clause terminator and any closing quote form one period token."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[!?;\n]", ".")
    return split_words(
        pc.replace_substring_regex(normalized, r'\.["”»]?|[^\pL\pM\pN\s]', r" \0 ")
    )


def _terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length. A stem is null unless the word exceeds that length."""
    words = words.cast(pa.string())
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _lookup_terms(terms: pa.Array, value_by_term: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(terms, pa.array(list(value_by_term), terms.type)).fill_null(
        len(value_by_term)
    )
    return np.array([*value_by_term.values(), 0])[indices.to_numpy()]


def _match_stats(insults: Mapping[str, float]) -> Column:
    match_fn = partial(_match_clauses, build_abuse_transducer(), insults)
    return map_texts(
        match_fn,
        "n_tokens long, evidence double, matched_clauses long",
        text_or_empty(),
    )


def _match_clauses(
    machine: Transducer, insults: Mapping[str, float], texts: pa.Array
) -> pa.StructArray:
    tokens = _tokenize(texts)
    word_classes = _lookup_terms(
        tokens.distinct,
        {word: symbol for symbol, words in LEXICON.items() for word in words.split()},
    )
    severity = np.max(
        [_lookup_terms(terms, insults) for terms in _terms(tokens.distinct)], axis=0
    )
    symbols = np.where(
        (word_classes == Symbol.WORD) & (severity > 0), Symbol.INSULT, word_classes
    )[tokens.codes]

    is_clause_start = np.diff(tokens.owners, prepend=-1) > 0
    is_clause_start[1:] |= symbols[:-1] == Symbol.STOP
    clause_offsets = np.append(np.flatnonzero(is_clause_start), len(symbols))
    clause_ids = np.cumsum(is_clause_start) - 1
    # Every match requires one of these symbols, so all other clauses have zero weight and can be skipped.
    candidate_ids = np.unique(
        clause_ids[np.isin(symbols, (Symbol.INSULT, Symbol.HARM, Symbol.DOOM))]
    )
    outputs, weights, final_weights = transduce(
        machine,
        symbols,
        clause_offsets[candidate_ids],
        clause_offsets[candidate_ids + 1],
    )

    weights *= np.where(
        outputs == Symbol.ABUSE, severity[tokens.codes], outputs == Symbol.THREAT
    )
    clause_weights = final_weights * np.bincount(clause_ids, weights)[candidate_ids]
    text_indices = tokens.owners[clause_offsets[candidate_ids]]
    evidence = np.bincount(text_indices, clause_weights, len(texts)).astype(np.float64)
    match_counts = np.bincount(text_indices[clause_weights > 0], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [tokens.counts, evidence, match_counts],
        ["n_tokens", "evidence", "matched_clauses"],
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash of 3-word shingles, so rare words in heavily duplicated texts are not learned."""
    words = F.col("words")
    shingles = F.transform(
        words, lambda word, i: F.xxhash64(word, *(F.get(words, i + n) for n in (1, 2)))
    )
    hashed_df = examples_df.withColumn("words", F.split("text", r"\s+")).withColumn(
        "least", F.array_min(shingles)
    )
    return (
        hashed_df.groupBy("toxic", "least")
        .agg(F.min("text").alias("text"))
        .drop("least")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokens = _tokenize(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].take(tokens.owners)
            for terms in _terms(tokens.distinct):
                occurrences = pa.table(
                    {
                        "term": terms.take(tokens.codes),
                        "toxic": labels,
                        "text": tokens.owners,
                    }
                ).drop_null()
                by_term = occurrences.group_by(["term", "toxic"], use_threads=False)
                counts = by_term.aggregate(
                    [("text", "count_distinct"), ("text", "count")]
                )
                yield from counts.rename_columns(
                    ["term", "toxic", "texts", "uses"]
                ).to_batches()


def _learn_insult_weights(
    examples_df: DataFrame, toxic_share: float
) -> dict[str, float]:
    """Return the terms overrepresented in toxic examples, weighted by their smoothed precision."""
    counts_df = examples_df.mapInArrow(
        _count_terms, "term string, toxic boolean, texts long, uses long"
    )
    term_stats_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "uses")),
        *(
            F.sum(F.col(name) * F.col("toxic").cast("int")).alias(f"toxic_{name}")
            for name in ("texts", "uses")
        ),
    )

    def g_component(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * (F.log(observed / F.col("uses")) - math.log(expected_share)),
        ).otherwise(0.0)

    toxic_uses = F.col("toxic_uses")
    toxic_texts = F.col("toxic_texts")
    g_statistic = g_component(toxic_uses, toxic_share) + g_component(
        F.col("uses") - toxic_uses, 1 - toxic_share
    )
    precision = toxic_texts / (F.col("texts") + 1)
    significant_df = term_stats_df.filter(
        (toxic_texts >= MIN_TOXIC_EXAMPLES)
        & (toxic_uses >= MIN_TOXIC_SHARE * (F.col("uses") + 1))
        & (toxic_uses > toxic_share * F.col("uses"))
        & (g_statistic >= MIN_G_STATISTIC)
    )
    top_terms_df = significant_df.orderBy(g_statistic.desc(), "term").limit(
        MAX_LEARNED_INSULTS
    )
    return dict(top_terms_df.select("term", precision).collect())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior, using Newton's method with step halving."""
    prior = np.array(UNTRAINED_COEFFICIENTS)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + PRIOR_STRENGTH / 2 * np.sum((candidate - prior) ** 2)

    coefficients, step = prior, np.inf
    while np.linalg.norm(step) > 1e-6:
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return tuple(coefficients.round(6).tolist())
