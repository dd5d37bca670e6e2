"""Compute weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lower-cased words weighted by term frequency. Every sample selects one word and one
quantisation step of its weight, so that the collision probability of two texts is exactly their generalised
Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights. Only built-in
Spark expressions are used, and only one row of samples per text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.llm.corpus import text_or_empty

NUM_SAMPLES = 64
HEX_DIGITS = 8

# The minimum draw times the text's total weight is exponentially distributed, so it exceeds this threshold about
# once in 10**11 samples. Draws guaranteed to exceed it are pruned, which avoids most logarithm evaluations.
PRUNING_THRESHOLD = 25.0


def fingerprint_documents(docs: DataFrame, num_samples: int = NUM_SAMPLES) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of each document, with eight hex digits per sample.

    Null, empty and blank texts share one fingerprint. Distinct texts with a null or duplicate id each produce
    a row, and duplicate rows are deduplicated. Other columns are ignored.
    """
    texts_df = docs.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("digest"), "text"
    )
    return fingerprint_texts(texts_df, ["doc_id", "digest"], num_samples).drop("digest")


def fingerprint_texts(
    texts_df: DataFrame, keys: Sequence[str], num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` columns and the ``fingerprint`` of ``text``. The keys must uniquely determine the text.

    No shuffle is needed if the input is already partitioned by a subset of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = _compute_term_weights(
        texts_df.select(*keys, text_or_empty()).toDF(*key_aliases, "text"), key_aliases
    )
    min_draws = {
        f"sample_{sample_index}": F.min(_weighted_minhash_draw(sample_index))
        for sample_index in range(num_samples)
    }
    samples_df = terms_df.groupBy(*key_aliases).agg(
        *(min_draw.alias(name) for name, min_draw in min_draws.items())
    )

    # A draw depends only on the word and its weight step, so its value identifies the selected pair.
    def hash_to_hex(draw: Column) -> Column:
        return F.lpad(
            F.hex(F.shiftrightunsigned(F.xxhash64(draw), 64 - 4 * HEX_DIGITS)),
            HEX_DIGITS,
            "0",
        )

    fingerprint = F.lower(F.concat(*(hash_to_hex(F.col(name)) for name in min_draws)))
    return samples_df.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of text similarity."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(HEX_DIGITS))
    width = F.lit(HEX_DIGITS)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return F.array_size(matches) / F.array_size(starts)


def _compute_term_weights(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per text and distinct word. Term frequencies come from sorting word hashes within each row."""
    word_hashes = F.col("words")
    run_ends = F.col("ends")
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)

    def is_run_end(position: Column) -> Column:
        return (position > 0) & ~F.get(word_hashes, position - 1).eqNullSafe(
            F.get(word_hashes, position)
        )

    def to_weighted_term(run_end: Column, run_index: Column) -> Column:
        weight = run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
        return F.struct(word_hashes[run_end - 1].alias("term"), weight.alias("weight"))

    return (
        texts_df.select(
            *keys,
            F.sort_array(F.transform(tokens, lambda word: F.xxhash64(word))).alias(
                "words"
            ),
        )
        .withColumns(
            {
                "total": F.size(word_hashes),
                "ends": F.filter(F.sequence(F.lit(0), F.size(word_hashes)), is_run_end),
            }
        )
        .select(*keys, "total", F.transform(run_ends, to_weighted_term).alias("terms"))
        .select(*keys, "total", F.inline_outer("terms"))
        .withColumn("bound", F.try_divide(F.lit(PRUNING_THRESHOLD), "total"))
    )


def _weighted_minhash_draw(sample_index: int) -> Column:
    """Return a term's draw for one sample, ``c * exp(-r * (step - beta + 1))``, or null if it is pruned.

    The term with the minimum draw is selected. ``r`` and ``c`` follow Gamma(2, 1), ``beta`` is uniform and
    ``step = floor(ln(weight) / r + beta)``. For uniform u and v, ``r = -ln(u * v)`` and ``beta = -ln(u) / r``
    have these distributions and are independent. The draw then simplifies to ``c * v * (u * v) ** step``,
    where the step is zero whenever ``weight * v < 1``.
    """

    def uniform(stream: int) -> Column:
        return F.xxhash64(F.lit(4 * sample_index + stream), "term") * 2.0**-64 + 0.5

    u = uniform(0)
    v = uniform(1)
    exp_minus_c = uniform(2) * uniform(3)
    weight, bound = F.col("weight"), F.col("bound")
    r = -F.log(u * v)
    c = -F.log(exp_minus_c)
    c_lower_bound = 1 - exp_minus_c
    step = F.floor(F.log(weight / u) / r)
    zero_step_draw = F.when(c_lower_bound * v < bound, c * v)
    positive_step_draw = F.when(
        c_lower_bound * u * v < bound * weight, c * v * F.pow(u * v, step)
    )
    return F.when(weight * v < 1, zero_step_draw).otherwise(positive_step_draw)
