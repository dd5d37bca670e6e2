"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template when it contains at least a given fraction of the template's distinct words, in any
order, so rewrapped, reordered and lightly edited notices are detected. Blocks are twice as long as the longest
template and overlap by half, so a notice is always fully contained in one block.

The join follows PPJoin (Xiao et al., 2008). Words are ordered by corpus-wide frequency, rarest first. Prefix,
length and positional filters prune pairs that cannot reach the threshold, and the remaining candidates are
verified. All document processing uses built-in Spark expressions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.llm.corpus import (
    document_key,
    doc_id_from_key,
    literal_table,
    text_or_empty,
)
from custodymart.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from custodymart.operators.joins import lookup_join
from custodymart.session import checkpointed

CONTAINMENT_THRESHOLD = 0.9
# Matches runs of digits, lower-case letters and non-ASCII characters. Only A-Z is lower-cased before matching.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per row of ``docs`` with the licenses detected in its text.

    ``n_words`` is the word count and ``n_base`` is the number of exact matches of ``phrases``. ``first_word``
    and ``last_word`` are the word offsets at which the first and last phrase matches start, and ``base_labels``
    lists the phrase labels. ``labels`` also includes the label of the best template per block and family.
    Labels are deduplicated, sorted and comma-separated. ``score`` is the maximum containment: 1 for a phrase
    match, 0 if nothing matches.

    Null text is treated as empty, with no words or labels. Rows with null or duplicate ids, and duplicate rows,
    are each scored on their own text. Tied templates are all kept. Other columns are ignored.
    """
    tokenized_df = _tokenize_documents(docs, templates, phrases)
    family_window = Window.partitionBy("doc", "block", "family")
    match_score = F.struct("containment", "overlap")
    # Deduplicate first so that each window partition has at most one row per template.
    matches_df = _containment_join(tokenized_df, templates, threshold).distinct()
    best_matches_df = matches_df.withColumn(
        "wins", match_score == F.max(match_score).over(family_window)
    ).filter("wins")
    doc_labels_df = best_matches_df.groupBy("doc").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return lookup_join(tokenized_df.drop("blocks"), doc_labels_df, ["doc"]).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return every pair of block and ``template`` index that meets the threshold, for auditing labels."""
    first_word = (F.col("block").cast("long") * block_stride(templates)).alias(
        "first_word"
    )
    matches_df = _containment_join(
        _tokenize_documents(docs, templates, {}), templates, threshold
    )
    return matches_df.select(
        doc_id_from_key("doc").alias("doc_id"),
        first_word,
        "template",
        "label",
        "containment",
    )


def words_of(text: str) -> list[str]:
    return re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the number of words between the starts of consecutive blocks."""
    lengths = [len(words_of(template.text)) for template in templates]
    if not lengths or not all(lengths):
        raise ValueError("There must be templates, and each must have words")
    return max(lengths)


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted({word for template in templates for word in words_of(template.text)})


def _tokenize_documents(
    docs: DataFrame, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> DataFrame:
    """Split documents into blocks and find phrase matches. This is the only scan of the texts.

    Blocks keep only words in the template vocabulary, since other words cannot contribute to an overlap.
    """
    words = F.col("words")
    stride = block_stride(templates)
    vocabulary = _build_vocabulary(templates)

    def build_block(start: Column) -> Column:
        block_words = F.transform(
            F.sequence(start, start + 2 * stride - 1),
            lambda position: F.get(words, position),
        )
        return F.array_distinct(
            F.filter(block_words, lambda word: word.isin(vocabulary))
        )

    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words_df = docs.select(
        "doc_id", document_key(), F.regexp_extract_all(lowercase_text, F.lit(WORD), 0)
    )
    block_starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
    )
    return checkpointed(
        words_df.toDF("doc_id", "doc", "words").select(
            "doc_id",
            "doc",
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, phrases).alias("places"),
            F.transform(block_starts, build_block).alias("blocks"),
        )
    )


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return an array with the ``start`` offset and ``label`` of each phrase occurrence."""
    if not phrases:
        return F.array().cast("array<struct<start: int, label: string>>")

    def match_phrase_at(start: Column, phrase: str) -> Column:
        phrase_words = words_of(phrase)
        ngram = F.array(
            *(F.get(words, start + offset) for offset in range(len(phrase_words)))
        )
        return F.when(
            ngram == F.lit(phrase_words),
            F.struct(start.alias("start"), F.lit(phrases[phrase]).alias("label")),
        )

    first_words = sorted({words_of(phrase)[0] for phrase in phrases})
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda start: F.get(words, start).isin(first_words),
    )
    matches_by_start = F.transform(
        starts,
        lambda start: F.array(*(match_phrase_at(start, phrase) for phrase in phrases)),
    )
    return F.array_compact(F.flatten(matches_by_start))


def _containment_join(
    tokenized_df: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return the (``doc``, ``block``, ``template``) matches whose ``containment`` meets the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    blocks_df = tokenized_df.select(
        "doc", F.posexplode("blocks").alias("block", "words")
    )
    # Safe to collect: there is at most one row per word in the template vocabulary.
    word_counts = dict(
        blocks_df.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda word: -word_counts.get(word, 0)
    )

    # A token id is the negated frequency rank, so rare words sort first and common words are fastest to look up.
    token_ids = {word: -rank for rank, word in enumerate(words_by_frequency, 1)}
    index_rows = []
    for template_index, template in enumerate(templates):
        template_tokens = sorted({token_ids[word] for word in words_of(template.text)})
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_tokens))
        prefix = template_tokens[: len(template_tokens) - required_overlap + 1]
        index_rows += [
            (
                token,
                template_index,
                template.label,
                template.family,
                template_tokens,
                required_overlap,
            )
            for token in prefix
        ]
    min_overlap = min(required_overlap for *_, required_overlap in index_rows)
    index_schema = "token long, template int, label string, family string, wanted array<long>, needed int"
    prefix_index_df = literal_table(tokenized_df.sparkSession, index_rows, index_schema)

    tokens = F.sort_array(
        F.transform(
            "words", lambda word: -F.array_position(F.lit(words_by_frequency), word)
        )
    )
    blocks_df = blocks_df.filter(F.size("words") >= min_overlap).select(
        "doc", "block", tokens.alias("tokens")
    )
    num_tokens = F.size("tokens")
    probes_df = blocks_df.select(
        "*",
        F.posexplode(F.slice("tokens", 1, num_tokens - min_overlap + 1)).alias(
            "place", "token"
        ),
    )
    length_filter = num_tokens >= F.col("needed")
    positional_filter = num_tokens - F.col("place") >= F.col("needed")
    return (
        probes_df.join(F.broadcast(prefix_index_df), "token")
        .filter(length_filter & positional_filter)
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the rarest token.
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.col("token") == F.array_min("shared"))
        )
        .withColumns(
            {
                "overlap": F.size("shared"),
                "containment": F.size("shared") / F.size("wanted"),
            }
        )
        .select("doc", "block", "template", "label", "family", "overlap", "containment")
    )
