"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Lines are split on ``\\n`` and compared after trimming spaces, tabs and carriage returns. Blank lines neither
count towards a run nor break it. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.functions import named
from custodymart.llm.corpus import (
    document_key,
    doc_id_from_key,
    pack_row,
    unpack_with_results,
)
from custodymart.llm.suffix_array import (
    document_window,
    assign_ordered_ids,
    build_suffix_array,
)
from custodymart.operators.joins import lookup_join, with_group_totals
from custodymart.operators.ordered import NEAREST_NON_NULL, earlier, scan_table
from custodymart.session import checkpointed

# Shorter repeats, such as a single heading or closing brace, occur by chance and are not removed.
MIN_CHARS = 40
TRIM_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove from ``text`` each run of one or more lines that occurred earlier and has at least ``min_chars`` characters.

    Occurrences are ordered by ``doc_id``, then by position in the document. Blank lines between two removed
    lines are also removed. Every input row is returned with ``removed_lines`` and ``removed_runs``. The latter
    lists each maximal removed run as a zero-based ``first_line`` and ``last_line``, plus the ``source_id`` of
    the document in which the start of the run first occurred.

    Null and empty texts are unchanged, and a text becomes empty if all its lines are removed. Null ids sort
    last. Distinct texts with the same id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result. Other columns are preserved unless their names collide with an
    output column.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    runs_df = _merge_duplicate_runs(
        _find_duplicate_occurrences(
            _find_min_length_prefixes(
                build_suffix_array(_find_repeated_lines(docs)), min_chars
            )
        )
    )
    joined_df = lookup_join(
        docs.select(document_key().alias("doc"), pack_row()), runs_df, ["doc"]
    )

    lines = F.col("lines")
    non_blank_line_numbers = F.col("filled")
    line_numbers = F.sequence(F.lit(0), F.array_size(lines) - 1)

    def to_line_range(run: Column) -> Column:
        first_line = non_blank_line_numbers[run["first"]]
        last_line = non_blank_line_numbers[run["last"]]
        return F.struct(
            first_line.alias("first_line"),
            last_line.alias("last_line"),
            run["source_id"].alias("source_id"),
        )

    joined_df = (
        joined_df.withColumn(
            "lines", F.when(F.isnotnull("runs"), F.split("row.text", "\n"))
        )
        .withColumn(
            "filled", F.filter(line_numbers, lambda i: _trim_line(lines[i]) != "")
        )
        .withColumn("runs", F.transform("runs", to_line_range))
        .withColumn(
            "gone",
            F.flatten(
                F.transform(
                    "runs", lambda run: F.sequence(run.first_line, run.last_line)
                )
            ),
        )
    )
    deduped_text = F.array_join(
        F.transform(F.array_except(line_numbers, "gone"), lambda i: lines[i]), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduped_text, "row.text"),
        "removed_lines": F.coalesce(F.array_size("gone"), F.lit(0)).cast("long"),
        "removed_runs": F.coalesce("runs", F.array()),
    }
    # Use a generator to block predicate pushdown. Otherwise a filter on an output column would be pushed below
    # these projections and re-split the text for every line.
    result_df = joined_df.select(
        "row", F.inline(F.array(F.struct(*named(output_columns))))
    )
    return unpack_with_results(
        result_df, {name: F.col(name) for name in output_columns}
    )


def find_maximal_repeats(docs: DataFrame) -> DataFrame:
    """Return the matches between adjacent suffix array entries that cannot be extended in either direction.

    Each row describes ``n_lines`` non-blank lines, starting at ``first_line`` of ``doc_id``, that also occur in
    ``other_id``. A passage with n occurrences produces a chain of n - 1 rows.
    """
    matches_df = build_suffix_array(_find_repeated_lines(docs)).filter(
        (F.col("lcp") > 0) & ~F.col("extends_left")
    )
    repeats_df = matches_df.select(
        doc_id_from_key("doc"), "line", "lcp", doc_id_from_key("above.doc")
    )
    return repeats_df.toDF("doc_id", "first_line", "n_lines", "other_id")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the non-blank lines that occur more than once, with a ``symbol`` id per distinct 128-bit hash.

    A repeated run cannot contain a unique line, so unique lines can safely be dropped.
    """

    def build_line_metadata(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        return F.struct(
            line_number.alias("line"), F.length(line).alias("chars"), *hashes
        )

    line_metadata = F.transform(
        F.transform(F.split("text", "\n"), _trim_line), build_line_metadata
    )
    non_blank_lines = F.posexplode(
        F.filter(line_metadata, lambda line: line.chars > 0)
    ).alias("position", "described")
    lines_df = docs.select(document_key().alias("doc"), "text").select(
        "doc", non_blank_lines
    )
    lines_df = checkpointed(lines_df.select("doc", "position", "described.*"))
    symbols_df = assign_ordered_ids(
        lines_df.groupBy("high", "low").count().filter("count > 1").drop("count"),
        "symbol",
    )
    return (
        lookup_join(lines_df, symbols_df, ["high", "low"], "inner")
        .drop("high", "low")
        .distinct()
    )


def _find_min_length_prefixes(suffixes_df: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per suffix and ``depth`` (prefix length in lines) that minimally reaches ``min_chars``.

    A prefix is minimal if dropping its first line or dropping its last line takes it below ``min_chars``.
    Minimal runs cover every longer run, and there are at most two per line.
    """
    segment_window = Window.partitionBy("doc", "stretch").orderBy("offset")
    lookahead_window = segment_window.rangeBetween(Window.currentRow, min_chars - 1)
    min_depth = F.when(
        F.sum("chars").over(lookahead_window) >= min_chars,
        F.count("*").over(lookahead_window),
    )
    return (
        suffixes_df.withColumn(
            "offset", F.sum("chars").over(document_window()) - F.col("chars")
        )
        .withColumn("needed", min_depth)
        .withColumn(
            "deepest",
            F.greatest(
                "needed", F.coalesce(F.lead("needed").over(segment_window), "remaining")
            ),
        )
        .select(
            "doc",
            "position",
            "rank",
            "lcp",
            F.explode(F.sequence("needed", "deepest")).alias("depth"),
        )
    )


def _find_duplicate_occurrences(prefixes_df: DataFrame) -> DataFrame:
    """Return all but the earliest suffix in each LCP interval (a range of ranks sharing their first ``depth`` lines)."""
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    occurrences_df = scan_table(
        prefixes_df,
        ["depth", "rank"],
        {"interval": earlier(NEAREST_NON_NULL, interval_start)},
    )
    occurrences_df = occurrences_df.select(
        "doc",
        "position",
        "depth",
        F.coalesce(interval_start, "interval").alias("interval"),
    )
    location = F.struct("doc", "position")
    occurrences_df = with_group_totals(
        occurrences_df, ["interval", "depth"], F.min(location).alias("original")
    )
    return occurrences_df.filter(location != F.col("original"))


def _merge_duplicate_runs(duplicates_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into one ``runs`` array per ``doc``."""
    end = F.col("position") + F.col("depth")
    prev_max_end = F.max(end).over(
        document_window().rangeBetween(Window.unboundedPreceding, -1)
    )
    starts_df = duplicates_df.withColumn(
        "start",
        F.when(prev_max_end >= F.col("position"), None).otherwise(F.col("position")),
    )
    runs = starts_df.withColumn(
        "first", F.max("start").over(document_window())
    ).groupBy("doc", "first")
    runs = runs.agg(
        (F.max(end) - 1).cast("int").alias("last"),
        F.min_by(doc_id_from_key("original.doc"), F.struct("position", "depth")).alias(
            "source_id"
        ),
    )
    return runs.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "source_id"))).alias(
            "runs"
        )
    )
