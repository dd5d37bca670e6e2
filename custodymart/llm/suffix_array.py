"""Build a suffix array and its longest-common-prefix (LCP) array using joins, sorts and window functions.

The input has one row per ``symbol`` at a ``position`` in a ``doc``. Consecutive positions form a segment (the
``stretch`` column), and each suffix extends to the end of its segment. No step groups more than one document, or
all occurrences of a symbol across documents, under a single key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from custodymart.operators.joins import lookup_join
from custodymart.operators.ordered import NEAREST_NON_NULL, SUM, earlier, scan_table
from custodymart.operators.relational import union_by_name
from custodymart.session import checkpointed

# Sentinel that sorts before every prefix rank.
END_OF_SEGMENT = -1


def document_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("position")


def assign_ordered_ids(keys_df: DataFrame, id_col: str) -> DataFrame:
    """Assign increasing, non-consecutive IDs to distinct rows in sort order. IDs are stable across task retries."""
    return keys_df.orderBy(*keys_df.columns).withColumn(
        id_col, F.monotonically_increasing_id()
    )


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Compute the suffix array entry for each row of ``symbols_df``. ``symbol`` must be non-negative.

    Adds ``stretch`` (segment ID within the document), ``remaining`` (suffix length), ``rank`` (zero-based global
    sort position, with ties broken by document and position), ``above`` (the ``doc`` and ``position`` of the
    previous suffix in rank order), ``lcp`` (the length of their common prefix) and ``extends_left`` (whether
    the same symbol precedes both).
    """
    suffixes_df = checkpointed(_with_next_rank(_with_segments(symbols_df), 1))
    ranked_df = checkpointed(_rank_suffixes(_run_prefix_doubling(suffixes_df)))
    lcp_df = _with_lcp(ranked_df)
    return lcp_df.select(
        *symbols_df.columns,
        "stretch",
        "remaining",
        "rank",
        "above",
        "lcp",
        "extends_left",
    )


def _with_segments(symbols_df: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy("doc", "stretch")
    return symbols_df.withColumn(
        "stretch", F.col("position") - F.row_number().over(document_window())
    ).withColumns(
        {
            "length": F.count("*").over(segment_window),
            "remaining": F.max("position").over(segment_window) - F.col("position") + 1,
            "preceding": F.lag("symbol").over(segment_window.orderBy("position")),
            "name": F.col("symbol"),
            "names": F.array("symbol"),
        }
    )


def _with_next_rank(suffixes_df: DataFrame, prefix_len: int) -> DataFrame:
    next_rank = F.lead("name", prefix_len).over(document_window())
    return suffixes_df.withColumn(
        "following",
        F.when(F.col("remaining") > prefix_len, next_rank).otherwise(END_OF_SEGMENT),
    )


def _run_prefix_doubling(suffixes_df: DataFrame) -> DataFrame:
    """Populate ``names`` with the ranks of each suffix's first 1, 2, 4, ... symbols (Manber and Myers, 1993).

    Ranks preserve prefix order, so sorting the rank arrays sorts the suffixes. Each prefix is ranked by the
    pair of ranks of its halves. A segment leaves the loop once the prefix length covers it, so later
    iterations process only the few long segments that need them.
    """
    max_length = suffixes_df.agg(F.max("length")).first()[0] or 0
    finished_dfs, prefix_len = [], 1
    while prefix_len < max_length:
        finished_dfs.append(suffixes_df.filter(F.col("length") <= prefix_len))
        active_df = suffixes_df.filter(F.col("length") > prefix_len)
        pair_ranks_df = assign_ordered_ids(
            active_df.select("name", "following").distinct(), "doubled"
        )
        ranks = F.when(
            F.col("remaining") > prefix_len, F.concat("names", F.array("doubled"))
        ).otherwise(F.col("names"))
        doubled_df = lookup_join(
            active_df, pair_ranks_df, ["name", "following"], "inner"
        )
        doubled_df = doubled_df.withColumns(
            {"name": F.col("doubled"), "names": ranks}
        ).drop("doubled")
        prefix_len *= 2
        suffixes_df = checkpointed(
            _with_next_rank(doubled_df, prefix_len)
            if prefix_len < max_length
            else doubled_df
        )
    return union_by_name([*finished_dfs, suffixes_df]).drop(
        "name", "following", "length"
    )


def _rank_suffixes(suffixes_df: DataFrame) -> DataFrame:
    """Rank the suffixes and bound their LCP. Adjacent suffixes with k equal prefix ranks have 2**(k-1) <= LCP < 2**k."""
    prev_suffix = earlier(
        NEAREST_NON_NULL, F.struct("doc", "position", "remaining", "preceding", "names")
    )
    sort_cols = ["symbol", "names", "doc", "position"]
    ranked_df = scan_table(
        suffixes_df, sort_cols, {"rank": earlier(SUM, F.lit(1)), "above": prev_suffix}
    )
    rank_matches = F.filter(
        F.zip_with("names", "above.names", lambda x, y: x == y),
        lambda is_equal: is_equal,
    )
    lcp_bound = F.pow(2.0, F.coalesce(F.array_size(rank_matches), F.lit(0))).cast(
        "long"
    )
    max_lcp = F.least(lcp_bound - 1, "remaining", "above.remaining")
    return ranked_df.withColumns(
        {
            "rank": F.coalesce("rank", F.lit(0)),
            "at_least": F.least(F.shiftright(lcp_bound, 1), max_lcp),
            "at_most": max_lcp,
            "extends_left": F.coalesce(
                F.col("preceding") == F.col("above.preceding"), F.lit(False)
            ),
            "above": F.struct("above.doc", "above.position"),
        }
    ).drop("names", "preceding")


def _with_lcp(ranked_df: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` from its lower and upper bounds.

    A match that extends to the left has the same end as the previous position's match. Only irreducible matches are
    compared symbol by symbol, for O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    is_unresolved = F.col("at_least") < F.col("at_most")
    probes_df = ranked_df.filter(is_unresolved & ~F.col("extends_left")).select(
        "doc",
        "position",
        "above",
        F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset"),
    )

    def lookup_symbol(
        df: DataFrame, doc: Column, start: Column, output_col: str
    ) -> DataFrame:
        symbols_df = ranked_df.select(
            "doc", F.col("position").cast("long"), "symbol"
        ).toDF("in_doc", "at", output_col)
        keyed_df = df.withColumns({"in_doc": doc, "at": start + F.col("offset")})
        return keyed_df.join(symbols_df, ["in_doc", "at"]).drop("in_doc", "at")

    probes_df = lookup_symbol(probes_df, F.col("doc"), F.col("position"), "own")
    probes_df = lookup_symbol(
        probes_df, F.col("above.doc"), F.col("above.position"), "other"
    )
    mismatches_df = (
        probes_df.filter("own != other")
        .groupBy("doc", "position")
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = F.when(
        ~(is_unresolved & F.col("extends_left")),
        F.col("position") + F.coalesce("mismatch", "at_most"),
    )
    lcp = F.last(match_end, ignorenulls=True).over(document_window()) - F.col(
        "position"
    )
    return ranked_df.join(mismatches_df, ["doc", "position"], "left").withColumn(
        "lcp", lcp
    )
