"""Exact string similarity join for small edit distances that avoids all-pairs comparison in large blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import union_by_name
from custodymart.session import checkpointed

BUCKET_KEYS = ["block", "bucket"]
DIRECT_JOIN_THRESHOLD = 128


def levenshtein_join(
    probes_df: DataFrame,
    entries_df: DataFrame,
    max_distance: int,
    direct: int = DIRECT_JOIN_THRESHOLD,
) -> DataFrame:
    """Return every ``(block, probe, entry, distance)`` with Levenshtein distance at most ``max_distance``.

    Both inputs need ``block`` and ``text`` columns and are scanned multiple times. Strings are compared only
    within a block. A bucket with at most ``direct`` strings on either side is joined directly, which keeps the
    cost linear. Larger buckets are split without losing matches: if an entry is partitioned into
    ``max_distance + 1`` segments, at least one must appear unchanged in the probe (Li et al., "Pass-Join", 2011).
    Strings sharing a segment form a new bucket. Their remainders are still within the distance, so the bucket
    can be split recursively.
    """
    probes_df, entries_df = _init_buckets(probes_df, "probe"), _init_buckets(
        entries_df, "entry"
    )
    can_split = F.length("rest") > max_distance

    def find_oversized_buckets(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(BUCKET_KEYS)
            .count()
            .filter(F.col("count") > direct)
            .drop("count")
        )

    def find_matches(candidates_df: DataFrame) -> DataFrame:
        pairs_df = lookup_join(
            candidates_df,
            probes_df.withColumnRenamed("rest", "probe_rest"),
            BUCKET_KEYS,
            "inner",
        )
        # levenshtein returns -1 above the threshold. Filter on the remainders first, since they are shorter.
        pairs_df = pairs_df.filter(
            F.levenshtein("probe_rest", "rest", max_distance) >= 0
        )
        distance = F.levenshtein("probe", "entry", max_distance).alias("distance")
        return pairs_df.select("block", "probe", "entry", distance).filter(
            F.col("distance") >= 0
        )

    match_dfs = []
    while True:
        oversized_df = checkpointed(
            find_oversized_buckets(probes_df).intersect(
                find_oversized_buckets(entries_df.filter(can_split))
            )
        )
        if oversized_df.isEmpty():
            return union_by_name([*match_dfs, find_matches(entries_df)]).distinct()
        entries_df = lookup_join(
            entries_df, oversized_df.withColumn("crowded", F.lit(True)), BUCKET_KEYS
        )
        should_split = F.isnotnull("crowded") & can_split
        match_dfs.append(find_matches(entries_df.filter(~should_split)))
        entries_df = checkpointed(
            _split_into_buckets(
                entries_df.filter(should_split), "entry", max_distance, edits=0
            )
        )
        probes_df = _split_into_buckets(
            lookup_join(probes_df, oversized_df, BUCKET_KEYS, "left_semi"),
            "probe",
            max_distance,
            edits=max_distance,
        )
        probes_df = checkpointed(
            lookup_join(
                probes_df,
                entries_df.select(BUCKET_KEYS).distinct(),
                BUCKET_KEYS,
                "left_semi",
            ).distinct()
        )


def _init_buckets(df: DataFrame, text_col: str) -> DataFrame:
    text = F.col("text")
    return df.select(
        "block",
        F.xxhash64("block").alias("bucket"),
        text.alias(text_col),
        text.alias("rest"),
    )


def _split_into_buckets(
    df: DataFrame, text_col: str, max_distance: int, edits: int
) -> DataFrame:
    """Bucket each string by every segment it could share with an entry within edit distance ``edits``."""
    num_segments = max_distance + 1
    # For some unchanged segment, the edits on each side of it are bounded by the number of segments on that side.
    alignments = [
        F.struct(
            F.lit(segment).alias("piece"),
            F.lit(length_diff).alias("growth"),
            F.lit(shift).alias("shift"),
        )
        for segment in range(num_segments)
        for length_diff in range(-edits, edits + 1)
        for shift in range(-edits, edits + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    remainder, segment = F.col("rest"), F.col("piece")
    entry_length = F.length(remainder) - F.col("growth")
    start, end = (
        F.floor(entry_length * boundary / num_segments).cast("int") + F.col("shift")
        for boundary in (segment, segment + 1)
    )
    return (
        df.select(*BUCKET_KEYS, text_col, remainder, F.inline(F.array(*alignments)))
        .filter(
            (entry_length > max_distance) & (start >= 0) & (end <= F.length(remainder))
        )
        .select(
            "block",
            F.xxhash64(
                "bucket",
                entry_length,
                segment,
                remainder.substr(start + 1, end - start),
            ).alias("bucket"),
            text_col,
            F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
        )
    )
