"""Cluster near-duplicate documents with MinHash LSH, an odd-sketch prefilter and exact shingle-set verification.

A skewed LSH bucket may hold a large fraction of the corpus, so its candidate pairs are never materialized:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the minimum node of its bucket. This connects a duplicate cluster of any size
   with a linear number of comparisons.
3. Buckets that are still oversized, typically because many documents share a passage, are pruned of nodes with
   too many unique shingles to match any other node. This step is exact and also linear.
4. Buckets with multiple components are split into tiles of bounded size, in which every remaining pair is checked.
   No bucket is truncated, and a tile returns fewer edges than it has rows.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.llm import minhash
from custodymart.llm.batches import map_texts
from custodymart.llm.corpus import (
    document_key,
    doc_id_from_key,
    materialize_join_keys,
    pack_row,
    text_or_empty,
    unpack_with_results,
)
from custodymart.llm.minhash import SimilarityCriterion
from custodymart.operators.graph import connected_components
from custodymart.operators.joins import lookup_join
from custodymart.operators.relational import first_per_key
from custodymart.session import checkpointed

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# A tile holds two blocks of about this many bytes of text. Each node adds NODE_BYTES of overhead to its text size.
BLOCK_BYTES = 1 << 20
NODE_BYTES = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and whether deduplication retains it (``kept``).

    Text is split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge when the Jaccard similarity
    of their shingle sets meets ``threshold``, and each connected component is labelled with its smallest id. There
    are no false positives; a pair exactly at the threshold is missed with probability below 1 in 100,000.

    A text shorter than one shingle is a single shingle. Null and blank texts match nothing. Null ids sort last.
    When near-duplicates have the same id, a hash breaks the tie for which one is kept. Duplicate rows get
    the same result. Other columns are ignored.
    """
    return _assign_components(
        docs, SimilarityCriterion(shingle_words, threshold), block_bytes
    ).select(
        doc_id_from_key("doc").alias("doc_id"),
        "n_shingles",
        doc_id_from_key("component").alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` keeps, with all columns. Duplicate rows are reduced to one."""
    components = _assign_components(
        docs, SimilarityCriterion(shingle_words, threshold), BLOCK_BYTES
    )
    doc_counts = components.groupBy(
        "doc", (F.col("doc") == F.col("component")).alias("kept")
    ).count()
    duplicate_keys = materialize_join_keys(doc_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(document_key().alias("doc"), pack_row())
    duplicate_rows = rows.join(duplicate_keys.filter("kept"), "doc", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unpack_with_results(
        rows.join(duplicate_keys, "doc", "left_anti").unionByName(deduplicated), {}
    )


def _assign_components(
    docs: DataFrame, likeness: SimilarityCriterion, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``component``, the smallest key in its connected component."""
    if likeness.shingle_words < 1 or not 0 < likeness.threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    texts = docs.select(document_key().alias("node"), text_or_empty().alias("text"))
    signature = map_texts(
        partial(minhash.sign, likeness), minhash.SIGNATURE_SCHEMA, F.col("text")
    )
    signatures = checkpointed(
        texts.select("node", signature.alias("signature")).select("node", "signature.*")
    )
    nodes = checkpointed(
        first_per_key(
            signatures.filter("n_shingles > 0"),
            ["set_digest"],
            ["node", "bands", "sketch"],
        )
    )

    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = materialize_join_keys(
        node_bands.groupBy("band").count().filter("count > 1").select("band")
    )
    members = checkpointed(node_bands.join(shared_bands, "band", "left_semi"))
    candidate_keys = materialize_join_keys(members.select("node").distinct())
    candidate_texts = texts.join(candidate_keys, "node", "left_semi").distinct()
    candidates = checkpointed(
        candidate_texts.join(
            nodes.join(candidate_keys, "node", "left_semi").drop("set_digest"), "node"
        )
    )

    node_sizes = candidates.select(
        "node", (F.octet_length("text").cast("long") + NODE_BYTES).alias("bytes")
    )
    initial_components = checkpointed(
        connected_components(
            node_sizes, _find_edges_to_bucket_min(members, candidates, likeness)
        )
    )
    unresolved = _prune_isolated_nodes(
        _filter_multi_component_buckets(
            members.join(initial_components, "node"), block_bytes
        ),
        candidates,
        likeness,
    )
    tiles = _tiles(_filter_multi_component_buckets(unresolved, block_bytes)).join(
        candidates, "node"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return minhash.find_tile_edges(likeness, tile)

    key_type = dict(texts.dtypes)["node"]
    tile_edges = tiles.groupBy("band", "left", "right").applyInArrow(
        find_tile_edges, f"a {key_type}, b {key_type}"
    )
    merged_components = connected_components(
        initial_components.select("node", "component").toDF("first", "node"), tile_edges
    )

    digest_components = nodes.select("set_digest", F.col("node").alias("first")).join(
        merged_components.drop("node"), "first", "left"
    )
    return lookup_join(signatures, digest_components, ["set_digest"]).select(
        F.col("node").alias("doc"),
        "n_shingles",
        F.coalesce("component", "first", "node").alias("component"),
    )


def _find_edges_to_bucket_min(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityCriterion
) -> DataFrame:
    """Return verified edges (``a``, ``b``) to each bucket's minimum node. Filter on sketches before joining texts."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = lookup_join(
                pairs,
                candidates.select("node", column).toDF(side, f"{column}_{side}"),
                [side],
                "inner",
            )
        return pairs

    bucket_min = members.groupBy("band").agg(F.min("node").alias("b"))
    pairs = lookup_join(members, bucket_min, ["band"], "inner").select(
        F.col("node").alias("a"), "b"
    )
    xor_bit_counts = F.zip_with(
        "sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = F.aggregate(xor_bit_counts, F.lit(0), lambda acc, x: acc + x)
    filtered_pairs = join_both_sides(
        pairs.filter("a != b").distinct(), "sketch"
    ).filter(hamming_distance <= likeness.max_differing_bits)
    is_similar = map_texts(
        partial(minhash.confirm_pairs, likeness),
        "boolean",
        F.col("text_a"),
        F.col("text_b"),
    )
    return (
        join_both_sides(filtered_pairs.select("a", "b"), "text")
        .filter(is_similar)
        .select("a", "b")
    )


def _filter_multi_component_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Keep members of multi-component buckets, adding block counts for the ``largest`` component and for the rest."""
    members = checkpointed(members.select("band", "node", "component", "bytes"))
    component_sizes = members.groupBy("band", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    buckets = component_sizes.groupBy("band").agg(
        F.max(F.struct("bytes", "component"))["component"].alias("largest"),
        F.ceil(F.max("bytes") / block_bytes).alias("main_blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("other_blocks"),
    )
    return lookup_join(members, buckets.filter("other_blocks > 0"), ["band"], "inner")


def _prune_isolated_nodes(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityCriterion
) -> DataFrame:
    """Prune oversized buckets. The fraction of a node's shingles found in other nodes upper-bounds its similarity."""
    is_oversized = F.col("other_blocks") > 1
    oversized_bucket_nodes = candidates.join(
        members.filter(is_oversized).select("node").distinct(), "node", "left_semi"
    )
    shingle_set = map_texts(
        partial(minhash.shingle_lists, likeness), "array<long>", F.col("text")
    )
    shingle_sets = oversized_bucket_nodes.select("node.*", shingle_set.alias("set"))
    shingles = shingle_sets.select(
        "id",
        "digest",
        F.size("set").alias("size"),
        F.explode_outer("set").alias("shingle"),
    )
    node_cols = "id", "digest", "size"
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("nodes"), *(F.min(name).alias(name) for name in node_cols)
    )
    unique_counts = shingle_counts.filter("nodes = 1").groupBy(*node_cols).count()
    n_shared = F.col("size") - F.col("count")
    isolated_nodes = unique_counts.filter(
        ~likeness.holds(n_shared, F.col("size").cast("long"), n_shared)
    )
    isolated_flags = isolated_nodes.select(
        F.struct("id", "digest").alias("node"), F.lit(True).alias("is_loner")
    )
    return members.join(isolated_flags, "node", "left").filter(
        ~is_oversized | F.isnull("is_loner")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members of multi-component buckets to tiles (``band``, ``left``, ``right``) of two blocks each.

    A bucket's largest component occupies the last blocks, which need not be compared with each other. The cost is
    therefore the bucket's size times that of its other components, not quadratic in the largest duplicate cluster.
    """
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    in_largest = F.col("component") == F.col("largest")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_blocks)

    block = F.when(in_largest, other_blocks + hash_to_block(main_blocks)).otherwise(
        hash_to_block(other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), other_blocks + F.when(in_largest, 0).otherwise(main_blocks) - 1
    )
    replicated = members.select(
        "band",
        "node",
        "component",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
