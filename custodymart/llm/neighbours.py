"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors spread across shards without
causing skew. The index is a plain table with one row per graph node. A search sends each block of queries to every
shard, and keeps the top k of the combined results.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are dropped, as are
vectors that are null, empty, zero, or contain a null or non-finite component. Duplicate ids are deduplicated to
their smallest vector. Only vectors of the same dimension are compared. Ties are broken by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from custodymart.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    matrix_to_lists,
    lists_to_matrix,
)
from custodymart.llm.hnsw import (
    BATCH_SIZE,
    NO_NODE,
    HnswGraph,
    build_graph,
    search_graph,
)
from custodymart.operators.relational import top_n_per_key
from custodymart.session import checkpointed

SHARD_ROWS = 20_000
BLOCK_QUERIES = 20_000
# Caps each shard and query block at about 64 MB, so high-dimensional vectors get fewer rows per group.
MAX_GROUP_VALUES = 8_000_000
LINKS, BUILD_BEAM, SEARCH_BEAM = 16, 100, 200

INDEX_SCHEMA = "shard int, dims int, node int, level int, neighbours array<int>, vector array<double>, vec_ids array<long>"
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Returns candidate graph nodes for each query in a batch, nearest first.
SearchFunction = Callable[[HnswGraph, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    links: int = LINKS,
    beam: int = BUILD_BEAM,
    min_shards: int = 1,
) -> DataFrame:
    """Build an HNSW index over all valid vectors. The resulting table can be saved and searched later.

    Each shard holds up to about ``shard_rows`` vectors. There are at least ``min_shards`` shards, built in parallel.
    A node's ``neighbours`` are one flat array: ``2 * links`` entries for layer 0, then ``links`` for each higher layer
    up to its ``level``. Identical vectors within a shard share a node, which lists their ``vec_ids``.
    """
    if links < 2 or beam < links:
        raise ValueError("links must be at least 2, and beam at least as large")

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, links, beam)

    sharded, _ = _partition_vectors(vectors, "shard", shard_rows, min_shards)
    return checkpointed(
        _group_round_robin(sharded, F.col("shard"), "shard", "dims").applyInArrow(
            build_shard, INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The query's own id is excluded. Scores are exact, in double precision. A wider ``beam`` improves recall.
    """
    return _search_top_k(
        index,
        queries,
        k,
        block_queries,
        lambda graph, batch: search_graph(graph, batch, max(beam, k + 1)),
    )


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Like :func:`search_index`, but scan every node. Provides the ground truth for :func:`compute_recall`."""

    def scan_all_nodes(graph: HnswGraph, batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.argsort(graph.vectors @ -query)[: max(SEARCH_BEAM, k + 1)]
                for query in batch
            ]
        )

    return _search_top_k(index, queries, k, block_queries, scan_all_nodes)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours that were retrieved, or 1 if the ground truth is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _group_round_robin(df: DataFrame, group_id: Column, *keys: str) -> GroupedData:
    """Group by ``keys``, assigning the groups to partitions round-robin by ``group_id``.

    Hash partitioning would give some tasks several groups while others idle, and adaptive query execution would
    coalesce partitions, because it only considers their size in bytes.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = df.withColumn("task", F.pmod(group_id, F.lit(n_partitions)).cast("int"))
    return assigned.repartitionById(n_partitions, F.col("task")).groupBy("task", *keys)


def _partition_vectors(
    vectors: DataFrame, group_col: str, rows_per_group: int, min_groups: int = 1
) -> tuple[DataFrame, int]:
    """Hash valid vectors into the fewest groups the limits allow. Return them with ``dims``, and the group count."""
    vector = F.col("vector")
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.isnotnull("id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    deduplicated = checkpointed(
        valid_rows.groupBy("id").agg(F.min(vector).alias("vector"))
    )
    n_rows, n_values = deduplicated.agg(F.count("*"), F.sum(F.size(vector))).first()
    n_groups = math.ceil(
        max(n_rows / rows_per_group, (n_values or 0) / MAX_GROUP_VALUES, min_groups, 1)
    )
    group_id = F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
    return (
        deduplicated.withColumns({group_col: group_id, "dims": F.size(vector)}),
        n_groups,
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int,
    search_fn: SearchFunction,
) -> DataFrame:
    def search_cogroup(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(nodes, block, k, search_fn)
            if nodes.num_rows and block.num_rows
            else HITS_SCHEMA.empty_table()
        )

    query_blocks, n_blocks = _partition_vectors(queries, "block", block_queries)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    group_args = (
        F.col("shard").cast("long") * n_blocks + F.col("block"),
        "shard",
        "block",
        "dims",
    )
    cogrouped = _group_round_robin(replicated_index, *group_args).cogroup(
        _group_round_robin(query_blocks, *group_args)
    )
    hits = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _build_shard_index(shard: pa.Table, links: int, beam: int) -> pa.Table:
    ids = shard["id"].to_numpy()
    unique_vectors, inverse = np.unique(
        lists_to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = build_graph(unique_vectors[order], links, beam)
    row_to_node = np.argsort(order)[inverse]

    nodes = np.arange(len(unique_vectors), dtype=np.int32)
    levels = (
        np.sum([nodes < len(layer) for layer in graph.layers], axis=0, dtype=np.int32)
        - 1
    )
    lengths = links * (levels + 2)
    neighbours = np.empty(lengths.sum(), np.int32)
    for layer, indices in zip(graph.layers, _layer_indices(levels, links)):
        neighbours[indices] = layer
    return pa.table(
        {
            "shard": shard["shard"][: len(nodes)],
            "dims": shard["dims"][: len(nodes)],
            "node": nodes,
            "level": levels,
            "neighbours": to_list_array(neighbours, lengths),
            "vector": matrix_to_lists(graph.vectors),
            "vec_ids": to_list_array(
                ids[np.lexsort((ids, row_to_node))], np.bincount(row_to_node)
            ),
        }
    )


def _layer_indices(levels: np.ndarray, links: int) -> list[np.ndarray]:
    """Return, for each layer, the indices of its nodes' neighbours in the concatenated ``neighbours`` arrays."""
    starts = lengths_to_offsets(links * (levels + 2))[:-1, None]
    upper_layers = [
        starts[levels >= level] + (level + 1) * links + np.arange(links)
        for level in range(1, levels[0] + 1)
    ]
    return [starts + np.arange(2 * links), *upper_layers]


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, search_fn: SearchFunction
) -> pa.Table:
    nodes = nodes.sort_by("node")
    levels = nodes["level"].to_numpy()
    neighbours = pc.list_flatten(nodes["neighbours"]).to_numpy()
    layer_indices = _layer_indices(levels, len(neighbours) // np.sum(levels + 2))
    graph = HnswGraph(
        lists_to_matrix(nodes["vector"]),
        [neighbours[indices] for indices in layer_indices],
    )
    vec_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    id_offsets = lengths_to_offsets(id_counts)
    all_ids = block["id"].to_numpy()
    all_queries = lists_to_matrix(block["vector"])

    hits = []
    for start in range(0, block.num_rows, BATCH_SIZE):
        ids = all_ids[start : start + BATCH_SIZE]
        queries = all_queries[start : start + BATCH_SIZE]
        for query_id, query, hit_nodes in zip(ids, queries, search_fn(graph, queries)):
            hit_nodes = hit_nodes[hit_nodes != NO_NODE]
            # Sum from left to right so that identical vectors get exactly the same score in every shard.
            scores = np.cumsum(graph.vectors[hit_nodes] * query, axis=1)[:, -1]
            # Only a node's k smallest ids can reach the top k, plus one in case the query's own id is among them.
            candidate_counts = np.minimum(id_counts[hit_nodes], k + 1)
            candidates = vec_ids[concat_ranges(id_offsets[hit_nodes], candidate_counts)]
            scores = np.repeat(scores, candidate_counts)
            order = np.lexsort((candidates, -scores))
            top_k = order[candidates[order] != query_id][:k]
            hits.append(
                (np.full(len(top_k), query_id), candidates[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=HITS_SCHEMA
    )
