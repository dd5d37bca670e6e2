import math

import numpy as np
import pyarrow as pa

from custodymart.llm.hnsw import NO_NODE, build_graph, search_graph
from custodymart.llm.neighbours import (
    build_index,
    compute_recall,
    search_brute_force,
    search_index,
)
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.spark import get_query_plan


def embeddings(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_hnsw_graph_has_valid_layers_and_high_recall_with_narrow_beam():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    queries = rng.normal(size=(50, 16))
    graph = build_graph(vectors, links=8, beam=60)
    assert len(graph.layers) > 2 and graph.layers[0].shape == (3000, 16)
    for layer in graph.layers:
        for node, neighbours in enumerate(layer):
            neighbour_ids = neighbours[neighbours != NO_NODE].tolist()
            assert (
                node not in neighbour_ids
                and len(set(neighbour_ids)) == len(neighbour_ids)
                and max(neighbour_ids, default=0) < len(layer)
            )
    exact = np.argsort(-queries @ vectors.T)[:, :10]
    approximate = search_graph(graph, queries, 50)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(exact, approximate)]) >= 9


def test_recall_across_shards_and_query_blocks_with_many_duplicate_vectors(strained):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(strained, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=1000)
    queries = vectors_df.filter("vec_id % 50 = 0")
    assert index.selectExpr("count(DISTINCT shard)", "sum(size(vec_ids))").first() == (
        3,
        3000,
    )

    expected = []
    for query_id in range(0, 3000, 50):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    exact = search_brute_force(index, queries, 20)
    assert_same_rows(exact, expected)
    assert (
        compute_recall(
            search_index(index, queries, 20, beam=60, block_queries=25), exact
        )
        >= 0.95
    )


def test_small_table_is_sharded_and_returns_all_candidates(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(3).normal(size=(15, 4)).tolist())
    )
    index = build_index(vectors_df, min_shards=8)
    assert index.select("shard").distinct().count() > 4 and len(index.inputFiles()) > 1
    result = search_index(index, vectors_df, 20)
    assert result.count() == 15 * 14
    assert_same_rows(
        result, search_brute_force(build_index(vectors_df), vectors_df, 20).collect()
    )


def test_shards_are_evenly_distributed_across_tasks(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(200, 4)).tolist())
    )
    index = build_index(vectors_df, min_shards=8)
    assert len(index.inputFiles()) == 8
    # One exchange for the index, one for the queries, and one to merge the shards' results.
    assert (
        get_query_plan(search_index(index, vectors_df, 5, block_queries=80)).count(
            "Exchange"
        )
        == 3
    )


def test_edge_case_rows_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [2.0, -1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)])
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df, 20),
        [
            (1, 1, 2, 2.0),
            (1, 2, 3, 2.0),
            (2, 1, 3, 3.0),
            (2, 2, 1, 2.0),
            (3, 1, 2, 3.0),
            (3, 2, 1, 2.0),
        ],
    )


def test_empty_index(spark):
    empty_df = embeddings(spark, [])
    result = search_index(build_index(empty_df), embeddings(spark, [(1, [1.0])]), 5)
    assert result.count() == 0 and compute_recall(result, result) == 1
