"""A hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) over the vectors of one shard.

Nodes are numbered in descending level order, so each layer contains a prefix of the nodes and is stored as a
2D adjacency array padded with -1. Node 0 is the entry point. Similarity is measured by inner product. Searches
and insertions are vectorised over batches, so each step takes only a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_NODE = -1
BATCH_SIZE = 256


class HnswGraph(NamedTuple):
    vectors: np.ndarray
    layers: list[np.ndarray]


def build_graph(vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
    """Build an HNSW graph from ``vectors``, which should be in random order.

    Each node keeps up to ``links`` neighbours per layer, or twice as many at layer 0.
    """
    level_samples = np.random.default_rng(0).exponential(
        1 / np.log(links), len(vectors)
    )
    levels = np.sort(level_samples.astype(int))[::-1]
    max_degrees = [2 * links] + [links] * levels[0]
    layers = [
        np.full((np.sum(levels >= level), max_degree), NO_NODE, np.int32)
        for level, max_degree in enumerate(max_degrees)
    ]
    graph = HnswGraph(vectors, layers)
    num_inserted = 1
    while num_inserted < len(vectors):
        level = levels[num_inserted]
        nodes = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + BATCH_SIZE, len(layers[level])),
        )
        _insert_nodes(graph, nodes, level, links, beam)
        num_inserted += len(nodes)
    return graph


def search_graph(graph: HnswGraph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Return the ``beam`` approximate nearest neighbours of each query in a batch, nearest first."""
    return _search_layer(
        graph, 0, queries, _find_entry_points(graph, queries, 0), beam
    )[0]


def _find_entry_points(graph: HnswGraph, queries: np.ndarray, level: int) -> np.ndarray:
    """Return each query's entry point at ``level`` by greedily searching the layers above it."""
    entry_points = np.zeros(len(queries), np.int32)
    for upper_level in range(len(graph.layers) - 1, level, -1):
        entry_points = _search_layer(graph, upper_level, queries, entry_points, 1)[0][
            :, 0
        ]
    return entry_points


def _search_layer(
    graph: HnswGraph,
    level: int,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first beam search on one layer until every beam is fully expanded. Return nodes and scores."""
    layer = graph.layers[level]
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full((len(queries), beam), -np.inf)
    nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
        "qd,qd->q", queries, graph.vectors[entry_points]
    )
    unexpanded = nodes != NO_NODE
    # The extra last column is a sentinel slot for NO_NODE.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, NO_NODE] = visited[np.arange(len(queries)), entry_points] = True

    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = unexpanded[active].argmax(axis=1)
        unexpanded[active, best] = False
        neighbours = layer[nodes[active, best]]
        unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        neighbours = np.where(unvisited, neighbours, NO_NODE)
        merged_scores = np.hstack(
            [scores[active], _score_nodes(graph, queries[active], neighbours)]
        )
        top_indices = (
            np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            + merged_scores.shape[1] * np.arange(len(active))[:, None]
        )
        scores[active] = merged_scores.take(top_indices)
        nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
        unexpanded[active] = np.hstack([unexpanded[active], unvisited]).take(
            top_indices
        )
    return nodes, scores


def _score_nodes(
    graph: HnswGraph, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes == NO_NODE,
        -np.inf,
        (graph.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
    )


def _insert_nodes(
    graph: HnswGraph, nodes: np.ndarray, top_level: int, links: int, beam: int
) -> None:
    vectors = graph.vectors[nodes]
    entry_points = _find_entry_points(graph, vectors, top_level)
    # The batch is not linked into the graph yet, so add earlier nodes in the batch as neighbour candidates.
    precedes = np.tri(len(nodes), k=-1, dtype=bool)
    peers = np.where(precedes, nodes, NO_NODE)
    peer_scores = np.where(precedes, vectors @ vectors.T, -np.inf)
    for level in range(top_level, -1, -1):
        candidates, scores = _search_layer(graph, level, vectors, entry_points, beam)
        neighbours = _select_neighbours(
            graph,
            np.hstack([candidates, peers]),
            np.hstack([scores, peer_scores]),
            beam,
            links,
        )
        graph.layers[level][nodes, : neighbours.shape[1]] = neighbours
        rows, columns = np.nonzero(neighbours != NO_NODE)
        _add_reverse_links(
            graph, graph.layers[level], neighbours[rows, columns], nodes[rows]
        )
        entry_points = candidates[:, 0]


def _select_neighbours(
    graph: HnswGraph,
    candidates: np.ndarray,
    scores: np.ndarray,
    max_candidates: int,
    links: int,
) -> np.ndarray:
    """Select neighbours with the HNSW diversity heuristic.

    Prefer candidates that are closer to the node than to any previously selected neighbour, then fill the
    remaining slots in order of similarity.
    """
    order = np.argsort(-scores, axis=1, kind="stable")[:, :max_candidates]
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    vectors = graph.vectors[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    preferred = candidates != NO_NODE
    for column in range(candidates.shape[1] - 1):
        preferred[:, column + 1 :] &= ~(
            preferred[:, column, None] & dominates[:, column, column + 1 :]
        )
    return np.take_along_axis(
        candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :links], 1
    )


def _add_reverse_links(
    graph: HnswGraph, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Add an edge from each source to its target, then prune any adjacency list that exceeds the maximum degree."""
    max_degree = layer.shape[1]
    order = np.lexsort(
        (
            -np.einsum("nd,nd->n", graph.vectors[sources], graph.vectors[targets]),
            sources,
        )
    )
    sources, group_starts, row = np.unique(
        sources[order], return_index=True, return_inverse=True
    )
    column = (
        np.sum(layer[sources] != NO_NODE, axis=1)[row]
        + np.arange(len(row))
        - group_starts[row]
    )
    candidates = np.hstack(
        [layer[sources], np.full((len(sources), max_degree), NO_NODE, np.int32)]
    )
    in_bounds = column < 2 * max_degree
    candidates[row[in_bounds], column[in_bounds]] = targets[order][in_bounds]
    layer[sources] = candidates[:, :max_degree]

    degrees = np.sum(candidates != NO_NODE, axis=1)
    overflow_rows = np.flatnonzero(degrees > max_degree)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        batch = overflow_rows[start : start + BATCH_SIZE]
        scores = _score_nodes(graph, graph.vectors[sources[batch]], candidates[batch])
        layer[sources[batch]] = _select_neighbours(
            graph, candidates[batch], scores, degrees[batch].max(), max_degree
        )
