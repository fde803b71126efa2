"""Hierarchical navigable small-world (HNSW) index for one shard, stored as flat arrays.

Nodes are numbered from the top layer down, so a layer of size n holds the first n nodes. Both
searches and insertions are batched to keep the work vectorized.
See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs", 2018.
"""

from collections.abc import Sequence

import numpy as np

NO_NODE = -1
LAYER_RATIO = 16
UPPER_BEAM = 4
EXPANDED_PER_STEP = 4
BACKLINKS_PER_STEP = 4
MAX_INSERT_BATCH = 512


def build_layers(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build adjacency tables, top layer first, with `degree` neighbours per node by inner product.

    The vectors must be in random order so that each layer is a random sample of the next.
    """
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers = []
    for size in reversed(sizes):
        links = np.full((size, degree), NO_NODE, np.int32)
        n_nodes = 1
        if layers:
            n_nodes = len(layers[-1])
            links[:n_nodes] = layers[-1]
        layers.append(links)
        while n_nodes < size:
            # Nodes in a batch can't link to each other, so keep it small relative to the graph.
            batch = np.arange(
                n_nodes, min(size, n_nodes + min(MAX_INSERT_BATCH, n_nodes // 16 + 1))
            )
            candidates = search_layers(vectors, layers, vectors[batch], beam)
            neighbours = _rank_diverse_neighbours(vectors, batch, candidates)[
                :, : max(1, degree // 2)
            ]
            links[batch, : neighbours.shape[1]] = neighbours
            _add_backlinks(vectors, links, batch, neighbours)
            n_nodes += len(batch)
    return layers


def search_layers(
    vectors: np.ndarray, layers: Sequence[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top `beam` nodes found for each query, unordered and padded with `NO_NODE`."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for links in layers[:-1]:
        entry_points = _beam_search_layer(
            vectors, links, queries, entry_points, min(beam, UPPER_BEAM)
        )
    return _beam_search_layer(vectors, layers[-1], queries, entry_points, beam)


def _beam_search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run best-first search on one layer until every node in each query's beam is expanded."""
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    pending = np.zeros(nodes.shape, bool)
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        candidates = np.sort(candidates, axis=1)
        is_new = ~visited[active[:, None], candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query = np.repeat(active, is_new.sum(axis=1))
        node = candidates[is_new]
        visited[query, node] = True
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", queries.take(query, 0), vectors.take(node, 0)
        )

        row = np.arange(len(active))[:, None]
        merged_scores = np.hstack([scores[active], new_scores])
        best = np.argpartition(-merged_scores, beam - 1, axis=1)[:, :beam]
        scores[active] = merged_scores[row, best]
        nodes[active] = np.hstack(
            [nodes[active], np.where(is_new, candidates, NO_NODE)]
        )[row, best]
        pending[active] = np.hstack([pending[active], is_new])[row, best]

        active = active[pending[active].any(axis=1)]
        priority = np.where(pending[active], -scores[active], np.inf)
        to_expand = active[:, None], np.argsort(priority, axis=1)[:, :EXPANDED_PER_STEP]
        candidates = np.where(
            pending[to_expand][:, :, None], links[nodes[to_expand]], NO_NODE
        )
        candidates = candidates.reshape(
            len(active), to_expand[1].shape[1] * links.shape[1]
        )
        pending[to_expand] = False
    return nodes


def _rank_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Rank candidates by similarity to their node, with those closer to an accepted one last.

    This diversifies link directions, so a dense cluster can't use up all its members' links.
    """
    similarity = np.einsum("ijk,ik->ij", vectors[candidates], vectors[nodes])
    similarity[candidates == NO_NODE] = -np.inf
    order = np.argsort(-similarity, axis=1)
    candidates, similarity = (
        np.take_along_axis(arr, order, 1) for arr in (candidates, similarity)
    )
    points = vectors[candidates]
    dominates = points @ points.transpose(0, 2, 1) > similarity[:, None, :]
    dominated = candidates == NO_NODE
    for i in range(candidates.shape[1]):
        dominated[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~dominated[:, i, None]
    return np.take_along_axis(
        candidates, np.argsort(dominated, axis=1, kind="stable"), 1
    )


def _add_backlinks(
    vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
):
    """Link neighbours back to the new nodes, pruning adjacency lists that exceed the degree."""
    degree = links.shape[1]
    sources = np.repeat(batch, neighbours.shape[1])
    targets = neighbours.ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NO_NODE) :]
    nodes, starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    col = (
        (links[nodes] != NO_NODE).sum(axis=1)[row] + np.arange(len(order)) - starts[row]
    )
    widths = col[np.append(starts[1:], len(order)) - 1] + 1
    extended = np.full((len(nodes), max(degree, widths.max())), NO_NODE, np.int32)
    extended[:, :degree] = links[nodes]
    extended[row, col] = sources[order]
    # Process a hub node's backlinks in chunks to bound the size of the pairwise similarity matrix.
    for start in range(degree, widths.max(), BACKLINKS_PER_STEP):
        overflow = widths > start
        candidates = np.hstack(
            [
                extended[overflow, :degree],
                extended[overflow, start : start + BACKLINKS_PER_STEP],
            ]
        )
        extended[overflow, :degree] = _rank_diverse_neighbours(
            vectors, nodes[overflow], candidates
        )[:, :degree]
    links[nodes] = extended[:, :degree]
