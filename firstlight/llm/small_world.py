"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is measured by inner product. Searches and insertions run in batches so that all
operations are vectorized.
"""

import math
from collections.abc import Iterator

import numpy as np

from firstlight.llm.batches import lengths_to_offsets, parent_indices, run_starts

NO_NODE = -1

_EXPANSION_BATCH_SIZE = 8
_WORKING_BYTES = 32 * 2**20


def count_neighbour_slots(levels: np.ndarray, links: int) -> np.ndarray:
    """Count each node's slots: ``links`` per layer up to its level, and twice that in layer 0."""
    return (levels + 2) * links


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unsorted."""
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _gather_columns(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [np.take_along_axis(array, indices, axis=1) for array in arrays]


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Rescale and cast to float32 without overflow. Positive scaling preserves the ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


class Graph:
    """An HNSW graph with nodes numbered by descending level, so node 0 is the entry point.

    ``neighbours`` is a flat adjacency array, ordered by node then layer and padded with ``NO_NODE``.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray):
        self.vectors = _scale_to_float32(vectors, None)
        self.levels = levels
        self.neighbours = neighbours
        self.links = len(neighbours) // int(count_neighbour_slots(levels, 1).sum())
        self.offsets = lengths_to_offsets(count_neighbour_slots(levels, self.links))

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam_width: int) -> "Graph":
        """Index ``vectors``, which must be in random order. Layers shrink by a factor of ``links``."""
        n_nodes = len(vectors)
        levels = (np.log(n_nodes / np.arange(1, n_nodes + 1)) / math.log(links)).astype(
            np.int32
        )
        graph = cls(
            vectors,
            levels,
            np.full(count_neighbour_slots(levels, links).sum(), NO_NODE, np.int32),
        )
        n_inserted = 1
        while n_inserted < n_nodes:
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
            batch_size = min(
                1 + n_inserted // 16, graph._searches_at_once(), n_nodes - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + batch_size), beam_width)
            n_inserted += batch_size
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``queries`` and the nearest nodes found for each query.

        Each query gets up to ``beam_width`` nodes, padded with ``NO_NODE``.
        """
        batch_size = self._searches_at_once()
        for start in range(0, len(queries), batch_size):
            rows = slice(start, start + batch_size)
            batch = _scale_to_float32(queries[rows], 1)
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in range(self.levels[0], -1, -1):
                nodes, _ = self._search_layer(
                    batch, nodes, layer, self.links if layer else beam_width
                )
            yield rows, nodes

    def _searches_at_once(self) -> int:
        """Return the batch size, budgeting a visited mask and about 1,000 vectors per search."""
        bytes_per_search = len(self.vectors) + 1000 * self.vectors[0].nbytes
        return max(1, _WORKING_BYTES // bytes_per_search)

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into ``neighbours`` of each node's slots in ``layer``."""
        slot_offsets = np.arange(
            (layer + 1) * self.links if layer else 0, (layer + 2) * self.links
        )
        return self.offsets[nodes][..., None] + slot_offsets

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search in one layer until every node in each query's beam is expanded."""
        rows = np.arange(len(queries))[:, None]
        # The extra last column is for the NO_NODE sentinel.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[rows, entry_points] = visited[:, NO_NODE] = True
        nodes = entry_points
        scores = self._scores(queries, entry_points)
        is_open = entry_points != NO_NODE
        while is_open.any():
            top_indices = _top_k_indices(
                np.where(is_open, scores, -np.inf), _EXPANSION_BATCH_SIZE
            )
            expanded, was_open = _gather_columns(top_indices, nodes, is_open)
            is_open[rows, top_indices] = False
            candidates = self.neighbours[
                self._places(np.where(was_open, expanded, 0), layer)
            ]
            candidates = np.where(was_open[..., None], candidates, NO_NODE).reshape(
                len(queries), -1
            )
            candidates = _deduplicate_nodes(
                np.where(visited[rows, candidates], NO_NODE, candidates)
            )
            visited[rows, candidates] = True
            nodes = np.hstack([nodes, candidates])
            scores = np.hstack([scores, self._scores(queries, candidates)])
            is_open = np.hstack([is_open, candidates != NO_NODE])
            nodes, scores, is_open = _gather_columns(
                _top_k_indices(scores, beam_width), nodes, scores, is_open
            )
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, beam_width: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            in_layer = self.levels[new_nodes] >= layer
            width = beam_width if in_layer.any() else self.links
            nodes, scores = self._search_layer(
                self.vectors[new_nodes], nodes, layer, width
            )
            if in_layer.any():
                slots = self._places(new_nodes[in_layer], layer)[:, : self.links]
                selected = self._connect(slots, nodes[in_layer], scores[in_layer])
                self._link_back(new_nodes[in_layer], selected, layer)

    def _connect(
        self, slots: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Fill ``slots`` using the HNSW neighbour selection heuristic and return the selection.

        Candidates closer to the node than to any already selected neighbour are preferred. The
        nearest pruned candidates fill the remaining slots.
        """
        candidates, scores = _gather_columns(
            np.argsort(-scores, axis=1), candidates, scores
        )
        vectors = self.vectors[candidates]
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for column in range(candidates.shape[1] - 1):
            remaining = slice(column + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, column, remaining] & ~is_pruned[:, column, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")
        [selected] = _gather_columns(order[:, : slots.shape[1]], candidates)
        self.neighbours[slots[:, : selected.shape[1]]] = selected
        return selected

    def _link_back(
        self, new_nodes: np.ndarray, selected: np.ndarray, layer: int
    ) -> None:
        """Add reverse edges to ``new_nodes``, reselecting neighbours for nodes over capacity."""
        row, column = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[row, column], kind="stable")
        targets = selected[row, column][order]
        sources = new_nodes[row][order]
        group_starts = run_starts(targets)
        group_indices = parent_indices(np.diff(group_starts, append=len(targets)))
        rank_in_group = np.arange(len(targets)) - group_starts[group_indices]
        incoming = np.full(
            (len(group_starts), rank_in_group.max() + 1), NO_NODE, np.int32
        )
        incoming[group_indices, rank_in_group] = sources
        nodes = targets[group_starts]
        slots = self._places(nodes, layer)
        candidates = np.sort(np.hstack([self.neighbours[slots], incoming]), axis=1)[
            :, ::-1
        ]
        self.neighbours[slots] = candidates[:, : slots.shape[1]]
        degrees = (candidates != NO_NODE).sum(axis=1)
        for degree in np.unique(degrees[degrees > slots.shape[1]]):
            has_degree = degrees == degree
            to_prune = candidates[has_degree, :degree]
            self._connect(
                slots[has_degree],
                to_prune,
                self._scores(self.vectors[nodes[has_degree]], to_prune),
            )


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and drop columns that contain only padding."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    nodes.sort(axis=1)
    return nodes[:, (nodes == NO_NODE).sum(axis=1).min() :]
