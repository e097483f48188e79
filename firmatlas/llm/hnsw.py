"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Searches are vectorized across queries, so every step is a few array operations. Nodes must be in random order:
each layer is then simply a prefix of the layer below, and node 0 is the entry point.
"""

from __future__ import annotations

import numpy as np

from firmatlas.llm.arrays import sizes_to_offsets

DEGREE = 16
MAX_DEGREE = 2 * DEGREE
BUILD_BEAM_WIDTH = 48
STEP_BYTES = 16 << 20


def _layer_sizes(n_nodes: int) -> list[int]:
    sizes = [n_nodes]
    while sizes[-1] > MAX_DEGREE:
        sizes.append(-(-sizes[-1] // DEGREE))
    return sizes


def _top_k_by_cosine(
    cosines: np.ndarray, k: int, *arrays: np.ndarray
) -> list[np.ndarray]:
    order = (
        np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        + np.arange(len(cosines))[:, None] * cosines.shape[1]
    )
    return [values.ravel()[order] for values in (cosines, *arrays)]


class HnswGraph:
    """An HNSW graph. ``links`` has one row of neighbours per node per layer, padded with the node count."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray) -> None:
        self.size = len(vectors)
        self.links = links.reshape(-1, MAX_DEGREE)
        self._vectors = np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
        self._layers = np.split(
            self.links, sizes_to_offsets(_layer_sizes(self.size))[1:-1]
        )
        bytes_per_search = max(self.size, 4 * BUILD_BEAM_WIDTH * vectors.shape[1])
        self._searches_per_step = int(np.clip(STEP_BYTES // bytes_per_search, 1, 512))

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Build a graph by inserting the vectors in batches that are small relative to the graph so far."""
        graph = cls(
            vectors,
            np.full(
                (sum(_layer_sizes(len(vectors))), MAX_DEGREE), len(vectors), np.int32
            ),
        )
        start = 1
        while start < graph.size:
            stop = min(
                start + min(max(start // 2, DEGREE), graph._searches_per_step),
                graph.size,
            )
            graph._insert(np.arange(start, stop))
            start = stop
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate cosines and indices of the ``beam_width`` nearest nodes found per query, best first."""
        results = []
        for start in range(0, len(queries), self._searches_per_step):
            batch = queries[start : start + self._searches_per_step].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self._layers[:0:-1]:
                _, nodes = self._search_layer(layer, batch, nodes, 1)
            results.append(
                self._search_layer(self._layers[0], batch, nodes, beam_width)
            )
        cosines, nodes = zip(*results)
        return np.concatenate(cosines), np.concatenate(nodes)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes < self.size, cosines, -np.inf)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=self.size,
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes < self.size
        visited = np.zeros((len(queries), self.size + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            flat_idx = active[:, None] * visited.shape[1] + neighbours
            neighbours[visited.ravel()[flat_idx]] = self.size
            visited.ravel()[flat_idx] = True
            cosines[active], nodes[active], unexpanded[active] = _top_k_by_cosine(
                np.hstack(
                    [cosines[active], self._cosines(queries[active], neighbours)]
                ),
                beam_width,
                np.hstack([nodes[active], neighbours]),
                np.hstack([unexpanded[active], neighbours < self.size]),
            )
        return cosines, nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select ``degree`` neighbours per node using the HNSW diversity heuristic.

        A candidate is preferred if it is closer to the node than to any closer candidate that was already preferred.
        """
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = self.size
        candidates[candidates == nodes[:, None]] = self.size
        cosines, candidates = _top_k_by_cosine(
            self._cosines(self._vectors[nodes], candidates),
            BUILD_BEAM_WIDTH,
            candidates,
        )
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == self.size
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= ~pruned[:, i, None] & dominates[:, i, i + 1 :]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :degree], axis=1
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes, reselecting each neighbour's links from existing and new candidates."""
        sources = np.repeat(nodes, DEGREE)
        targets = layer[nodes, :DEGREE].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets < self.size)
        ]
        neighbours, first_idx, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        incoming = np.full((len(neighbours), DEGREE), self.size, np.int32)
        incoming[rows, (np.arange(len(rows)) - first_idx[rows]) % DEGREE] = sources[
            order
        ]
        for start in range(0, len(neighbours), self._searches_per_step):
            batch, candidates = (
                values[start : start + self._searches_per_step]
                for values in (neighbours, incoming)
            )
            layer[batch] = self._diverse(
                batch, np.hstack([layer[batch], candidates]), MAX_DEGREE
            )

    def _insert(self, batch: np.ndarray) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self._layers):
            nodes = batch[batch < len(layer)]
            _, nearest = self._search_layer(
                layer,
                self._vectors[batch],
                nearest,
                BUILD_BEAM_WIDTH if len(nodes) else 1,
            )
            if len(nodes):
                batch_nearest = nodes[
                    np.argsort(-self._vectors[nodes] @ self._vectors[nodes].T, axis=1)[
                        :, : DEGREE + 1
                    ]
                ]
                layer[nodes, :DEGREE] = self._diverse(
                    nodes, np.hstack([nearest[: len(nodes)], batch_nearest]), DEGREE
                )
                self._link_back(layer, nodes)
