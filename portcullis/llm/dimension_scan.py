"""Block-wise vector scan with early pruning (based on Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first m of D coordinates follows
Beta(m/2, (D-m)/2). If a partial distance is too large, a hypothesis test rejects the candidate as
a nearest neighbour and its remaining blocks are skipped.

The inner product equals |q||x|(1 - d/2), where d is the squared distance between the unit vectors.
The current k-th best score therefore gives each candidate an upper bound on that distance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Absorbs float32 rounding error in distances so that it never decides a tie.
_TOLERANCE = 1e-5
_SENTINEL_ID = np.iinfo(np.int64).max
_TILE_VECTORS = 256
_TILE_ELEMENTS = 2**21


class Vectors(NamedTuple):
    """Original vectors, their norms, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: Sequence[np.ndarray]

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Return the vectors at ``rows``."""
        blocks = [block[rows] for block in self.blocks]
        return Vectors(self.ids[rows], self.originals[rows], self.norms[rows], blocks)


def compute_pruning_thresholds(
    block_widths: Sequence[int], num_stddevs: float
) -> np.ndarray:
    """Return the maximum fraction of a squared distance that the test accepts after each block."""
    dimensions = sum(block_widths)
    mean = np.cumsum(block_widths) / dimensions
    return np.minimum(
        mean + num_stddevs * np.sqrt(2 * mean * (1 - mean) / (dimensions + 2)), 1
    )


def prune_candidate_pairs(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every pruning test."""
    max_dist = 2 - 2 * min_scores[:, None] / queries.norms[:, None] / candidates.norms
    left = queries.blocks[0]
    right = candidates.blocks[0]
    partial_dist = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    active = partial_dist <= thresholds[0] * max_dist + _TOLERANCE
    active &= queries.ids[:, None] != candidates.ids
    (rows, columns), partial_dist, max_dist = (
        np.nonzero(active),
        partial_dist[active],
        max_dist[active],
    )
    for left, right, threshold in zip(
        queries.blocks[1:], candidates.blocks[1:], thresholds[1:]
    ):
        difference = left.take(rows, axis=0) - right.take(columns, axis=0)
        partial_dist += np.einsum("ij,ij->i", difference, difference)
        active = np.flatnonzero(partial_dist <= threshold * max_dist + _TOLERANCE)
        rows = rows[active]
        columns = columns[active]
        partial_dist = partial_dist[active]
        max_dist = max_dist[active]
    return rows, columns


class TopKNeighbours:
    """Running top ``k`` candidates per query, ranked by exact score with ties to the smaller id."""

    def __init__(self, queries: Vectors, k: int, num_stddevs: float):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), _SENTINEL_ID)
        self._shares = compute_pruning_thresholds(
            [block.shape[1] for block in queries.blocks], num_stddevs
        )

    def scan(self, query_indices: np.ndarray, list_vectors: Vectors) -> None:
        """Scan an inverted list for the queries at ``query_indices``, in tiles of bounded size."""
        step = max(
            1, _TILE_ELEMENTS // (_TILE_VECTORS * list_vectors.originals.shape[1])
        )
        for start in range(0, len(list_vectors.ids), _TILE_VECTORS):
            candidates = list_vectors.take(slice(start, start + _TILE_VECTORS))
            for tile in np.split(query_indices, range(step, len(query_indices), step)):
                queries = self.queries.take(tile)
                min_scores = self.scores[tile, -1]
                rows, columns = prune_candidate_pairs(
                    queries, candidates, min_scores, self._shares
                )
                exact_scores = (
                    queries.originals[rows] * candidates.originals[columns]
                ).sum(axis=1)
                self._admit(tile[rows], candidates.ids[columns], exact_scores)

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.append(np.repeat(affected, k), query_indices)
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            query_indices[order].searchsorted(affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
