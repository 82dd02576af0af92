"""Cell assignment and traversal for inner-product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and a cell is a pair of centroids. A query's distance
to a centroid is their negated inner product, so its distance to a cell is the sum over the two halves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from kinledger.llm.kernels.text import Ragged

KMEANS_ITERATIONS = 15
CALIBRATION_QUERIES = 300
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * len(right) + j`` pairs ``left[i]`` with ``right[j]``."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of the sample vectors, which must already be in random order."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        """The number of cells."""
        return len(self.left) * len(self.right)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(left, self.left) * len(
            self.right
        ) + _find_nearest_centroids(right, self.right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds one cell per left centroid reached so far."""
        distances = self._distances(query)
        left_order, right_order = (np.argsort(half).tolist() for half in distances)
        left_distances, right_distances = (np.sort(half).tolist() for half in distances)
        heap = [(left_distances[0] + right_distances[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield left_order[i] * len(right_order) + right_order[j]
            if j == 0 and i + 1 < len(left_order):
                heappush(heap, (left_distances[i + 1] + right_distances[0], i + 1, 0))
            if j + 1 < len(right_order):
                heappush(heap, (left_distances[i] + right_distances[j + 1], i, j + 1))

    def probes(
        self, query: np.ndarray, cell_sizes: list[int], num_candidates: int
    ) -> list[int]:
        """Return the nearest non-empty cells that together hold ``num_candidates`` vectors, or all if too few exist."""
        probed_cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                probed_cells.append(cell)
                if (num_candidates := num_candidates - cell_sizes[cell]) <= 0:
                    break
        return probed_cells

    def share_for_recall(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Estimate from the sample the fraction of vectors a query must scan to reach the target recall@k."""
        cells, depths = self.cells(sample), [np.zeros(1)]
        for row, query in enumerate(sample[:CALIBRATION_QUERIES]):
            nearest = np.argsort(-(sample @ query))[: k + 1]
            distances = np.add.outer(*self._distances(query)).ravel()[cells]
            depths.append(
                np.searchsorted(
                    np.sort(distances), distances[nearest[nearest != row][:k]]
                )
                + 1
            )
        return float(
            np.quantile(np.concatenate(depths), recall, method="higher")
        ) / len(sample)

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = self.left.shape[1]
        return -(self.left @ query[:split]), -(self.right @ query[split:])


def rerank(
    queries: np.ndarray, probes: Ragged, vectors: np.ndarray, cells: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's index with the row indices and exact scores of the top ``k`` vectors in its probed cells.

    ``vectors`` must be sorted by cell. Ties with the k-th result are included, but duplicates of a vector beyond
    its first ``k`` occurrences are dropped because they can never be in the top ``k``.
    """
    duplicate_ranks = (
        pd.Series(0, range(len(vectors)))
        .groupby(Ragged.of_matrix(vectors).distinct()[1])
        .cumcount()
    )
    rows = np.flatnonzero(duplicate_ranks < k)
    vectors = vectors[rows]
    unique_cells, cell_starts = np.unique(cells[rows], return_index=True)
    max_abs = np.abs(vectors).max()
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        probe_mask = np.array(
            [np.isin(unique_cells, probes[start + i]) for i in range(len(batch))]
        )
        scores = np.full((len(batch), len(vectors)), -np.inf)
        for query_mask, cell_start, cell_end in zip(
            probe_mask.T, cell_starts, [*cell_starts[1:], len(vectors)]
        ):
            scores[query_mask, cell_start:cell_end] = (
                batch[query_mask] @ vectors[cell_start:cell_end].T
            )
        for i, (query, approx_scores) in enumerate(zip(batch, scores)):
            # Matrix product rounding varies by position, so rescore the top candidates with a fixed summation order.
            kth_score = np.partition(approx_scores, -min(k, len(approx_scores)))[
                -min(k, len(approx_scores))
            ]
            candidates = np.flatnonzero(
                approx_scores > kth_score - 1e-9 * max_abs * np.abs(query).sum()
            )
            yield start + i, rows[candidates], np.cumsum(
                vectors[candidates] * query, axis=1
            )[:, -1]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:num_centroids]
    ]
    for _ in range(KMEANS_ITERATIONS):
        means = (
            pd.DataFrame(points)
            .groupby(_find_nearest_centroids(points, centroids))
            .mean()
        )
        centroids[means.index] = means.to_numpy()
    return centroids
