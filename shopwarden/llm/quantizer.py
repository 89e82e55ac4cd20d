"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6
_POINTS_PER_CODE = 16
_MAX_MATRIX_CELLS = 1 << 22


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return distances


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    indices = np.zeros((len(points), min(k, len(centroids))), np.int32)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(centroids))
    for start in range(0, len(points), batch_size):
        distances = _squared_distances(points[start : start + batch_size], centroids)
        for rank in range(indices.shape[1]):
            indices[start : start + batch_size, rank] = nearest = distances.argmin(
                axis=1
            )
            distances[np.arange(len(nearest)), nearest] = np.inf
    return indices


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first `n_clusters` points. The points must be in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)[:, 0]
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `width` components. This never increases the distance between two vectors."""
    return np.pad(
        vectors[:, :width], [(0, 0), (0, max(0, width - vectors.shape[1]))]
    ).astype(np.float32)


@dataclass(frozen=True)
class ProductQuantizer:
    """The centroids of the inverted lists (`centres`) and one codebook per subspace for encoding residuals."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists)
        codebook_sample = sample[-_CODEBOOK_SIZE * _POINTS_PER_CODE :][::-1]
        residuals = (
            codebook_sample
            - centroids[_nearest_centroids(codebook_sample, centroids)[:, 0]]
        )
        subspace_residuals = np.array_split(
            residuals, min(subspaces, sample.shape[1]), axis=1
        )
        return cls(
            centroids,
            [_k_means(subvectors, _CODEBOOK_SIZE) for subvectors in subspace_residuals],
        )

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return _nearest_centroids(
            resize_vectors(vectors, self.centres.shape[1]), self.centres, k
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its reconstruction error as a Euclidean distance."""
        codes = []
        squared_errors = np.zeros(len(vectors), np.float32)
        for subvectors, codebook in zip(
            self._residuals(vectors, list_ids), self.codebooks, strict=True
        ):
            codes.append(_nearest_centroids(subvectors, codebook)[:, 0])
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from one list's encoded vectors (rows) to unquantized queries by table lookup."""
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, code in zip(
            self._residuals(queries, list_id), self.codebooks, codes.T, strict=True
        ):
            squared_distances += _squared_distances(codebook, subvectors).take(
                code, axis=0
            )
        return np.sqrt(squared_distances.clip(0))

    def _residuals(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        residuals = (
            resize_vectors(vectors, self.centres.shape[1]) - self.centres[list_ids]
        )
        return np.array_split(residuals, len(self.codebooks), axis=1)
