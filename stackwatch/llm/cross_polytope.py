"""Cross-polytope LSH: hash each vector to its nearest signed axis after pseudo-random rotations."""

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). d must be a power of two."""
    size, n_columns = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, n_columns) / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that each concatenate one hash per entry of ``axes``, the number of rotated axes that hash uses."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def random(
        cls, dimension: int, tables: int, buckets: float, seed: int
    ) -> "CrossPolytopeHash":
        """Create ``tables`` random hash tables with approximately ``buckets`` buckets each."""
        padded_dim = 2 ** math.ceil(math.log2(max(2, dimension)))
        n_full_hashes, extra_bits = divmod(
            max(1, round(math.log2(max(1, buckets)))), padded_dim.bit_length()
        )
        axes = (padded_dim,) * n_full_hashes + (
            (2 ** (extra_bits - 1),) if extra_bits else ()
        )
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, len(axes), _ROTATION_ROUNDS, padded_dim, 1)
        )
        return cls(signs, axes)

    def closeness(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the cosine similarity of every vector to every signed axis, for each hash in the table."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        cosines = []
        for round_signs, n_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            cosines.append(np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T)
        return cosines

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        nearest_axes = [
            cosines.argmax(axis=1) for cosines in self.closeness(vectors, table)
        ]
        return np.ravel_multi_index(nearest_axes, [2 * n_axes for n_axes in self.axes])

    def affinities(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each query's summed cosine with the axes of its paired vector's bucket, maximized over tables."""
        rows = np.arange(len(queries))
        max_affinity = np.full(len(queries), -np.inf)
        for table in range(len(self.signs)):
            pairs = zip(self.closeness(queries, table), self.closeness(vectors, table))
            max_affinity = np.maximum(
                max_affinity,
                sum(
                    query_cos[rows, vector_cos.argmax(axis=1)]
                    for query_cos, vector_cos in pairs
                ),
            )
        return max_affinity

    def probes(
        self, queries: np.ndarray, table: int, min_affinity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and buckets to probe: each query's own bucket and any reaching ``min_affinity``."""
        cosines_per_hash = self.closeness(queries, table)
        losses = [
            cosines.max(axis=1, keepdims=True) - cosines for cosines in cosines_per_hash
        ]
        slack = np.maximum(
            0, sum(cosines.max(axis=1) for cosines in cosines_per_hash) - min_affinity
        )
        query_indices = np.arange(len(queries))
        buckets = np.zeros(len(queries), np.int64)
        for loss in losses:
            probe_indices, axis = np.nonzero(loss[query_indices] <= slack[:, None])
            query_indices = query_indices[probe_indices]
            buckets = buckets[probe_indices] * loss.shape[1] + axis
            slack = slack[probe_indices] - loss[query_indices, axis]
        return query_indices, buckets
