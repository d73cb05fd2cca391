"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

A unit vector is randomly rotated and hashed to its nearest signed axis. The rotation consists of
three random sign flips, each followed by a fast Hadamard transform. Multi-probe queries also check
the next nearest axes, which are the most likely to hold the vector's neighbours.
"""

from __future__ import annotations

import numpy as np


class PolytopeHash:
    """Cross-polytope LSH with ``tables`` independent hash tables of about ``buckets`` buckets each.

    Each table uses at least one full polytope, even if fewer buckets are requested.

    Euclidean neighbours are not necessarily close in angle, so vectors are first centred and scaled using
    ``sample``, then mapped onto a sphere by inverse stereographic projection, which preserves neighbourhoods.
    """

    def __init__(self, sample: np.ndarray, tables: int, buckets: float, seed: int):
        self.tables = tables
        self._centre = np.median(sample, axis=0)
        self._radius = np.median(np.linalg.norm(sample - self._centre, axis=1)) or 1.0
        self._size = 1 << sample.shape[1].bit_length()
        # Each additional polytope multiplies the bucket count. The last uses only as many axes as needed.
        self._axes = [self._size]
        while (axes_needed := int(buckets / self.buckets_per_table / 2)) >= 1:
            self._axes.append(min(axes_needed, self._size))
        shape = (tables, len(self._axes), 3, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    @property
    def buckets_per_table(self) -> int:
        return int(np.prod([2 * n_axes for n_axes in self._axes]))

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return each vector's top ``probes`` buckets in every table. Bucket ids are unique across tables."""
        batch_size = max(512 // probes, 1)
        return np.vstack(
            [
                self._best(vectors[i : i + batch_size], probes)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _best(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        points = self._on_sphere(vectors)
        table_buckets = []
        for table, table_signs in enumerate(self._signs):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for sign_flips, n_axes in zip(table_signs, self._axes):
                rotated = points
                for signs in sign_flips:
                    rotated = hadamard_transform(rotated * signs)
                axis_scores = np.hstack([rotated[:n_axes].T, -rotated[:n_axes].T])
                scores = (scores[:, :, None] + axis_scores[:, None, :]).reshape(
                    len(vectors), -1
                )
                top_k = _top_k_indices(scores, probes)
                scores = np.take_along_axis(scores, top_k, axis=1)
                buckets = np.take_along_axis(
                    buckets, top_k // (2 * n_axes), axis=1
                ) * 2 * n_axes + top_k % (2 * n_axes)
            table_buckets.append(buckets)
        return np.hstack(table_buckets)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere and return them as columns, zero-padded to a power of two."""
        scaled = (vectors - self._centre) / self._radius
        projection_factor = 2 / (np.einsum("ij,ij->i", scaled, scaled) + 1)
        points = np.zeros((self._size, len(vectors)), np.float32)
        points[: scaled.shape[1]], points[-1] = (
            scaled.T * projection_factor,
            1 - projection_factor,
        )
        return points


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in log n butterfly steps."""
    size, half = len(columns), len(columns) // 2
    for _ in range(size.bit_length() - 1):
        result = np.empty_like(columns)
        np.add(columns[:half], columns[half:], out=result[0::2])
        np.subtract(columns[:half], columns[half:], out=result[1::2])
        columns = result
    return columns * size**-0.5


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]
