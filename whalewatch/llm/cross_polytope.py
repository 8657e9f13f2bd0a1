"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform to each column of power-of-two length."""
    num_rows, num_cols = matrix.shape
    result = matrix / np.sqrt(num_rows)
    stride = 1
    while stride < num_rows:
        pairs = result.reshape(num_rows // (2 * stride), 2, stride * num_cols)
        low, high = pairs[:, 0], pairs[:, 1]
        result = np.stack([low + high, low - high], axis=1)
        stride *= 2
    return result.reshape(num_rows, num_cols)


class CrossPolytopeHash:
    """A single LSH table with `2 ** bits` buckets.

    Each hash function rotates a unit vector with rounds of random sign flips and Hadamard
    transforms, then returns the nearest signed axis. The table concatenates enough hash functions
    to fill `bits`; the last one may use only a subset of the axes.
    """

    def __init__(self, dimension: int, bits: int, seed: tuple[int, ...]) -> None:
        self.buckets = 2**bits
        self._size = 1 << max(dimension - 1, 1).bit_length()
        bits_per_hash = self._size.bit_length()
        self._axes = [
            2 ** (min(bits_per_hash, bits - used_bits) - 1)
            for used_bits in range(0, bits, bits_per_hash)
        ]
        shape = (len(self._axes), _ROTATION_ROUNDS, self._size, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def probe(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the buckets most likely to contain each row's neighbours, its own bucket first.

        Buckets are ranked by the sum of the projections onto their axes; all tie for a zero vector.
        """
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / np.where(max_abs > 0, max_abs, 1)
        unit_vectors = np.zeros((self._size, len(vectors)))
        unit_vectors[: vectors.shape[1]] = scaled.T / np.maximum(
            np.linalg.norm(scaled, axis=1), 1
        )
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for num_axes, signs_per_round in zip(self._axes, self._signs):
            rotated = unit_vectors
            for signs in signs_per_round:
                rotated = hadamard_transform(rotated * signs)
            vertices, projections = _top_k(
                np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T, num_probes
            )
            # Prune pairs with i * j > num_probes: the pair of ranks (i, j) is dominated by i * j - 1 others.
            ranks = np.arange(1, buckets.shape[1] + 1), np.arange(
                1, vertices.shape[1] + 1
            )
            bucket_idx, vertex_idx = np.nonzero(np.outer(*ranks) <= num_probes)
            top_idx, scores = _top_k(
                scores[:, bucket_idx] + projections[:, vertex_idx], num_probes
            )
            buckets = np.take_along_axis(
                buckets[:, bucket_idx] * 2 * num_axes + vertices[:, vertex_idx],
                top_idx,
                1,
            )
        return buckets


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's `k` largest entries, in descending order."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, 1)
