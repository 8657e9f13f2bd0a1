"""A vantage-point tree over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _InternalNode(NamedTuple):
    """A split that sends points within `radius` of `vantage` to `inside`. Int children are leaves."""

    vantage: np.uint64
    radius: int
    inside: _InternalNode | int
    outside: _InternalNode | int


class VantageTree:
    """Recursively splits distinct `points` at their median distance from a random vantage point.

    The leaves partition the whole fingerprint space, so a tree built on a sample can shard the
    full dataset.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.leaves: list[np.ndarray] = []
        self._leaf_size = max(leaf_size, 1)
        self._random = np.random.default_rng(0)
        self._root = self._build(np.unique(points))

    def search(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that may be within `reach` of it.

        By the triangle inequality, a query at distance `d` from a vantage point has neighbours only
        at `d - reach` to `d + reach` from it. With `reach=0`, a query matches only its own leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, _InternalNode):
                distances = np.bitwise_count(queries[query_indices] ^ node.vantage)
                stack.append(
                    (node.inside, query_indices[distances <= node.radius + reach])
                )
                stack.append(
                    (node.outside, query_indices[distances > node.radius - reach])
                )
            else:
                yield node, query_indices

    def pairs(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, all (query, point) pairs with a Hamming distance from 1 to `reach`."""
        for leaf_index, query_indices in self.search(queries, reach):
            leaf_queries = queries[query_indices]
            points = self.leaves[leaf_index]
            matches = np.flatnonzero(
                np.bitwise_count(leaf_queries[:, None] ^ points) <= reach
            )
            if len(matches):
                left = leaf_queries[matches // len(points)]
                right = points[matches % len(points)]
                yield left[left != right], right[left != right]

    def _build(self, points: np.ndarray) -> _InternalNode | int:
        if len(points) <= self._leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        vantage = points[self._random.integers(len(points))]
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        inside = points[distances <= radius]
        outside = points[distances > radius]
        return _InternalNode(vantage, radius, self._build(inside), self._build(outside))
