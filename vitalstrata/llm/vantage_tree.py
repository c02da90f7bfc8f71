"""A vantage-point tree over 64-bit fingerprints (Yianilos 1993), with batched search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
_MIN_SPLIT_FRACTION = 0.1


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``. ``reach`` is the maximum distance of a matching pair."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return the masked Hamming distance from each point to the vantage point."""
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


class _Fork(NamedTuple):
    """Internal node. Points within ``radius`` of ``vantage`` go to ``inner``. A child is a node or a leaf index."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int
    inner: "_Fork | int"
    outer: "_Fork | int"


class VantageTree:
    """Recursively partitions distinct points by distance to a vantage point, into leaves of at most ``leaf_size``.

    Each node uses the first of ``metrics`` that gives a sufficiently balanced split; the last must cover all bits.
    """

    def __init__(
        self, points: np.ndarray, metrics: tuple[HammingMetric, ...], leaf_size: int
    ):
        self.leaves: list[np.ndarray] = []
        self._metrics = metrics
        self._leaf_size = max(leaf_size, 1)
        self._root = self._grow(
            points, np.arange(len(points)), np.random.default_rng(0)
        )

    def descend(
        self, queries: np.ndarray, in_tree: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each visited leaf's index, its candidate query indices, and a mask of the candidates it contains.

        By the triangle inequality, matching points differ by at most ``reach`` in their distance to a vantage point,
        so subtrees further away than that are pruned. ``in_tree`` marks queries that are points of this tree. When a
        split separates two of those, only the outer one searches the other subtree, so the pair is compared once.
        """
        stack = [(self._root, np.arange(len(queries)), in_tree)]
        while stack:
            node, indices, in_subtree = stack.pop()
            if not len(indices):
                continue
            if not isinstance(node, _Fork):
                yield node, indices, in_subtree
                continue
            margin = node.metric.distances(queries[indices], node.vantage) - node.radius
            search_inner = margin <= node.metric.reach
            search_outer = margin > np.where(in_subtree, 0, -node.metric.reach)
            stack.append(
                (
                    node.inner,
                    indices[search_inner],
                    (in_subtree & (margin <= 0))[search_inner],
                )
            )
            stack.append((node.outer, indices[search_outer], in_subtree[search_outer]))

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, rng: np.random.Generator
    ) -> "_Fork | int":
        if len(indices) <= self._leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        vantage = points[indices[rng.integers(len(indices))]]
        for metric in self._metrics:
            distances = metric.distances(points[indices], vantage)
            imbalance = np.abs(np.cumsum(np.bincount(distances)) / len(indices) - 0.5)
            if imbalance.min() <= 0.5 - _MIN_SPLIT_FRACTION:
                break
        radius = int(imbalance.argmin())
        inner, outer = (
            self._grow(points, indices[side], rng)
            for side in (distances <= radius, distances > radius)
        )
        return _Fork(metric, vantage, radius, inner, outer)
