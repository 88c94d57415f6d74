"""K-d trees over count vectors (Bentley, 1975), built and searched one level at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VISIT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as arrays indexed by node.

    ``child`` is the index of the left child, or 0 for a leaf; the right child is at the next index.
    ``low`` and ``high`` are the bounding box corners. ``leaf_of`` maps input points to leaves.
    """

    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaf_of: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int = 1, tight: bool = True
    ) -> "KdTree":
        """Recursively split a (point, axis) matrix at the mean of its highest-variance axis.

        A leaf has at most ``leaf_size`` points, unless they are all equal. With ``tight``, nodes
        store minimal bounding boxes. Otherwise the boxes partition the whole space, so every vector
        falls in exactly one leaf.
        """
        indices = np.arange(len(points))
        sizes = np.array([len(points)])
        low = np.zeros((1, points.shape[1]), points.dtype)
        high = np.full_like(low, np.iinfo(points.dtype).max)
        levels = []
        leaf_of = np.zeros(len(points), np.intp)
        n_nodes = 0
        while len(sizes):
            coords = points[indices]
            offsets = np.cumsum(sizes) - sizes
            node = np.repeat(np.arange(len(sizes)), sizes)
            mins = np.minimum.reduceat(coords, offsets)
            maxs = np.maximum.reduceat(coords, offsets)
            mean = np.add.reduceat(coords, offsets, dtype=float) / sizes[:, None]
            axis = np.add.reduceat((coords - mean[node]) ** 2, offsets).argmax(axis=1)
            is_split = (sizes > leaf_size) & (mins < maxs).any(axis=1)
            leaf_of[indices], n_nodes = n_nodes + node, n_nodes + len(sizes)
            left = 2 * np.cumsum(is_split) - 2
            box = (mins, maxs) if tight else (low, high)
            levels.append((np.where(is_split, n_nodes + left, 0), *box))

            threshold = mean[np.arange(len(sizes)), axis].astype(points.dtype)
            child = left[node] + (
                coords[np.arange(len(coords)), axis[node]] > threshold[node]
            )
            child = child[is_split[node]]
            indices = indices[is_split[node]]
            indices = indices[np.argsort(child, kind="stable")]
            sizes = np.bincount(child)
            low = low[is_split].repeat(2, axis=0)
            high = high[is_split].repeat(2, axis=0)
            high[left[is_split], axis[is_split]] = threshold[is_split]
            low[left[is_split] + 1, axis[is_split]] = threshold[is_split] + 1
        return cls(*map(np.concatenate, zip(*levels)), leaf_of)

    def search(
        self, queries: np.ndarray, gain: int, loss: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) indices for all leaves whose box is in range of a query.

        A vector is in range if it can be reached by increasing the query's counts by at most
        ``gain`` in total and decreasing them by at most ``loss``, so its L1 distance is at most
        ``gain + loss``. Subtrees whose bounding box is out of range are pruned.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.intp))]
        while stack:
            query, node = stack.pop()
            if len(query) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(query, 2), np.array_split(node, 2))
                continue
            vectors = queries.take(query, axis=0)
            low = self.low.take(node, axis=0)
            high = self.high.take(node, axis=0)
            min_gain = np.einsum("ij->i", np.maximum(low, vectors) - vectors)
            min_loss = np.einsum("ij->i", vectors - np.minimum(high, vectors))
            in_range = np.flatnonzero((min_gain <= gain) & (min_loss <= loss))
            query = query.take(in_range)
            node = node.take(in_range)
            left = self.child.take(node)
            if (is_leaf := left == 0).any():
                yield query[is_leaf], node[is_leaf]
                query, left = query[~is_leaf], left[~is_leaf]
            if len(left):
                stack.append((query.repeat(2), (left[:, None] + np.arange(2)).ravel()))
