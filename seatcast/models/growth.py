"""Leaf-wise (best-first) tree growth from gradient histograms (Ke et al., 2017).

Each feature's histogram has shape (statistic, node, bin). The three statistics are the gradient sum,
the Hessian (curvature) sum and the row count.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from seatcast.models.binning import FeatureBins
from seatcast.models.trees import Leaf, Node, Split

# Categorical levels are sorted by a smoothed gradient/Hessian ratio; very rare levels are excluded.
_LEVEL_SMOOTHING = 10.0
_MIN_LEVEL_ROWS = 10

# Gains within this relative tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9

# Scores within this relative tolerance differ only because of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``bagging_fraction`` of the rows is resampled every ``bagging_freq`` trees (0 disables bagging),
    and ``feature_fraction`` of the predictors is sampled for each tree. Categorical features are
    split into two groups of levels, or one-vs-rest if ``group_levels`` is false. Numeric features
    are discretized into at most ``max_bins`` bins.

    A tree repeatedly splits its best leaf until it has ``num_leaves`` leaves or no gain exceeds
    ``min_gain``. Depth is unlimited unless ``max_depth`` is set. A leaf's Hessian is floored at
    ``min_curvature``. A tree with no valid split contributes nothing, unless ``step_without_split``
    is set, in which case its root gets a leaf value.
    """

    n_rounds: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int | None = None
    min_leaf_rows: int = 20
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    bagging_freq: int = 0
    max_bins: int | None = 255
    group_levels: bool = True
    min_gain: float = 0.0
    min_curvature: float = 1e-3
    step_without_split: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        depth = 1 if self.max_depth is None else self.max_depth
        if self.num_leaves < 2 or min(self.min_leaf_rows, depth, self.n_rounds) < 1:
            raise ValueError(
                "a model needs a tree with at least two leaves of at least one row"
            )
        if not (0 < self.feature_fraction <= 1 and 0 < self.bagging_fraction <= 1):
            raise ValueError("feature_fraction and bagging_fraction must lie in (0, 1]")
        if min(self.lambda_l1, self.lambda_l2, self.bagging_freq, self.min_gain) < 0:
            raise ValueError(
                "lambda_l1, lambda_l2, bagging_freq and min_gain cannot be negative"
            )
        if self.min_curvature <= 0:
            raise ValueError("min_curvature must be positive")

    @property
    def min_level_rows(self) -> int:
        """Minimum number of training rows a categorical level needs to go to a left child."""
        return _MIN_LEVEL_ROWS if self.group_levels else self.min_leaf_rows

    @property
    def grows_stumps(self) -> bool:
        return self.num_leaves == 2 or self.max_depth == 1

    def features_per_tree(self, n_predictors: int) -> int:
        return max(int(n_predictors * self.feature_fraction + 0.5), 1)

    def _pull_and_stiffness(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient = sums[0]
        hessian = sums[1]
        l1 = self.lambda_l1
        reg_gradient = gradient - gradient.clip(-l1, l1) if l1 else gradient
        return reg_gradient, np.maximum(hessian + self.lambda_l2, self.min_curvature)

    def leaf_score(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction achieved by the optimal leaf value for these rows."""
        reg_gradient, reg_hessian = self._pull_and_stiffness(sums)
        return reg_gradient * reg_gradient / reg_hessian

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        reg_gradient, reg_hessian = self._pull_and_stiffness(sums)
        return -self.learning_rate * reg_gradient / reg_hessian


@dataclass(frozen=True)
class _SplitCandidates:
    """Candidate splits on one feature. ``left[:, node, i]`` holds candidate i's left-child sums.

    Candidate i sends left the bins with ``rank[node]`` at most i, or only bin i if ``rank`` is None.
    """

    feature: int
    left: np.ndarray
    rank: np.ndarray | None

    def sends_left(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if self.rank is None:
            return np.arange(self.left.shape[2]) == candidates[:, None]
        return self.rank[nodes] <= candidates[:, None]


def _scans(
    feature: int, histogram: np.ndarray, is_categorical: bool, group_levels: bool
) -> list[_SplitCandidates]:
    """Return split candidates for each bin ordering, given the histogram of bins that may go left."""
    _, n_nodes, n_bins = histogram.shape
    if not is_categorical:
        ascending = np.broadcast_to(np.arange(n_bins), (n_nodes, n_bins))
        return [_SplitCandidates(feature, histogram.cumsum(axis=2), ascending)]
    if not group_levels:
        return [_SplitCandidates(feature, histogram, None)]
    # Null, rare and unseen levels always go right, so scan the other levels in both directions.
    eligible = histogram[2] >= _MIN_LEVEL_ROWS
    eligible[:, 0] = False
    ratio = histogram[0] / (histogram[1] + _LEVEL_SMOOTHING)
    valid = eligible.sum(axis=1, keepdims=True)
    valid = np.arange(valid.max()) < valid
    scans = []
    for sort_key in (ratio, -ratio):
        order = np.argsort(np.where(eligible, sort_key, np.inf), axis=1, kind="stable")
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(n_bins), axis=1)
        sorted_hist = np.take_along_axis(
            histogram, order[None, :, : valid.shape[1]], axis=2
        )
        scans.append(
            _SplitCandidates(feature, sorted_hist.cumsum(axis=2) * valid, rank)
        )
    return scans


class _BestSplits:
    """The best split for each node, taking the first on ties. ``gain`` is 0 if no split is valid."""

    def __init__(
        self,
        histograms: Mapping[int, np.ndarray],
        bins: Sequence[FeatureBins],
        settings: BoostingSettings,
    ):
        self._scans = []
        for feature, histogram in histograms.items():
            is_categorical = bins[feature].is_category
            self._scans += _scans(
                feature, histogram[:, :, :-1], is_categorical, settings.group_levels
            )
        self.totals = histogram.sum(axis=2)
        parent = self.totals[:, :, None]
        left = np.concatenate([*(scan.left for scan in self._scans), parent], axis=2)
        right = parent - left
        valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
        scores = (settings.leaf_score(left) + settings.leaf_score(right)) * valid
        best_score = scores.max(axis=1)
        parent_score = settings.leaf_score(self.totals)
        gain = best_score - parent_score
        tolerance = _ROUNDING_TOLERANCE * best_score
        self._best = (
            scores
            >= (best_score - np.maximum(_TIE_TOLERANCE * gain, tolerance))[:, None]
        ).argmax(axis=1)
        self.gain = np.where(
            gain > np.maximum(settings.min_gain, tolerance + _TIE_TOLERANCE**2), gain, 0
        )
        self.left = left[:, np.arange(len(best_score)), self._best]

    def tests(self, nodes: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and a mask of which of the ``n_bins`` bins go left."""
        features = np.zeros(len(nodes), np.intp)
        goes_left = np.zeros((len(nodes), n_bins), bool)
        candidates = self._best[nodes]
        for scan in self._scans:
            in_scan = (candidates >= 0) & (candidates < scan.left.shape[2])
            left_mask = scan.sends_left(nodes[in_scan], candidates[in_scan])
            features[in_scan], goes_left[in_scan, : left_mask.shape[1]] = (
                scan.feature,
                left_mask,
            )
            candidates = candidates - scan.left.shape[2]
        return features, goes_left


def _select_nodes_best_first(
    root: int, gain: list[float], child: list[int], max_splits: int
) -> list[int]:
    """Select up to ``max_splits`` nodes from a priority queue ordered by the gains known so far.

    Ties go to the shallowest node, then to the leftmost.
    """
    queue, selected = [(-gain[root], 1, root)], []
    while queue and len(selected) < max_splits:
        tied = [heapq.heappop(queue)]
        while queue and queue[0][0] <= tied[0][0] * (1 - _TIE_TOLERANCE):
            tied.append(heapq.heappop(queue))
        if len(tied) > 1:
            tied.sort(key=lambda entry: entry[1])
            for entry in tied[1:]:
                heapq.heappush(queue, entry)
        _, position, node = tied[0]
        selected.append(node)
        if (left := child[node]) != node:
            for side in (0, 1):
                if gain[left + side]:
                    heapq.heappush(
                        queue, (-gain[left + side], 2 * position + side, left + side)
                    )
    return selected


@dataclass(frozen=True)
class Grove:
    """A batch of trees over bin indices, one per model, grown in lockstep.

    A node's gain is unknown until its histograms are built, which takes a pass over the data. Each
    step therefore speculatively makes every split that the priority queue would select from the
    gains known so far. If better splits are found later, the ones they displace are pruned. The
    result is identical to splitting one leaf at a time, but takes roughly one step per tree level.

    The arrays have one entry per node, roots first. ``tree`` is the index of the node's tree. A root
    is its own ``parent`` and a leaf is its own ``child``. A right child directly follows its left
    sibling, and ``left_bins`` is a bitmask of the bins that go left. ``latest`` lists the nodes split
    in the last step. ``frontier`` lists the nodes that need histograms next: either the roots, or
    the smaller siblings followed by the larger ones.
    """

    depth: int
    latest: np.ndarray
    frontier: np.ndarray
    tree: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    feature: np.ndarray
    left_bins: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_roots(cls, n_trees: int, bins: Sequence[FeatureBins]) -> "Grove":
        roots = np.arange(n_trees)
        zeros = np.zeros(n_trees)
        empty_masks = np.zeros(
            (n_trees, (max(size for size, _ in bins) + 7) // 8), np.uint8
        )
        links = dict.fromkeys(("frontier", "tree", "parent", "child"), roots)
        stats = dict.fromkeys(("value", "rows", "gain"), zeros)
        return cls(
            0,
            roots[:0],
            feature=np.zeros_like(roots),
            left_bins=empty_masks,
            **links,
            **stats,
        )

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's position in ``nodes``, or -1 if it is absent."""
        positions = np.full(len(self.child), -1)
        positions[nodes] = np.arange(len(nodes))
        return positions

    def _targets(self, nodes: np.ndarray) -> np.ndarray:
        """Return the next node for each (node, bin) pair. A leaf maps to itself."""
        left = self.child[nodes]
        return (left + (left != nodes))[:, None] - np.unpackbits(
            self.left_bins[nodes], axis=1
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each (tree, row) pair, given ``bins`` of shape (feature, row)."""
        n_trees = self.tree.max() + 1
        n_rows = bins.shape[1]
        target = self._targets(np.arange(len(self.child)))
        node = target.take(
            np.arange(n_trees)[:, None] * target.shape[1] + bins[self.feature[:n_trees]]
        )
        for _ in range(1, self.depth):
            row_bins = bins.take((self.feature * n_rows).take(node) + np.arange(n_rows))
            node = target.take(node * target.shape[1] + row_bins)
        return node

    def descend(
        self, members: Mapping[int, np.ndarray] | None, bins: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Route rows through the latest splits and return the row indices in each node.

        ``members`` is the assignment before the last step, or None if all rows are at the roots.
        Only rows in the nodes that were split are processed.
        """
        rows_by_node = dict(members or {})
        if members is None:
            unsplit = np.setdiff1d(self.tree, self.latest).tolist()
            rows_by_node = {root: np.arange(bins.shape[1]) for root in unsplit}
        left_masks = np.unpackbits(self.left_bins[self.latest], axis=1).view(bool)
        # If the left bins form a prefix, a threshold comparison is faster than a lookup.
        thresholds = np.where(
            left_masks.sum(axis=1) == left_masks.argmin(axis=1),
            left_masks.sum(axis=1),
            0,
        )
        for node, left_mask, threshold in zip(
            self.latest.tolist(), left_masks, thresholds.tolist()
        ):
            rows = rows_by_node.pop(node, None)
            row_bins = bins[self.feature[node]]
            row_bins = row_bins if rows is None else row_bins.take(rows)
            goes_left = row_bins < threshold if threshold else left_mask.take(row_bins)
            for child, mask in enumerate(
                (goes_left, ~goes_left), int(self.child[node])
            ):
                rows_by_node[child] = (
                    np.flatnonzero(mask) if rows is None else rows.compress(mask)
                )
        return rows_by_node

    def leaf_values(self) -> np.ndarray:
        """Return each node's leaf value. Pruned nodes take the value of their ancestor leaf."""
        nodes = np.arange(len(self.child))
        leaf = np.where(self.child[self.parent] == self.parent, self.parent, nodes)
        for _ in range(self.depth.bit_length()):
            leaf = leaf[leaf]
        return self.value[leaf]

    def added_to(
        self, effects: Mapping[int, np.ndarray], bins: Sequence[FeatureBins]
    ) -> dict[int, np.ndarray]:
        """Return the per-feature ``effects``, of shape (tree, bin), with these stumps added."""
        roots = np.arange(self.tree.max() + 1)
        updated = dict(effects)
        values = self.value.take(self._targets(roots))
        split_features = self.feature[roots, None]
        for feature in np.unique(split_features).tolist():
            contribution = np.where(
                split_features == feature, values[:, : bins[feature].size], 0
            )
            updated[feature] = effects.get(feature, 0) + contribution
        return updated

    def _queued(
        self, gain: np.ndarray, max_splits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return node masks for each tree's first ``max_splits`` splits and the one at that limit."""
        at_limit = np.bincount(self.tree, gain > 0) >= max_splits
        selected = (gain > 0) & ~at_limit[self.tree]
        is_last = np.zeros(len(gain), bool)
        gains = gain.tolist()
        children = self.child.tolist()
        for root in np.flatnonzero(at_limit).tolist():
            order = _select_nodes_best_first(root, gains, children, max_splits)
            selected[order], is_last[order[-1]] = True, True
        return selected, is_last

    def grown(
        self,
        histograms: Mapping[int, np.ndarray],
        bins: Sequence[FeatureBins],
        settings: BoostingSettings,
    ) -> "Grove":
        """Grow the trees by one step, given the frontier histograms of the candidate features.

        The trees are complete when the frontier is empty.
        """
        splits = _BestSplits(histograms, bins, settings)
        gain, rows = self.gain.copy(), self.rows.copy()
        gain[self.frontier], rows[self.frontier] = splits.gain, splits.totals[2]
        selected, is_last = self._queued(gain, settings.num_leaves - 1)

        split_idx = np.flatnonzero(selected[self.frontier])
        parents = self.frontier[split_idx]
        left_nodes = len(gain) + 2 * np.arange(len(split_idx))
        child = np.where(selected, self.child, np.arange(len(gain)))
        feature = self.feature.copy()
        left_bins = self.left_bins * selected[:, None]
        child[parents] = left_nodes
        feature[parents], goes_left = splits.tests(split_idx, 8 * left_bins.shape[1])
        left_bins[parents] = np.packbits(goes_left, axis=1)

        sibling_sums = np.stack([splits.left, splits.totals - splits.left], axis=2)[
            :, split_idx
        ]
        sums = sibling_sums.reshape(3, -1)
        n_new_nodes = 2 * len(split_idx)
        can_grow = ~is_last[parents] & (
            sibling_sums[2].max(axis=1) >= 2 * settings.min_leaf_rows
        )
        can_grow &= self.depth + 1 != settings.max_depth
        smaller = sibling_sums[2].argmin(axis=1)[can_grow]
        set_root_value = self.depth == 0 and settings.step_without_split
        value = settings.leaf_value(splits.totals) if set_root_value else self.value
        return Grove(
            depth=self.depth + 1,
            latest=parents,
            frontier=np.concatenate(
                [left_nodes[can_grow] + smaller, left_nodes[can_grow] + 1 - smaller]
            ),
            tree=np.concatenate([self.tree, self.tree[parents].repeat(2)]),
            parent=np.concatenate([self.parent, parents.repeat(2)]),
            child=np.concatenate([child, len(gain) + np.arange(n_new_nodes)]),
            feature=np.concatenate([feature, np.zeros(n_new_nodes, int)]),
            left_bins=np.vstack(
                [left_bins, np.zeros((n_new_nodes, left_bins.shape[1]), np.uint8)]
            ),
            value=np.concatenate([value, settings.leaf_value(sums)]),
            rows=np.concatenate([rows, sums[2]]),
            gain=np.concatenate([gain * selected, np.zeros(n_new_nodes)]),
        )

    def tests(self, predictors: Sequence[str]) -> list[tuple[str, list[int]]]:
        """Return the predictor name and left bin indices of each split."""
        splits = np.flatnonzero(self.gain)
        left_bins = (
            np.flatnonzero(np.unpackbits(bits)).tolist()
            for bits in self.left_bins[splits]
        )
        return [
            (predictors[feature], left)
            for feature, left in zip(self.feature[splits], left_bins)
        ]

    def decode(self, conditions: Iterator[dict]) -> Node:
        """Convert the first tree from bin indices to raw predictor values.

        Consumes one item from ``conditions`` per split, in the order returned by ``tests``.
        """
        condition_by_node = dict(zip(np.flatnonzero(self.gain).tolist(), conditions))

        def build_subtree(node: int) -> Node:
            if node not in condition_by_node:
                return Leaf(float(self.value[node]), int(self.rows[node]))
            left, right = (
                build_subtree(int(self.child[node]) + side) for side in (0, 1)
            )
            return Split(
                left=left,
                right=right,
                gain=float(self.gain[node]),
                **condition_by_node[node],
            )

        return build_subtree(0)
