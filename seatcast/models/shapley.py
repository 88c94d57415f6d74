"""Exact Shapley values for trees (TreeSHAP), in time and memory polynomial in the tree size.

The value of a coalition of predictors is the expected leaf value when splits on those predictors
follow the row and all other splits follow the training distribution (Lundberg et al., 2020). If
each predictor is included with probability t, the probability of reaching a leaf is a product of
one factor per predictor on its path. A predictor's Shapley value is its marginal effect on that
product, integrated over t from 0 to 1 (Owen, 1972). The product is a polynomial, so Gauss-Legendre
quadrature integrates it exactly from a few values of t.

A single traversal propagates the products down the tree and the weighted leaf values back up,
accumulating each branch's contribution (Yu et al., 2022). The cost per row is the node count times
half the number of predictors tested. Rows with the same outcome at every split have the same
Shapley values, so for small trees they are deduplicated before the traversal.
"""

from typing import NamedTuple

import numpy as np

from seatcast.models.node_arrays import NodeArrays

# Bounds memory: a traversal stores two floats per row, quadrature point and tree level.
_ROWS_PER_TRAVERSAL = 4096

# With up to this many splits, all combinations of split outcomes fit in a single traversal.
_SMALL_TREE_SPLITS = 12


class _PathCondition(NamedTuple):
    """The combined split conditions on one predictor along a path.

    ``share`` is the fraction of training rows that satisfy them, and ``passing`` is a 0/1 mask of
    the input rows that do.
    """

    share: float = 1.0
    passing: np.ndarray | int = 1


def _max_path_predictors(
    nodes: NodeArrays, node: int, ancestor_predictors: frozenset = frozenset()
) -> int:
    """Return the maximum number of distinct predictors on any path through ``node``."""
    if not (left := nodes.child[node]):
        return len(ancestor_predictors)
    predictors = ancestor_predictors | {nodes.predictor[node]}
    return max(
        _max_path_predictors(nodes, left, predictors),
        _max_path_predictors(nodes, left + 1, predictors),
    )


class _Walk:
    """Adds a tree's contributions for the encoded ``values`` to (predictor, row) ``totals``."""

    def __init__(
        self, nodes: NodeArrays, tree: int, values: np.ndarray, totals: np.ndarray
    ):
        self._nodes = nodes
        self._tree = tree
        self._values = values
        self._totals = totals
        points, weights = np.polynomial.legendre.leggauss(
            _max_path_predictors(nodes, tree) // 2 + 1
        )
        self._t = (points + 1) / 2
        self._weights = weights / 2

    def run(self) -> None:
        self._worth(self._tree, np.ones((len(self._t), 1)), {})

    def _branch(
        self, path_fraction: float, part: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a branch's path product factor and marginal effect, each with shape (t, case).

        The cases are a row that failed an earlier split on the same predictor, one that fails this
        split, and one that passes all of them. ``part`` is the fraction of the node's training rows
        that take this branch, and ``path_fraction`` is the fraction that passed the earlier splits.
        """
        t, child_fraction = self._t, path_fraction * part
        before = path_fraction + (1 - path_fraction) * t
        after = child_fraction + (1 - child_fraction) * t
        factor = [
            np.full_like(t, part),
            child_fraction * (1 - t) / before,
            after / before,
        ]
        prev_effect = (1 - path_fraction) / before
        effect = [
            np.zeros_like(t),
            -1 / (1 - t) - prev_effect,
            (1 - child_fraction) / after - prev_effect,
        ]
        return np.transpose(factor), np.transpose(effect * self._weights)

    def _worth(
        self, node: int, product: np.ndarray, path: dict[int, _PathCondition]
    ) -> np.ndarray:
        """Accumulate the contributions of the subtree at ``node`` and return its weighted leaf sum.

        Each leaf value is weighted by its full path product. The result has shape (t, row).
        """
        nodes = self._nodes
        if not (left := nodes.child[node]):
            return nodes.value[node] * product
        predictor = nodes.predictor[node]
        values = self._values[nodes.input[node]]
        goes_left = nodes.goes_left(np.full(len(values), node), values)
        prev_condition = path.get(predictor, _PathCondition())
        subtree_sum = 0
        for child, mask in ((left, goes_left), (left + 1, ~goes_left)):
            branch_fraction = nodes.rows[child] / nodes.rows[node]
            condition = _PathCondition(
                prev_condition.share * branch_fraction, prev_condition.passing * mask
            )
            factor, effect = self._branch(prev_condition.share, branch_fraction)
            case = prev_condition.passing + condition.passing
            child_sum = self._worth(
                child, product * factor.take(case, 1), path | {predictor: condition}
            )
            self._totals[predictor] += sum(child_sum * effect.take(case, 1))
            subtree_sum = subtree_sum + child_sum
        return subtree_sum


def _collect_split_nodes(nodes: NodeArrays, node: int) -> list[int]:
    left = nodes.child[node]
    return (
        [
            node,
            *_collect_split_nodes(nodes, left),
            *_collect_split_nodes(nodes, left + 1),
        ]
        if left
        else []
    )


def _group_by_split_pattern(
    nodes: NodeArrays, splits: list[int], values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group rows by their outcomes at ``splits``.

    Returns one representative row index per group, and the group index of every row.
    """
    bitmasks = np.zeros(values.shape[1], np.int16)
    for split in splits:
        split_values = values[nodes.input[split]]
        bitmasks = 2 * bitmasks + nodes.goes_left(
            np.full(len(split_values), split), split_values
        )
    return np.unique(bitmasks, return_index=True, return_inverse=True)[1:]


def contributions(nodes: NodeArrays, values: np.ndarray) -> np.ndarray:
    """Return (predictor, row) Shapley values for the encoded ``values``, summed over all trees."""
    totals = np.zeros((len(nodes.predictors), values.shape[1]))
    for tree in range(nodes.n_trees):
        if len(splits := _collect_split_nodes(nodes, tree)) <= _SMALL_TREE_SPLITS:
            distinct_rows, group_ids = _group_by_split_pattern(nodes, splits, values)
            group_totals = np.zeros((len(totals), len(distinct_rows)))
            _Walk(nodes, tree, values[:, distinct_rows], group_totals).run()
            for predictor in np.unique(nodes.predictor[splits]):
                totals[predictor] += group_totals[predictor].take(group_ids)
        else:
            for start in range(0, values.shape[1], _ROWS_PER_TRAVERSAL):
                batch = slice(start, start + _ROWS_PER_TRAVERSAL)
                _Walk(nodes, tree, values[:, batch], totals[:, batch]).run()
    return totals
