"""Brute-force reference implementations of the model calculations, used as test oracles."""

from functools import cache
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from seatcast.models.trees import Leaf, Node, TreeEnsemble


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences) + 1).mean() / 2)


def log_loss(labels, probabilities) -> float:
    clipped = np.clip(probabilities, 1e-9, 1 - 1e-9)
    return float(-np.log(np.where(labels == 1, clipped, 1 - clipped)).mean())


def expected_leaf_value(node: Node, row, known) -> float:
    """Return the expected leaf value, conditioned on the row's ``known`` predictors only."""
    if isinstance(node, Leaf):
        return node.value
    left = expected_leaf_value(node.left, row, known)
    right = expected_leaf_value(node.right, row, known)
    if node.predictor not in known:
        return (left * node.left.rows + right * node.right.rows) / node.rows
    value = row[node.predictor]
    if node.levels is not None:
        return left if (None if value is None else str(value)) in node.levels else right
    return left if value is not None and value <= node.threshold else right


def margin(model: TreeEnsemble, row) -> float:
    return model.base + sum(
        expected_leaf_value(tree, row, model.predictors) for tree in model.trees
    )


def shapley_values(model: TreeEnsemble, row) -> list[float]:
    @cache
    def expected_value(known: frozenset) -> float:
        return sum(expected_leaf_value(tree, row, known) for tree in model.trees)

    def marginal_contribution(predictor: str, known: tuple) -> float:
        return expected_value(frozenset((*known, predictor))) - expected_value(
            frozenset(known)
        )

    n = len(model.predictors)
    return [
        sum(
            factorial(size)
            * factorial(n - 1 - size)
            / factorial(n)
            * marginal_contribution(predictor, known)
            for size in range(n)
            for known in combinations(
                [p for p in model.predictors if p != predictor], size
            )
        )
        for predictor in model.predictors
    ]


def enumerate_candidate_splits(
    df: pd.DataFrame, predictors
) -> tuple[list[tuple], np.ndarray]:
    """Return all (predictor, threshold, levels) splits in tie-break order, with left-child masks."""
    left_masks = {}
    for name in predictors:
        values = sorted(df[name].dropna().unique())
        if df[name].dtype == object:
            left_masks[name, None, (None,)] = df[name].isna()
            left_masks |= {(name, None, (v,)): df[name] == v for v in values}
        else:
            left_masks |= {(name, float(v), None): df[name] <= v for v in values}
    return list(left_masks), np.array(list(left_masks.values()), dtype=float)


def boost_best_first(df: pd.DataFrame, predictors, settings) -> dict[tuple, tuple]:
    """Fit boosted trees leaf-wise, one split at a time.

    Returns (row count, predictor, threshold, levels, gain, value), keyed by (round, node).
    """
    splits, left_masks = enumerate_candidate_splits(df, predictors)
    labels, nodes = df["yield"].to_numpy(), {}
    margins = np.full(len(df), np.log(labels.mean() / (1 - labels.mean())))

    def leaf_score_and_weight(sums):
        shrunk_gradient = np.sign(sums[0]) * np.maximum(
            np.abs(sums[0]) - settings.lambda_l1, 0
        )
        weight = -shrunk_gradient / np.maximum(sums[1] + settings.lambda_l2, 1e-100)
        return -shrunk_gradient * weight, weight

    def compute_split_gains(row_stats):
        left_sums = row_stats @ left_masks.T
        total = row_stats.sum(axis=1)
        right_sums = total[:, None] - left_sums
        gain = (
            leaf_score_and_weight(left_sums)[0]
            + leaf_score_and_weight(right_sums)[0]
            - leaf_score_and_weight(total)[0]
        )
        return np.where(
            np.minimum(left_sums[2], right_sums[2]) >= settings.min_leaf_rows, gain, 0
        )

    for round_number in range(1, settings.n_rounds + 1):
        probs = sigmoid(margins)
        leaves = {1: np.array([probs - labels, probs * (1 - probs), np.ones(len(df))])}
        gains_by_leaf = {1: compute_split_gains(leaves[1])}
        while len(leaves) < settings.num_leaves:
            if (
                best_gain := max(gains.max() for gains in gains_by_leaf.values())
            ) <= 1e-9:
                break
            node = min(
                n
                for n, gains in gains_by_leaf.items()
                if gains.max() >= best_gain * (1 - 1e-9)
            )
            best_split = np.argmax(gains_by_leaf[node] >= best_gain * (1 - 1e-9))
            row_stats, gain = leaves.pop(node), gains_by_leaf.pop(node)[best_split]
            nodes[round_number, node] = (
                row_stats[2].sum(),
                *splits[best_split],
                gain,
                None,
            )
            for child, mask in (
                (2 * node, left_masks[best_split]),
                (2 * node + 1, 1 - left_masks[best_split]),
            ):
                leaves[child], gains_by_leaf[child] = (
                    row_stats * mask,
                    compute_split_gains(row_stats * mask),
                )
        for node, row_stats in leaves.items():
            value = (
                settings.learning_rate * leaf_score_and_weight(row_stats.sum(axis=1))[1]
            )
            nodes[round_number, node] = (
                row_stats[2].sum(),
                None,
                None,
                None,
                None,
                value,
            )
            margins += value * row_stats[2]
    return nodes


def boost_stumps(df: pd.DataFrame, predictors, settings) -> list[tuple]:
    """Fit boosted stumps by exhaustive split search; return (tree number, predictor, gain, loss)."""
    splits, left_masks = enumerate_candidate_splits(df, predictors)
    is_valid_split = (
        np.minimum(left_masks.sum(1), (1 - left_masks).sum(1)) >= settings.min_leaf_rows
    )
    labels = df["yield"].to_numpy()
    margins = np.full(len(df), np.log(labels.mean() / (1 - labels.mean())))
    history = []

    def leaf_score_and_weight(gradient, hessian):
        shrunk_gradient = np.sign(gradient) * np.maximum(
            np.abs(gradient) - settings.lambda_l1, 0
        )
        return shrunk_gradient**2 / (
            hessian + settings.lambda_l2
        ), -shrunk_gradient / (hessian + settings.lambda_l2)

    for round_number in range(1, settings.n_rounds + 1):
        probs = sigmoid(margins)
        row_stats = np.array([probs - labels, probs * (1 - probs)])
        left_sums = row_stats @ left_masks.T
        total = row_stats.sum(axis=1)
        left_score, left_weight = leaf_score_and_weight(*left_sums)
        right_score, right_weight = leaf_score_and_weight(*(total[:, None] - left_sums))
        gains = np.where(
            is_valid_split,
            left_score + right_score - leaf_score_and_weight(*total)[0],
            0,
        )
        best_split = np.argmax(gains > gains.max() - 1e-9)
        predictor_and_gain = (
            (splits[best_split][0], gains[best_split])
            if gains[best_split] > 0
            else (None, 0.0)
        )
        if predictor_and_gain[0]:
            step = np.where(
                left_masks[best_split],
                left_weight[best_split],
                right_weight[best_split],
            )
            margins += settings.learning_rate * step
        history.append(
            (round_number, *predictor_and_gain, log_loss(labels, sigmoid(margins)))
        )
    return history


def fit_logistic_newton(
    design: np.ndarray, labels: np.ndarray, penalty=0
) -> np.ndarray:
    beta = np.zeros(design.shape[1])
    ridge = np.eye(design.shape[1]) * penalty
    for _ in range(25):
        probs = sigmoid(design @ beta)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        gradient = design.T @ (labels - probs) - ridge @ beta
        beta += np.linalg.lstsq(hessian + ridge, gradient, rcond=1e-12)[0]
        if np.abs(gradient).max() < 1e-9:
            break
    return beta
