"""Tests for tree ensemble scoring and SHAP contributions."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pytest

from seatcast.models import shapley
from seatcast.models.node_arrays import NodeArrays
from seatcast.models.shapley import contributions
from seatcast.models.tree_scoring import margin, staged_margins, with_contributions
from seatcast.models.trees import Leaf, Node, Split, TreeEnsemble
from tests import brute_force
from tests.comparing import assert_same_rows

PREDICTORS = ("kind", "size", "count", "unused")


def make_random_tree(rng: random.Random, depth: int) -> Node:
    if depth == 0 or rng.random() < 0.15:
        return Leaf(rng.uniform(-1, 1), rng.randint(1, 50))
    children = make_random_tree(rng, depth - 1), make_random_tree(rng, depth - 1)
    return rng.choice(
        [
            Split(
                "kind", *children, levels=tuple(rng.sample(["a", "it's", "", None], 2))
            ),
            Split("size", *children, threshold=rng.choice([-1.0, 0.5, 2.0])),
            Split("count", *children, threshold=0),
            Split("count", *children, levels=("1",)),
        ]
    )


@pytest.fixture(params=[0, 1, 2, 5])
def model(request) -> TreeEnsemble:
    rng = random.Random(request.param)
    return TreeEnsemble(
        PREDICTORS, 0.3, tuple(make_random_tree(rng, request.param) for _ in range(12))
    )


@pytest.fixture(scope="module")
def rows(spark):
    kinds = ["a", "it's", "", "unseen", None]
    sizes = [-3.0, 0.5, 0.6, float("nan"), None]
    values = list(product(kinds, sizes, [0, 1, 2, None], [7]))
    return spark.createDataFrame(
        values, "kind string, size double, count int, unused int"
    )


def test_contributions_match_brute_force_shapley_values(rows, model):
    for row in with_contributions(rows, model).collect():
        actual = [row[f"shap_{name}"] for name in PREDICTORS]
        assert actual == pytest.approx(
            brute_force.shapley_values(model, row), abs=1e-12
        )
        assert row.margin == pytest.approx(brute_force.margin(model, row), abs=1e-12)
        assert row.shap_unused == 0


def test_final_and_staged_margins_match_brute_force(rows, model):
    stages = [
        TreeEnsemble(PREDICTORS, model.base, model.trees[:n]) for n in range(1, 13)
    ]
    expected = [
        (
            *row,
            brute_force.margin(model, row),
            [brute_force.margin(stage, row) for stage in stages],
        )
        for row in rows.collect()
    ]
    assert_same_rows(rows.select("*", margin(model), staged_margins(model)), expected)


TWELVE_PREDICTORS = tuple("abcdefghijkl")


def make_unbalanced_tree(rng: random.Random, num_leaves: int) -> Node:
    """Build a deep tree whose long paths split on all twelve predictors, most of them repeatedly."""
    if num_leaves == 1:
        return Leaf(rng.uniform(-1, 1), rng.randint(1, 50))
    right_leaves = rng.randint(1, min(num_leaves - 1, 6))
    children = make_unbalanced_tree(
        rng, num_leaves - right_leaves
    ), make_unbalanced_tree(rng, right_leaves)
    return Split(
        rng.choice(TWELVE_PREDICTORS), *children, threshold=rng.uniform(0.8, 1)
    )


def test_deep_tree_contributions_are_exact_with_bounded_memory():
    model = TreeEnsemble(
        TWELVE_PREDICTORS, 0.1, (make_unbalanced_tree(random.Random(1), 256),)
    )
    nodes = NodeArrays(model)
    values = np.random.default_rng(1).random((12, 10_000))
    tracemalloc.start()
    actual = contributions(nodes, values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50e6
    np.testing.assert_allclose(
        model.expected_margin + actual.sum(axis=0), nodes.margins(values)
    )
    row = dict(zip(TWELVE_PREDICTORS, values[:, -1]))
    assert actual[:, -1] == pytest.approx(
        brute_force.shapley_values(model, row), abs=1e-12
    )


def test_small_tree_is_traversed_once_per_distinct_split_pattern(monkeypatch):
    model = TreeEnsemble(
        TWELVE_PREDICTORS,
        0.1,
        (make_unbalanced_tree(random.Random(1), 8), Leaf(0.5, 9)),
    )
    nodes = NodeArrays(model)
    traversed_rows = []
    walk_cls = shapley._Walk
    values = np.random.default_rng(1).random((len(nodes.inputs), 10_000))
    monkeypatch.setattr(
        shapley,
        "_Walk",
        lambda *args: traversed_rows.extend(args[2].T) or walk_cls(*args),
    )
    actual = contributions(nodes, values)
    assert len(traversed_rows) <= 2**7 + 1
    expected = np.zeros_like(actual)
    walk_cls(nodes, 0, values, expected).run()
    np.testing.assert_array_equal(actual, expected)


def test_scoring_evaluates_only_splits_on_decision_path(monkeypatch):
    def make_balanced_tree(low: int, high: int) -> Node:
        if high - low == 1:
            return Leaf(low, 1)
        mid = (low + high) // 2
        return Split(
            "a",
            make_balanced_tree(low, mid),
            make_balanced_tree(mid, high),
            threshold=mid - 1,
        )

    nodes = NodeArrays(TreeEnsemble(("a",), 0.0, (make_balanced_tree(0, 256),)))
    visited = []
    goes_left = nodes.goes_left
    monkeypatch.setattr(
        nodes,
        "goes_left",
        lambda node_ids, values: visited.extend(node_ids)
        or goes_left(node_ids, values),
    )
    assert nodes.margins(np.arange(256.0)[None]).tolist() == list(range(256))
    assert len(visited) == 256 * 8


def test_model_json_round_trip(model):
    assert TreeEnsemble.from_json(model.to_json()) == model


def test_model_rejects_undeclared_predictors():
    with pytest.raises(ValueError, match="size"):
        TreeEnsemble(
            ("kind",), 0.0, (Split("size", Leaf(1, 1), Leaf(2, 1), threshold=0),)
        )
