"""Tests for fitting, cross-validating and tuning boosted trees."""

import math
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.jobs import boosted
from seatcast.jobs.recipes import (
    ALL_PREDICTORS,
    EXACT_STUMPS,
    PRODUCTION,
    BoostingRecipe,
)
from seatcast.models.boosting import ModelVariant, fit_boosted_trees, fit_variants
from seatcast.models.cells import Cells
from seatcast.models.growth import BoostingSettings
from seatcast.models.tree_scoring import with_contributions
from seatcast.models.trees import Leaf, Split, TreeEnsemble, iter_splits
from seatcast.operators.shards import Shards
from tests import brute_force
from tests.comparing import assert_same_rows

PREDICTORS = ("kind", "size", "twin", "flag")
SMALL_SETTINGS = BoostingSettings(
    n_rounds=6, num_leaves=6, min_leaf_rows=15, lambda_l1=0.5, lambda_l2=2.0
)


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    """Synthetic data with nulls, an interaction, a duplicated predictor and 1/3 duplicate rows."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "id": np.arange(900).astype(str),
            "kind": rng.choice(np.array(["a", "b", "c", "", None]), 900),
            "size": rng.integers(-5, 30, 900) / 2,
            "flag": rng.integers(0, 2, 900),
        }
    )
    signal = (
        (pdf["size"] > 4) * (3 * pdf["flag"] - 1) + pdf["kind"].isin(["a", "c"]) - 0.7
    )
    pdf["yield"] = rng.binomial(1, brute_force.sigmoid(signal + pdf["kind"].isna()))
    pdf.loc[::40, "size"] = None
    pdf["twin"] = pdf["size"]
    return pd.concat([pdf, pdf.iloc[[1] * 450]], ignore_index=True)


@pytest.fixture(scope="module")
def train(spark, sample):
    return spark.createDataFrame(sample)


@pytest.fixture(scope="module")
def production(enriched):
    return boosted.fit_with_holdout(enriched)


def iter_leaves_with_rows(node, pdf: pd.DataFrame):
    if isinstance(node, Leaf):
        yield node, pdf
        return
    values = pdf[node.predictor]
    left_mask = (
        values <= node.threshold if node.levels is None else values.isin(node.levels)
    )
    yield from iter_leaves_with_rows(node.left, pdf[left_mask])
    yield from iter_leaves_with_rows(node.right, pdf[~left_mask])


@pytest.mark.parametrize("lambda_l1", [1.0, 60.0])
def test_exact_stumps_match_brute_force(train, sample, lambda_l1):
    settings = replace(
        EXACT_STUMPS, n_rounds=45, learning_rate=0.5, lambda_l1=lambda_l1
    )
    actual = sorted(boosted.exact_loss_curve(train, PREDICTORS, settings).collect())
    for row, (_, predictor, gain, loss) in zip(
        actual, brute_force.boost_stumps(sample, PREDICTORS, settings), strict=True
    ):
        assert (row.gain, row.log_loss) == pytest.approx((gain, loss), abs=1e-6)
        assert row.predictor == predictor or gain < 1e-8
    assert "twin" not in {row.predictor for row in actual}


def test_cohort_loss_curve_matches_brute_force(enriched):
    expected = brute_force.boost_stumps(
        enriched.toPandas(), PRODUCTION.predictors, EXACT_STUMPS
    )
    assert_same_rows(boosted.exact_loss_curve(enriched), expected)


def test_leaf_values_equal_regularized_newton_step(train, sample):
    model = fit_boosted_trees(train, PREDICTORS, SMALL_SETTINGS)
    pdf = sample.assign(margin=model.base)
    assert brute_force.sigmoid(model.base) == pytest.approx(sample["yield"].mean())
    for tree in model.trees:
        assert len(list(iter_splits(tree))) == SMALL_SETTINGS.num_leaves - 1
        for leaf, leaf_pdf in list(iter_leaves_with_rows(tree, pdf)):
            prob = brute_force.sigmoid(leaf_pdf["margin"])
            gradient = (prob - leaf_pdf["yield"]).sum()
            hessian = (prob * (1 - prob)).sum()
            shrunk_gradient = math.copysign(
                max(abs(gradient) - SMALL_SETTINGS.lambda_l1, 0), gradient
            )
            assert leaf.value == pytest.approx(
                -0.1 * shrunk_gradient / (hessian + SMALL_SETTINGS.lambda_l2)
            )
            assert leaf.rows == len(leaf_pdf) >= SMALL_SETTINGS.min_leaf_rows
            pdf.loc[leaf_pdf.index, "margin"] += leaf.value


def test_categorical_split_groups_levels_by_effect(spark):
    df = spark.range(600).selectExpr("string(id % 6) AS kind", "int(id % 2) AS yield")
    [tree] = fit_boosted_trees(df, ["kind"], replace(SMALL_SETTINGS, n_rounds=1)).trees
    assert tree.levels in {("0", "2", "4"), ("1", "3", "5")}


def test_trees_respect_max_depth(train):
    model = fit_boosted_trees(train, PREDICTORS, replace(SMALL_SETTINGS, max_depth=2))
    assert {len(list(iter_splits(tree))) for tree in model.trees} <= {2, 3}


@pytest.mark.parametrize(
    "settings", [replace(SMALL_SETTINGS, num_leaves=2), EXACT_STUMPS]
)
def test_splits_on_rare_level_of_high_cardinality_feature(spark, settings):
    df = spark.range(12_000 * 12).selectExpr(
        "string(id div 12) AS kind", "int(id % 2) AS yield"
    )
    df = df.union(spark.range(10).selectExpr("'rare'", "1"))
    single_tree_settings = replace(settings, n_rounds=1, min_leaf_rows=10)
    [tree] = fit_boosted_trees(df, ["kind"], single_tree_settings).trees
    assert (
        tree.levels == ("rare",) or tree.right.rows == 10 and "rare" not in tree.levels
    )


def test_sampling_is_seeded_and_independent_of_partitioning(train, sample):
    settings = replace(
        SMALL_SETTINGS, bagging_fraction=0.5, bagging_freq=2, feature_fraction=0.5
    )
    model = fit_boosted_trees(train, PREDICTORS, settings)
    assert fit_boosted_trees(train.repartition(3), PREDICTORS, settings) == model
    assert fit_boosted_trees(train, PREDICTORS, replace(settings, seed=1)) != model
    bag_sizes = [tree.rows for tree in model.trees]
    assert bag_sizes[::2] == bag_sizes[1::2] and len(set(bag_sizes)) > 1
    assert bag_sizes == pytest.approx([len(sample) / 2] * 6, rel=0.1)
    assert all(
        len({split.predictor for split in iter_splits(tree)}) <= 2
        for tree in model.trees
    )


def test_jointly_fitted_variants_match_separate_fits(spark, train):
    sampling = {"bagging_fraction": 0.7, "bagging_freq": 1, "feature_fraction": 0.7}
    settings = replace(SMALL_SETTINGS, n_rounds=3, **sampling)
    variants = [
        ModelVariant(PREDICTORS),
        ModelVariant(("flag", "kind")),
        ModelVariant(("size", "kind"), F.col("flag") == 1),
        ModelVariant(("size",), False),
    ]
    for variant, model in zip(
        variants, fit_variants(train, variants, settings), strict=True
    ):
        expected = fit_boosted_trees(
            train.where(F.lit(variant.rows)), variant.predictors, settings
        )
        assert (model.predictors, model.base) == (expected.predictors, expected.base)
        assert_same_rows(
            boosted.node_table(spark, model), boosted.node_table(spark, expected)
        )


def test_each_shard_holds_one_variant_and_bounded_cell_count(train, monkeypatch):
    shard_sizes, original_release = [], Shards.release

    def spy_release(shards):
        sizes = shards._blocks.values().map(
            lambda block: [len(c.rows) for c in block.cells.values()]
        )
        shard_sizes.extend(sizes.collect())
        original_release(shards)

    monkeypatch.setattr(Shards, "release", spy_release)
    monkeypatch.setattr(
        "seatcast.models.boosting.MAX_ROWS_PER_SHARD", 100, raising=False
    )
    variants = [ModelVariant(PREDICTORS), *[ModelVariant(("flag",))] * 7]
    fit_variants(train, variants, replace(SMALL_SETTINGS, n_rounds=1, num_leaves=2))
    assert {len(sizes) for sizes in shard_sizes} == {1} and max(
        map(sum, shard_sizes)
    ) < 130


def test_holdout_labels_do_not_leak_into_model(train):
    recipe = BoostingRecipe(
        PREDICTORS, replace(SMALL_SETTINGS, bagging_fraction=0.8, bagging_freq=1)
    )
    fit = boosted.fit_with_holdout(train, recipe)
    flipped_df = fit.rows.withColumn(
        "yield", F.expr("if(split = 'test', 1 - yield, yield)")
    )
    assert boosted.fit_with_holdout(flipped_df, recipe).model == fit.model


@pytest.mark.parametrize("condition", ["false", "yield = 1", "yield = 0", "id = '7'"])
def test_degenerate_training_data_produces_no_splits(train, condition):
    model = fit_boosted_trees(
        train.where(condition), PREDICTORS, replace(SMALL_SETTINGS, lambda_l1=0)
    )
    assert (
        not list(model.splits()) and 0 < brute_force.sigmoid(model.expected_margin) < 1
    )
    assert boosted.exact_loss_curve(
        train.where(condition), PREDICTORS, SMALL_SETTINGS
    ).isEmpty()


def test_stump_table_includes_base_margin_and_all_trees(spark):
    stump = Split("kind", Leaf(0.5, 3), Leaf(-0.25, 4), levels=("a", "b"))
    stumps_df = boosted.stump_table(
        spark, TreeEnsemble(("kind",), 0.125, (stump, Leaf(0.0, 7)))
    )
    expected = [
        (0, None, None, None, 0.125, None, None, None),
        (1, "kind", None, ["a", "b"], 0.5, -0.25, 3, 4),
        (2, *[None] * 7),
    ]
    assert_same_rows(stumps_df, expected)


def test_production_model_generalizes_to_holdout_set(production, enriched):
    result = boosted.evaluate_fit(production)
    pdf = result.rows.toPandas()
    test_pdf, train_pdf = (pdf[pdf["split"] == split] for split in ("test", "train"))
    assert len(pdf) == enriched.count()
    assert test_pdf["id"].nunique() == math.ceil(pdf["id"].nunique() / 4)
    assert abs(train_pdf["probability"].mean() - train_pdf["yield"].mean()) < 0.02

    auc = brute_force.auc(test_pdf["yield"], test_pdf["probability"])
    metrics_by_split = {row["split"]: row for row in result.report["quality"]}
    assert auc >= 0.67 and metrics_by_split["test"]["auc"] == pytest.approx(auc)
    assert sum(cell["n_rows"] for cell in result.report["test_confusion"]) == len(
        test_pdf
    )
    assert (
        len(result.report["test_density"]) == 200
        and len(result.report["test_classes"]) == 5
    )

    counts = production.model.split_counts()
    assert 50 <= sum(counts.values()) <= 100
    assert all(
        counts[p] >= 3
        for p in ("accepted_first_rank", "had_enrolled_sib", "commute_time")
    )


def test_final_history_round_matches_evaluation_metrics(production):
    history = boosted.history(production).toPandas().set_index(["round", "split"])
    assert len(history) == 200
    for split, *metrics in boosted.evaluate_splits(production.predictions()).collect():
        assert history.loc[100, split].tolist() == pytest.approx(metrics)
        assert history.loc[100, split].auc > history.loc[1, split].auc


def test_all_predictors_model_is_accurate_with_consistent_shap_values(enriched):
    fit = boosted.fit_with_holdout(enriched, ALL_PREDICTORS)
    auc_by_split = {
        row.split: row.auc
        for row in boosted.evaluate_splits(fit.predictions()).collect()
    }
    assert auc_by_split["train"] >= 0.75 and auc_by_split["test"] >= 0.68
    assert {len(list(iter_splits(tree))) + 1 for tree in fit.model.trees[:50]} == {8}
    shap_pdf = with_contributions(fit.rows, fit.model).toPandas()
    probabilities = zip(shap_pdf["id"], brute_force.sigmoid(shap_pdf["margin"]))
    assert_same_rows(fit.predictions().select("id", "probability"), probabilities)
    for name in ("accepted_first_rank", "had_enrolled_sib"):
        mean_shap = shap_pdf.groupby(name)[f"shap_{name}"].mean()
        assert mean_shap[0] < 0 < mean_shap[1]


def test_large_histograms_are_not_collected_to_driver(spark, monkeypatch):
    collected_bytes = []
    original_collect = Shards._collect

    def spy_collect(shards, results):
        collected = original_collect(shards, results)
        collected_bytes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(Shards, "_collect", spy_collect)
    df = spark.range(20_000).selectExpr(
        "id AS x", "int(id BETWEEN 7000 AND 15999) AS yield"
    )
    model = fit_boosted_trees(
        df, ["x"], BoostingSettings(1, num_leaves=3, max_bins=None)
    )
    assert sorted(split.threshold for split in model.splits()) == [6999, 15_999]
    assert sum(collected_bytes) < 100_000


def test_holdout_cells_do_not_affect_bagging():
    settings = replace(SMALL_SETTINGS, bagging_fraction=0.5, bagging_freq=1)
    hashes = np.random.default_rng(0).integers(1 << 64, size=84, dtype=np.uint64)

    def sample_bag(n_holdout_cells: int) -> list[float]:
        row_counts = np.array([1] * n_holdout_cells + [1, 1, 9, 1] * 20)
        in_fold = (np.arange(len(row_counts)) < n_holdout_cells).astype(int)
        cells = Cells(
            row_counts[None],
            row_counts % 2,
            hashes[-len(row_counts) :],
            row_counts,
            in_fold[None],
        )
        [weights] = cells.bag(settings, 0)
        assert not weights[:n_holdout_cells].any()
        return weights[n_holdout_cells:].tolist()

    assert sample_bag(3) == sample_bag(4) and 20 < np.count_nonzero(sample_bag(3)) < 80


def test_production_settings_beat_majority_baseline_in_cross_validation(enriched):
    folds = boosted.cross_validate(enriched).toPandas()
    base_rate = enriched.agg(F.avg("yield")).first()[0]
    assert len(folds) == 100 and np.ptp(folds["n_rows"]) <= 1
    assert folds["mean_error"].tolist() == pytest.approx([folds["error"].mean()] * 100)
    assert folds["std_error"].tolist() == pytest.approx(
        [folds["error"].std(ddof=0)] * 100
    )
    assert folds["error"].mean() <= min(base_rate, 1 - base_rate) - 0.05
