"""Test neural network training and scoring, and the model family comparison."""

import math
import tracemalloc
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.jobs import networks
from seatcast.jobs.comparison import compare_model_families
from seatcast.jobs.recipes import SIX_FLAGS, WIDE_NETWORK
from seatcast.models import network
from seatcast.models.network import Network, NetworkSettings, fit_networks
from seatcast.operators import metrics
from seatcast.operators.encoding import Dictionary, to_dense_array
from seatcast.operators.sampling import holdout_split
from seatcast.plans.cohorts import training_with_geography
from seatcast.plans.numeric import numeric_rows
from tests.building import Town


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 1)
    weights = rng.normal(0, 0.7, network._initialize_weights(layer_sizes, 2, 0).shape)
    inputs = rng.normal(size=(2, 6, 3))
    labels = rng.integers(0, 2, (2, 6, 1))
    sample_weights = rng.random((2, 6, 1))
    gradient = np.zeros_like(weights)

    def compute_loss(params: np.ndarray) -> np.ndarray:
        margins = network._forward_pass(
            network._get_layer_views(params, layer_sizes), inputs
        )[-1]
        return (sample_weights * (np.logaddexp(0, margins) - labels * margins)).sum(
            axis=(1, 2)
        )

    layers = network._get_layer_views(weights, layer_sizes)
    layer_gradients = network._get_layer_views(gradient, layer_sizes)
    network._backpropagate(layers, layer_gradients, inputs, labels, sample_weights)
    perturbations = 1e-6 * np.eye(weights.shape[1])
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(gradient, np.transpose(numerical_gradient), atol=1e-7)


@pytest.mark.parametrize(
    ("rows", "adam", "rate"),
    [(600, True, 0.01), (600, False, 0.1), (60_000, True, 0.001)],
)
def test_network_learns_xor_regardless_of_partitioning_and_holdout_labels(
    spark, rows, adam, rate
):
    examples_df = spark.range(rows).selectExpr(
        "id",
        "id & 1 AS number",
        "if(id & 2 = 0, 'low', 'high') AS level",
        "int(id % 4 IN (1, 2)) AS yield",
        "id % 3 AS part",
    )
    settings = NetworkSettings(
        (12, 8), epochs=30, batch_size=16, learning_rate=rate, adam=adam
    )
    dictionary = Dictionary.learn(examples_df.where("level = 'high'"), ["level"])
    [trained] = fit_networks(
        examples_df, ["id"], ["number"], "part", [0], settings, dictionary
    )
    assert [epoch.epoch for epoch in trained.history] == list(range(1, 31))
    assert trained.history[-1].held_out_accuracy == 1 and trained.history[-1].loss < 0.1

    flipped_df = examples_df.withColumn(
        "yield", F.expr("if(part = 0, 1 - yield, yield)")
    ).repartition(5)
    [retrained] = fit_networks(
        flipped_df, ["id"], ["number"], "part", [0], settings, dictionary
    )
    np.testing.assert_array_equal(retrained.last.weights, trained.last.weights)


def make_flag_shard(shard_id: int, num_rows: int) -> network._Examples:
    """Build a shard of two flags and a label for two networks, each holding out one of three folds."""
    rng = np.random.default_rng(shard_id)
    columns = {
        "numbers": rng.integers(0, 2, (num_rows, 2)).tolist(),
        "codes": pa.array([[]] * num_rows, pa.list_(pa.int32())),
        "label": rng.integers(0, 2, num_rows),
        "part": rng.integers(0, 3, num_rows),
    }
    return network._Examples.pack(2, [], [0, 1], shard_id, pa.table(columns))


def test_duplicate_rows_are_scored_once_and_weighted_by_count(monkeypatch):
    shard = make_flag_shard(0, 3000)
    layer_sizes = (2, 4, 1)
    scored_rows = []
    original_margins = network._margins
    weights = network._initialize_weights(layer_sizes, 2, 0)
    margins = original_margins(weights, layer_sizes, shard.numbers).astype(float)
    losses = np.logaddexp(0, margins) - margins * shard.labels
    monkeypatch.setattr(
        network,
        "_margins",
        lambda *args: scored_rows.extend(args[2]) or original_margins(*args),
    )
    actual = shard.assess(weights, layer_sizes)
    for split_index, mask in enumerate((shard.trains, ~shard.trains)):
        expected = [
            (mask * values).sum(axis=1)
            for values in (1, losses, (margins > 0) == shard.labels)
        ]
        np.testing.assert_allclose(actual[:, split_index].T, expected, rtol=1e-12)
    assert len(scored_rows) == 8


@pytest.mark.parametrize(("rows", "distinct"), [(3, 3), (6000, 42)])
def test_wide_network_deduplicates_evaluation_rows_across_shards(
    spark, monkeypatch, rows, distinct
):
    examples_df = spark.range(rows).selectExpr(
        "id",
        "id % 7 AS number",
        "string(id % 3) AS level",
        "id % 2 AS yield",
        "id % 5 AS part",
    )
    dictionary = Dictionary.learn(examples_df, ["level"])
    settings = replace(WIDE_NETWORK, epochs=5)
    distinct_counts = []
    original_train = network._train

    def train_spy(shards, *args):
        distinct_counts.extend(shards.total(lambda shard: [len(shard.distinct)]))
        return original_train(shards, *args)

    monkeypatch.setattr(network, "_train", train_spy)
    [global_dedup_fit] = fit_networks(
        examples_df, ["id"], ["number"], "part", [0], settings, dictionary
    )
    assert distinct_counts == [distinct]

    monkeypatch.setattr(network, "_WEIGHTS_WORTH_A_TALLY", math.inf)
    [shard_dedup_fit] = fit_networks(
        examples_df, ["id"], ["number"], "part", [0], settings, dictionary
    )
    np.testing.assert_array_equal(
        global_dedup_fit.last.weights, shard_dedup_fit.last.weights
    )
    curves = (
        list(map(astuple, fit.history)) for fit in (global_dedup_fit, shard_dedup_fit)
    )
    np.testing.assert_allclose(*curves, rtol=1e-12)


def test_backpropagation_reuses_buffers_without_leaking_previous_batch():
    rng = np.random.default_rng(0)
    layer_sizes = (3, *[128] * 8, 1)
    weights = network._initialize_weights(layer_sizes, 1, 0)
    layers, (fresh_gradient, reused_gradient) = network._get_layer_views(
        weights, layer_sizes
    ), np.stack([weights, weights])
    previous_batch, batch = (
        [rng.random((1, 32, n), np.float32) for n in (3, 1, 1)] for _ in range(2)
    )
    buffers = [network._Feed.of(layer, 32) for layer in layers]
    network._backpropagate(
        layers, network._get_layer_views(fresh_gradient, layer_sizes), *batch
    )
    network._backpropagate(
        layers,
        network._get_layer_views(reused_gradient, layer_sizes),
        *previous_batch,
        buffers,
    )
    tracemalloc.start()
    network._backpropagate(
        layers, network._get_layer_views(reused_gradient, layer_sizes), *batch, buffers
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(reused_gradient, fresh_gradient)
    assert peak_bytes < 5 * buffers[1].values.nbytes


@pytest.mark.parametrize("adam", [True, False])
def test_stacked_shards_share_steps_and_match_separate_training(monkeypatch, adam):
    shards = [
        make_flag_shard(shard_id, num_rows)
        for shard_id, num_rows in enumerate((90, 1, 300, 140))
    ]
    settings = NetworkSettings((4, 4), 3, 10, 0.01, adam)
    layer_sizes = (2, 4, 4, 1)
    initial_weights = network._initialize_weights(layer_sizes, 2, 0)
    steps = []
    original_backpropagate = network._backpropagate
    state = np.stack([initial_weights, *[0 * initial_weights] * (2 if adam else 0)])
    run_pass = network._TrainingPass(
        settings, layer_sizes, state, range(1, 3), initial_weights[None]
    ).run
    per_shard_results = [sums for shard in shards for sums in run_pass([shard])]
    monkeypatch.setattr(
        network,
        "_backpropagate",
        lambda *args: steps.append(1) or original_backpropagate(*args),
    )
    np.testing.assert_equal(run_pass(shards), per_shard_results)
    assert len(steps) == 2 * math.ceil(shards[2].trains.sum(axis=1).max() / 10)


@pytest.mark.parametrize(("numbers", "hidden"), [(["number"], (7, 5)), ([], ())])
def test_sparse_and_dense_scoring_match(spark, numbers, hidden):
    df = spark.range(900).selectExpr(
        "id / 900 AS number",
        "string(id % 400) AS many",
        "string(nullif(id % 3, 0)) AS few",
    )
    dictionary = Dictionary.learn(df.where("number < 0.3"), ["many", "few"])
    layer_sizes = (len(numbers) + sum(dictionary.sizes.values()), *hidden, 1)
    weights = np.random.default_rng(0).normal(
        size=network._initialize_weights(layer_sizes, 1, 0).size
    )
    model = Network(layer_sizes, weights)
    encoded_df = dictionary.with_one_hot(df, numbers, "vector")
    scores_df = encoded_df.select(
        model.sparse_probability("vector"), model.probability(to_dense_array("vector"))
    )
    actual, expected = np.transpose(scores_df.collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-10)
    assert len(set(actual)) > 300


def test_wide_forecast_scores_every_offer_with_valid_grade(numeric, open_offers):
    result = networks.wide_forecast(numeric, open_offers)
    forecast_pdf = result.rows.toPandas()
    assert (
        len(forecast_pdf) == open_offers.where("grade RLIKE '^(K|[0-9]{1,2})$'").count()
    )
    assert (
        forecast_pdf["holdout_auc"].nunique() == 1
        and forecast_pdf["holdout_auc"][0] >= 0.58
    )
    probabilities = forecast_pdf["probability"]
    minutes = forecast_pdf["commute_time"]
    assert (
        probabilities.between(0, 1).all()
        and probabilities[minutes <= 20].mean() > probabilities[minutes > 45].mean()
    )
    feature_columns = [
        "school",
        "scholar_grade",
        "accepted_first_rank",
        "had_enrolled_sib",
        "commute_time",
    ]
    assert (
        forecast_pdf.groupby(feature_columns, dropna=False)["probability"]
        .nunique()
        .max()
        == 1
    )
    epochs = result.report["epochs"]
    assert len(epochs) == 100 and epochs[-1]["loss"] < epochs[0]["loss"]
    accuracy = result.report["test_quality"][0]["accuracy"]
    assert epochs[-1]["held_out_accuracy"] == pytest.approx(accuracy, abs=0.002)


def test_training_history_has_one_row_per_epoch(numeric):
    settings = NetworkSettings(
        (8,), epochs=6, batch_size=32, learning_rate=0.003, adam=True
    )
    history_pdf = networks.wide_training_history(numeric, settings).toPandas()
    assert history_pdf["epoch"].tolist() == [
        1,
        2,
        3,
        4,
        5,
        6,
    ] and history_pdf.notna().all(axis=None)
    assert history_pdf["held_out_loss"].iloc[-1] < history_pdf["held_out_loss"].iloc[0]


def test_narrow_cross_validation_keeps_best_epoch_per_fold(numeric):
    result = networks.cross_validate_narrow(numeric)
    folds = result.summary().toPandas().sort_values("fold")
    total, positives = numeric.agg(F.count("*"), F.sum("yield")).first()
    assert (folds["n_rows"].sum(), folds["n_yields"].sum()) == (total, positives)
    assert (
        np.ptp(folds["n_yields"]) <= 1
        and np.ptp(folds["n_rows"] - folds["n_yields"]) <= 1
    )
    assert folds["mean_accuracy"][0] >= max(positives, total - positives) / total + 0.02
    for fold, trained in zip(folds.itertuples(), result.networks):
        accuracies = [epoch.held_out_accuracy for epoch in trained.history]
        assert len(accuracies) == 250 and fold.best_epoch == np.argmax(accuracies) + 1
        fold_df = result.rows.where(F.col("fold") == fold.fold)
        scored_df = fold_df.withColumn(
            "p", trained.best.probability(F.array(*SIX_FLAGS))
        )
        assert metrics.losses(scored_df, "p").first().accuracy == pytest.approx(
            fold.accuracy
        )


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_cross_validation_handles_fewer_rows_than_folds(numeric, rows):
    settings = NetworkSettings(
        (6,), epochs=2, batch_size=10, learning_rate=0.01, adam=True
    )
    result = networks.cross_validate_narrow(numeric.limit(rows), settings=settings)
    folds = result.summary().collect()
    assert len(folds) == 5 and sum(fold.n_rows for fold in folds) == rows
    assert all((fold.accuracy is None) == (fold.n_rows == 0) for fold in folds)


def test_wide_fit_without_holdout_uses_one_partition_per_core(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_train = network._train

    def train_spy(shards, *args):
        partition_counts.append(shards._blocks.getNumPartitions())
        return original_train(shards, *args)

    monkeypatch.setattr(network, "_train", train_spy)
    monkeypatch.setattr(network, "shard_count", lambda *_: 4 * num_cores)
    df = spark.range(2000).selectExpr(
        "id", "id % 7 AS x", "id % 2 AS yield", "'train' AS split"
    )
    [epoch] = networks.fit_wide_network(
        df, replace(WIDE_NETWORK, epochs=1), ["x"]
    ).trained.history
    assert (
        partition_counts == [num_cores]
        and epoch.loss > 0
        and epoch.held_out_loss is None
    )


def test_every_model_family_beats_constant_baseline_on_same_holdout(
    cohort, geography, numeric
):
    results = {
        row.family: row
        for row in compare_model_families(cohort, geography, SEASON).collect()
    }
    holdout_count = holdout_split(numeric, "id").where("split = 'test'").count()
    assert {row.n_rows for row in results.values()} == {holdout_count}
    baseline = results.pop("constant")
    assert baseline.auc == 0.5 and baseline.log_loss < math.log(2)
    min_auc_by_family = {
        "boosted": 0.67,
        "logistic": 0.67,
        "linear": 0.58,
        "wide_network": 0.58,
    }
    assert results.keys() == min_auc_by_family.keys()
    assert all(
        results[family].auc >= min_auc for family, min_auc in min_auc_by_family.items()
    )


def test_model_comparison_computes_numeric_rows_once(spark, tmp_path, monkeypatch):
    town = Town()
    row_counter = spark.sparkContext.accumulator(0)
    for n in range(40):
        town.family(n, days=n % 2 * 5)
    town.family(40, application={"grade": "PK"})

    @F.udf("string")
    def count_row(applicant_id: str) -> str:
        row_counter.add(1)
        return applicant_id

    def numeric_rows_spy(*args):
        return numeric_rows(*args).withColumn("id", count_row("id"))

    monkeypatch.setattr("seatcast.jobs.comparison.numeric_rows", numeric_rows_spy)
    inputs = training_with_geography(town.sources(spark, tmp_path), SEASON)
    assert [
        row.n_rows for row in compare_model_families(*inputs, SEASON).collect()
    ] == [10] * 5
    assert row_counter.value == 40
