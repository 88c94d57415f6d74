"""Test the linear, Bayesian and logistic models against NumPy references on the same data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.jobs import regression
from seatcast.jobs.recipes import (
    LOGISTIC_CATEGORICAL_PREDICTORS,
    LOGISTIC_NUMERIC_PREDICTORS,
    SIX_FLAGS,
)
from seatcast.models.linear import Moments, Priors, fit_mean_field_posterior
from seatcast.models.logistic import fit_logistic
from seatcast.models.newton import NewtonSettings
from seatcast.queries.experiments import adjusted_yield_effects
from seatcast.queries.geography import nearest_tract
from seatcast.queries.support import load_numeric_training
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(numeric) -> pd.DataFrame:
    return numeric.toPandas()


def build_design_matrix(pdf: pd.DataFrame, predictors) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(predictors)]]).astype(float)


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {
            "uniform_ordered": "1",
            "orientation_rsvp": "had_enrolled_sib",
            SIX_FLAGS[-1]: "0",
        },
    ],
)
def test_least_squares_returns_minimum_norm_solution(numeric, changes):
    modified_df = numeric.withColumns(
        {name: F.expr(value) for name, value in changes.items()}
    )
    pdf = modified_df.toPandas()
    x = build_design_matrix(pdf, SIX_FLAGS)
    y = pdf["yield"]
    beta = np.linalg.lstsq(x, y)[0]
    fit_stats = (len(pdf), float(((x @ beta - y) ** 2).sum()))
    expected = [
        (term, value, *fit_stats) for term, value in zip(("bias", *SIX_FLAGS), beta)
    ]
    assert_same_rows(regression.linear_terms(modified_df), expected)
    assert_same_rows(
        regression.linear_fitted_values(modified_df), zip(pdf["id"], y, x @ beta)
    )


def test_posterior_matches_large_sample_approximation(numeric, rows):
    x = build_design_matrix(rows, SIX_FLAGS)
    y = rows["yield"].to_numpy()
    variance = np.linalg.lstsq(x, y)[1][0] / len(y)
    precision = x.T @ x / variance + np.diag([0.01] + [1] * 6)
    result = regression.linear_posterior(numeric)
    *terms, sigma = result.rows.collect()
    means = np.linalg.solve(precision, x.T @ y / variance)
    stddevs = np.diag(precision) ** -0.5
    assert [term.posterior_mean for term in terms] == pytest.approx(means, abs=1e-4)
    assert [term.posterior_sd for term in terms] == pytest.approx(stddevs, rel=0.01)
    assert sigma[1:] == pytest.approx(
        (variance**0.5, (variance / 2 / len(y)) ** 0.5), rel=0.01
    )
    losses = [iteration["loss_per_row"] for iteration in result.report["loss"]]
    assert np.diff(losses).max() < 1e-9
    assert losses[-1] == pytest.approx(
        np.log(2 * np.pi * np.e * variance) / 2, abs=0.02
    )


@pytest.mark.parametrize("condition", ["false", "id < 1", "id < 3", "true"])
def test_posterior_is_proper_with_few_rows_or_perfect_fit(spark, condition):
    perfect_fit_df = (
        spark.range(500)
        .where(condition)
        .selectExpr("id % 2 AS flag", "id % 2 AS yield")
    )
    terms = fit_mean_field_posterior(Moments.of(perfect_fit_df, ["flag"])).terms
    assert all(
        np.isfinite(mean) and 0 < stddev <= 10 for mean, stddev in terms.values()
    )
    assert 0 < terms["sigma"][0] < 10


def test_logistic_coefficients_match_maximum_likelihood_estimate(numeric, rows):
    beta = brute_force.fit_logistic_newton(
        build_design_matrix(rows, LOGISTIC_NUMERIC_PREDICTORS), rows["yield"].to_numpy()
    )
    actual = regression.odds_ratios(numeric).toPandas()
    assert actual["term"].tolist() == ["bias", *LOGISTIC_NUMERIC_PREDICTORS]
    np.testing.assert_allclose(actual["coefficient"], beta, atol=1e-5)
    np.testing.assert_allclose(actual["odds_ratio"], np.exp(beta), rtol=1e-5)


def test_logistic_holdout_model_minimizes_loss_and_generalizes(numeric, rows):
    result = regression.evaluate_logistic_holdout(numeric)
    scored_pdf = result.rows.toPandas()
    test_pdf, train_pdf = (
        scored_pdf[scored_pdf["split"] == split] for split in ("test", "train")
    )
    train_features_pdf = rows[rows["id"].isin(train_pdf["id"])]
    indicators = pd.get_dummies(
        train_features_pdf[list(LOGISTIC_CATEGORICAL_PREDICTORS)]
    )
    x = np.hstack(
        [
            build_design_matrix(train_features_pdf, LOGISTIC_NUMERIC_PREDICTORS),
            indicators,
        ]
    )
    y = train_features_pdf["yield"].to_numpy()
    optimal_loss = brute_force.log_loss(
        y, brute_force.sigmoid(x @ brute_force.fit_logistic_newton(x, y))
    )
    actual_loss = brute_force.log_loss(train_pdf["yield"], train_pdf["probability"])
    assert actual_loss == pytest.approx(optimal_loss, abs=1e-4)
    assert result.report["training_loss"][-1]["log_loss"] == pytest.approx(
        actual_loss, abs=1e-6
    )
    assert brute_force.auc(test_pdf["yield"], test_pdf["probability"]) >= 0.68
    [convergence] = result.report["convergence"]
    assert convergence["converged"] and convergence["max_gradient"] < 1e-8


def test_logistic_model_gives_unseen_levels_zero_weight(spark):
    train_df = spark.range(60).selectExpr(
        "id % 7 AS n", "if(id < 30, 'a', 'b') AS kind", "int(id % 20 < 9) AS y"
    )
    model = fit_logistic(train_df, ["n"], ["kind"], "y")
    bias, slope = model.numbers.terms.values()
    [[weight_a]] = model.levels.table.where("level = 'a'").select("weight").collect()
    test_df = spark.createDataFrame(
        [(1, "a"), (2, "c"), (3, None)], "n int, kind string"
    )
    expected = brute_force.sigmoid(
        bias + slope * np.array([1, 2, 3]) + [weight_a, 0, 0]
    )
    assert weight_a > 0
    assert_same_rows(
        model.with_probability(test_df).select("probability"), zip(expected)
    )


def test_adjusted_effects_match_regularized_optimum(spark, tiny_dir, tmp_path):
    tracts_df = nearest_tract(spark, tiny_dir).selectExpr(
        "applicant_id AS id", "boro_int || '-' || census_tract_int AS tract"
    )
    pdf = (
        load_numeric_training(spark, tiny_dir, SEASON).join(tracts_df, "id").toPandas()
    )
    terms = [(name, None) for name in ("bias", *LOGISTIC_NUMERIC_PREDICTORS)]
    y = pdf["yield"].to_numpy()
    levels = [
        (name, level)
        for name in (*LOGISTIC_CATEGORICAL_PREDICTORS, "tract")
        for level in set(pdf[name])
    ]
    indicators = np.transpose([pdf[name] == level for name, level in levels])
    x = np.hstack([build_design_matrix(pdf, LOGISTIC_NUMERIC_PREDICTORS), indicators])
    expected_weights = brute_force.fit_logistic_newton(
        x, y, [0.01] + [1] * (x.shape[1] - 1)
    )
    expected_counts = [(len(y), y.sum())] * len(terms) + list(
        zip(indicators.sum(axis=0), y @ indicators)
    )

    effects = adjusted_yield_effects(
        spark, tiny_dir, output_dir=str(tmp_path)
    ).collect()
    actual = {row[:2]: row[2:] for row in effects}
    assert len(effects) == len(expected_weights)
    for key, counts, weight in zip(terms + levels, expected_counts, expected_weights):
        assert actual[key] == pytest.approx((*counts, weight), abs=1e-6)
    [report] = (json.loads(path.read_text()) for path in tmp_path.glob("*.json"))
    assert report["convergence"][0]["converged"]
    assert (
        np.diff([step["objective"] for step in report["training_loss"]]).max() < 1e-12
    )


@pytest.mark.parametrize("priors", [None, Priors()])
def test_logistic_fit_is_independent_of_head_terms_setting(spark, priors):
    df = spark.range(3000).selectExpr(
        "id",
        "id % 11 * 1e4 AS large",
        "string(id % 30) AS school",
        "string(id % 30 div 10) AS district",
        "int(pmod(hash(id), 50) < 5 + id % 30 + id % 11) AS yield",
    )
    predictions = []
    for settings in (NewtonSettings(), NewtonSettings(head_terms=6)):
        model = fit_logistic(
            df, ["large"], ["school", "district"], "yield", priors, settings
        )
        assert model.converged and len(model.history) < 10
        predictions.append(
            [row.probability for row in sorted(model.with_probability(df).collect())]
        )
    np.testing.assert_allclose(*predictions, atol=1e-6)


def test_logistic_fit_handles_high_cardinality_and_skewed_levels(spark):
    df = spark.range(450_000).selectExpr(
        "string(least(id div 3, 100000)) AS tract",
        "int(hash(id) > 0 OR id >= 300000) AS yield",
    )
    model = fit_logistic(df, [], ["tract"], priors=Priors())
    scored_by_level = model.with_probability(df).groupBy(F.col("tract").alias("level"))
    residuals_df = scored_by_level.agg(F.expr("sum(yield - probability) AS pull")).join(
        model.levels.table, "level"
    )
    num_levels, max_gradient = residuals_df.selectExpr(
        "count(*)", "max(abs(pull - weight))"
    ).first()
    assert model.converged and num_levels == 100_001 and max_gradient < 1e-4


def test_logistic_fit_logs_non_convergence_at_max_steps(numeric, caplog):
    model = fit_logistic(
        numeric, LOGISTIC_NUMERIC_PREDICTORS, settings=NewtonSettings(max_steps=1)
    )
    assert not model.converged and model.history[-1].max_gradient > 1e-4
    assert "did not converge" in caplog.text


def test_logistic_fit_rejects_out_of_range_label(numeric):
    with pytest.raises(ValueError, match="commute_time between 0 and 1"):
        fit_logistic(numeric, SIX_FLAGS, label="commute_time")


def test_gradient_descent_on_aggregated_counts_matches_row_level_descent(numeric, rows):
    x = build_design_matrix(rows, SIX_FLAGS)
    y = rows["yield"].to_numpy()
    beta, expected = np.array([0.0] + [1.0] * 6), []
    for step in range(1, 1001):
        beta -= 0.01 * x.T @ (brute_force.sigmoid(x @ beta) - y) / len(y)
        probabilities = brute_force.sigmoid(x @ beta)
        step_metrics = (
            brute_force.log_loss(y, probabilities),
            ((probabilities > 0.5) == y).mean(),
        )
        expected.append((step, beta[0], beta[1:].tolist(), *step_metrics))
    assert_same_rows(regression.logistic_descent(numeric), expected[49::50])


def test_fits_terminate_on_empty_or_perfectly_separable_input(numeric):
    empty_df = numeric.limit(0)
    assert regression.linear_terms(empty_df).isEmpty()
    assert regression.logistic_descent(empty_df).isEmpty()
    assert regression.evaluate_logistic_holdout(empty_df).rows.isEmpty()
    assert regression.adjusted_effects(empty_df, ["school"]).rows.isEmpty()
    for label_expr in ("1", "0", "had_enrolled_sib"):
        separable_df = numeric.withColumn("yield", F.expr(label_expr))
        assert regression.odds_ratios(separable_df).count() == 9
        assert (
            regression.evaluate_logistic_holdout(separable_df)
            .rows.where("predicted != yield")
            .isEmpty()
        )
