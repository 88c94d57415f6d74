"""Tests for fitting models on a user-supplied CSV, written here with pandas."""

import numpy as np
import pandas as pd
import pytest

from seatcast.cli import main
from seatcast.jobs.csv_models import REQUIRED_COLUMNS, fit_from_csv
from seatcast.jobs.recipes import RecipeError
from seatcast.sources.schemas import SchemaError
from tests import brute_force

SELECTED_PREDICTORS = ["had_enrolled_sib", "es_school", "commute_time"]


@pytest.fixture(scope="module")
def own_rows(cohort) -> pd.DataFrame:
    """Shuffled cohort rows with a synthetic free-text column and a custom label column."""
    pdf = cohort.toPandas()[sorted(REQUIRED_COLUMNS)].sample(frac=1, random_state=0)
    pdf = pdf.astype({"had_enrolled_sib": float})
    return pdf.assign(remarks='said "no",\r\nthen yes', stayed_away=1 - pdf["yield"])


@pytest.fixture
def fit(spark, geography, tmp_path):
    def write_and_fit(pdf: pd.DataFrame, *args):
        pdf.to_csv(tmp_path / "own.csv", index=False, lineterminator="\r\n")
        return fit_from_csv(
            spark, str(tmp_path / "own.csv"), geography, *args
        ).toPandas()

    return write_and_fit


def test_csv_regressions_match_numeric_table_solutions(fit, own_rows, numeric):
    pdf = numeric.toPandas()
    design = pdf[["intercept", *SELECTED_PREDICTORS]].to_numpy()
    labels = pdf["yield"].to_numpy()
    linear = fit(own_rows, "linear", "stayed_away", SELECTED_PREDICTORS)
    assert linear.term.tolist() == ["bias", *SELECTED_PREDICTORS] and set(
        linear.n_rows
    ) == {len(pdf)}
    assert linear.coefficient.to_numpy() == pytest.approx(
        np.linalg.lstsq(design, 1 - labels)[0]
    )

    logistic = fit(own_rows, "logistic", "yield", SELECTED_PREDICTORS)
    gradient = (
        brute_force.sigmoid(design @ logistic.coefficient.to_numpy()) - labels
    ) @ design
    assert np.abs(gradient).max() / len(pdf) < 1e-5 and set(logistic.n_rows) == {
        len(pdf)
    }


def test_bayesian_and_network_models_accept_same_csv(fit, own_rows):
    subset = own_rows.head(60)
    assert fit(subset, "bayesian", "yield", SELECTED_PREDICTORS).term.tolist() == [
        "bias",
        *SELECTED_PREDICTORS,
        "sigma",
    ]
    assert (
        len(fit(subset, "wide_network", "yield", ["es_school", "utm_source_bucketing"]))
        == 100
    )
    assert sorted(
        fit(subset, "narrow_network", "stayed_away", SELECTED_PREDICTORS).fold
    ) == [0, 1, 2, 3, 4]


def test_returns_no_terms_when_no_rows_are_valid(fit, own_rows):
    assert all(
        fit(own_rows.assign(grade="PK"), family).empty
        for family in ("linear", "logistic")
    )


def test_errors_name_missing_and_non_numeric_columns(fit, own_rows):
    with pytest.raises(SchemaError, match="lacks the columns: height, grade"):
        fit(own_rows.drop(columns="grade"), "linear", "yield", ["height"])
    with pytest.raises(RecipeError, match="needs numbers, not: school"):
        fit(own_rows, "linear", "yield", ["school"])


def test_cli_writes_fitted_terms(spark, own_rows, data_dir, tmp_path):
    own_rows.to_csv(tmp_path / "own.csv", index=False)
    options = [
        "--data",
        data_dir,
        "--output",
        str(tmp_path),
        "--predictors",
        "es_school",
    ]
    main(["fit", "linear", str(tmp_path / "own.csv"), *options])
    assert set(pd.read_parquet(tmp_path / "linear_fit.parquet").term) == {
        "bias",
        "es_school",
    }
