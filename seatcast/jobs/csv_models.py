"""Training of regression models and neural networks on a user-supplied cohort CSV."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.config import SEASON, Season
from seatcast.jobs import networks, recipes, regression
from seatcast.operators.metrics import LABEL
from seatcast.plans.cohorts import TRAINING_COLUMNS
from seatcast.plans.geography import HOME_LATITUDE, HOME_LONGITUDE, Geography
from seatcast.plans.numeric import NUMERIC_COLUMNS, numeric_rows
from seatcast.session import materialize
from seatcast.sources.csv_types import read_columns

_GRADE_AND_LOCATION_COLUMNS = (
    "grade",
    "accepted_school",
    HOME_LATITUDE,
    HOME_LONGITUDE,
)
REQUIRED_COLUMNS = {
    name: dtype
    for name, dtype in TRAINING_COLUMNS.items()
    if name in (*NUMERIC_COLUMNS, *_GRADE_AND_LOCATION_COLUMNS)
}


class Family(NamedTuple):
    fit: Callable[[DataFrame, Sequence[str]], DataFrame]
    usual_predictors: Sequence[str]
    takes_text: bool = False


def _fit_logistic(numeric: DataFrame, predictors: Sequence[str]) -> DataFrame:
    n_rows = F.lit(numeric.count()).cast("bigint")
    terms = regression.odds_ratios(numeric, predictors)
    return terms.withColumn("n_rows", n_rows).filter("n_rows > 0")


def _fit_bayesian(numeric: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return regression.linear_posterior(numeric, predictors).rows


def _fit_wide_network(numeric: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return networks.wide_training_history(numeric, predictors=predictors)


def _cross_validate_narrow_network(
    numeric: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    return networks.cross_validate_narrow(numeric, predictors).summary()


FAMILIES = {
    "linear": Family(regression.linear_terms, recipes.SIX_FLAGS),
    "logistic": Family(_fit_logistic, recipes.LOGISTIC_NUMERIC_PREDICTORS),
    "bayesian": Family(_fit_bayesian, recipes.SIX_FLAGS),
    "wide_network": Family(_fit_wide_network, recipes.WIDE_PREDICTORS, takes_text=True),
    "narrow_network": Family(_cross_validate_narrow_network, recipes.SIX_FLAGS),
}


def fit_from_csv(
    spark: SparkSession,
    path: str,
    geography: Geography,
    family: str,
    target: str = LABEL,
    predictors: Sequence[str] | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Build the numeric table from the cohort CSV at ``path`` and fit one of ``FAMILIES`` on it.

    The header must contain ``REQUIRED_COLUMNS``, in any order. The target and predictors may be
    columns of the numeric table or extra numeric columns in the file; rows with a null in any of
    them are dropped. Returns the coefficients for a regression, the learning curve for the wide
    network, and the per-fold accuracy for the narrow network.
    """
    if family not in FAMILIES:
        raise recipes.RecipeError(
            f"unknown family {family!r}: choose from {', '.join(FAMILIES)}"
        )
    fit, default_predictors, supports_strings = FAMILIES[family]
    predictors = list(predictors or default_predictors)
    if reserved_cols := sorted({"id", LABEL, target} & set(predictors)):
        raise recipes.RecipeError(
            f"these cannot be predictors: {', '.join(reserved_cols)}"
        )

    model_cols = [target, *predictors]
    extra_schema = {
        name: "double" for name in model_cols if name not in NUMERIC_COLUMNS
    }
    cohort = materialize(read_columns(spark, path, extra_schema | REQUIRED_COLUMNS))
    prepared_df = numeric_rows(geography.with_commutes(cohort), season).dropna(
        subset=model_cols
    )
    numeric_cols = [target] if supports_strings else model_cols
    if string_cols := [
        name for name in numeric_cols if (name, "string") in prepared_df.dtypes
    ]:
        raise recipes.RecipeError(
            f"the {family} model needs numbers, not: {', '.join(string_cols)}"
        )
    numeric = prepared_df.select("id", F.col(target).alias(LABEL), *predictors)
    return fit(materialize(numeric), predictors)
