"""Queries for alternative model families: logistic, linear, Bayesian and neural network."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.jobs import networks, regression
from seatcast.jobs.comparison import compare_model_families
from seatcast.jobs.recipes import LOGISTIC_CATEGORICAL_PREDICTORS
from seatcast.plans.cohorts import ENRICHED_TRAINING_TABLES, training_with_geography
from seatcast.plans.numeric import numeric_table_with_tracts
from seatcast.queries.support import (
    load_numeric_and_open_offers,
    load_numeric_training,
    save_report_and_get_rows,
)
from seatcast.sources.catalog import Sources


def logistic_model_holdout(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Return logistic holdout predictions from flags, grade, commute, channel and school."""
    result = regression.evaluate_logistic_holdout(
        load_numeric_training(spark, data_dir, season)
    )
    return save_report_and_get_rows(
        result, "logistic_model_holdout", season, output_dir
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Estimate attendance odds ratios per flag, grade level and minute of commute."""
    return regression.odds_ratios(load_numeric_training(spark, data_dir, season))


def adjusted_yield_effects(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate school, channel and tract effects on the odds, adjusted for family covariates."""
    sources = Sources.from_parquet(spark, data_dir, ENRICHED_TRAINING_TABLES)
    numeric_df = numeric_table_with_tracts(
        *training_with_geography(sources, season), season
    )
    result = regression.adjusted_effects(
        numeric_df, (*LOGISTIC_CATEGORICAL_PREDICTORS, "tract")
    )
    return save_report_and_get_rows(
        result, "adjusted_yield_effects", season, output_dir
    )


def logistic_descent_history(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the six-flag logistic model's weights, loss and accuracy during gradient descent."""
    return regression.logistic_descent(load_numeric_training(spark, data_dir, season))


def linear_probability_fit(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Estimate the effect of each of six flags on attendance probability by least squares."""
    return regression.linear_terms(load_numeric_training(spark, data_dir, season))


def linear_fitted_values(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the least-squares model's fitted value for each training row."""
    return regression.linear_fitted_values(
        load_numeric_training(spark, data_dir, season)
    )


def bayesian_linear_posterior(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the six-flag linear model's weights and noise, with posterior uncertainty."""
    result = regression.linear_posterior(load_numeric_training(spark, data_dir, season))
    return save_report_and_get_rows(
        result, "bayesian_linear_posterior", season, output_dir
    )


def wide_network_forecast(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Score open offers with a wide network trained on last season, as an alternative forecast."""
    result = networks.wide_forecast(
        *load_numeric_and_open_offers(spark, data_dir, season)
    )
    return save_report_and_get_rows(result, "wide_network_forecast", season, output_dir)


def wide_network_history(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the wide network's learning curve, to check whether more epochs would help."""
    return networks.wide_training_history(
        load_numeric_training(spark, data_dir, season)
    )


def narrow_network_cross_validation(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the narrow six-flag network's best accuracy per fold in 5-fold cross-validation."""
    return networks.cross_validate_narrow(
        load_numeric_training(spark, data_dir, season)
    ).summary()


def model_family_comparison(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compare all model families and a constant baseline on the same holdout set."""
    sources = Sources.from_parquet(spark, data_dir, ENRICHED_TRAINING_TABLES)
    return compare_model_families(*training_with_geography(sources, season), season)
