"""Queries for model inputs: feature encodings, splits, folds and batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.config import SEASON, Season
from seatcast.jobs.recipes import (
    PRODUCTION,
    WIDE_CATEGORICAL_PREDICTORS,
    WIDE_NUMERIC_PREDICTORS,
)
from seatcast.operators import sampling
from seatcast.operators.encoding import Dictionary, to_dense_array
from seatcast.plans.cohorts import enriched_cohorts
from seatcast.plans.numeric import with_numeric_grades
from seatcast.plans.offers import OUTCOME_TABLES, applicant_outcomes
from seatcast.queries.support import (
    load_enriched_training,
    load_numeric_and_open_offers,
    read_table,
)
from seatcast.session import materialize
from seatcast.sources.catalog import Sources


def _read_applicant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants").select("applicant_id")


def category_vocabulary(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the category codes for grades, schools and channels in the training cohort."""
    cohort = load_enriched_training(spark, data_dir, season)
    return Dictionary.learn(
        cohort, ["scholar_grade", "school", "utm_source_bucketing"]
    ).table


def feature_vectors(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Encode both cohorts as production feature vectors using the training vocabulary."""
    training_df, scoring_df = enriched_cohorts(
        Sources.from_parquet(spark, data_dir), season
    )
    predictors = PRODUCTION.predictors
    categorical_cols = ("scholar_grade", "school")
    labelled_df = training_df.selectExpr(
        "'train' AS cohort", "id", "yield AS label", *predictors
    )
    train_inputs_df = materialize(labelled_df)
    score_inputs_df = scoring_df.selectExpr(
        "'score' AS cohort", "round_app_id AS id", *predictors
    )
    combined_df = train_inputs_df.unionByName(score_inputs_df, allowMissingColumns=True)
    encoded_df = Dictionary.learn(train_inputs_df, categorical_cols).with_codes(
        combined_df
    )
    features = F.array(*predictors).cast("array<double>")
    return encoded_df.select("cohort", "id", "label", features.alias("features"))


def one_hot_matrix(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Encode open offers as wide network inputs, with a one-hot indicator per training school."""
    numeric_df, open_offers = load_numeric_and_open_offers(spark, data_dir, season)
    school_encoder = Dictionary.learn(numeric_df, WIDE_CATEGORICAL_PREDICTORS)
    encoded_df = school_encoder.with_one_hot(
        with_numeric_grades(open_offers), WIDE_NUMERIC_PREDICTORS, "features"
    )
    return encoded_df.select(
        "round_app_id", "accepted_school", to_dense_array("features").alias("features")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Split applicants deterministically into training and test sets of exact size."""
    return sampling.holdout_split(
        _read_applicant_ids(spark, data_dir), "applicant_id", fraction, seed
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign accepted applicants to shuffled folds, stratified by ``yield``."""
    sources = Sources.from_parquet(spark, data_dir, OUTCOME_TABLES)
    outcomes = materialize(
        applicant_outcomes(sources, season).select("applicant_id", "yield")
    )
    return sampling.stratified_folds(outcomes, ["applicant_id"], "yield", folds, seed)


def repeated_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    repeats: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign applicants to folds for repeated k-fold validation, independently per repeat."""
    applicants = _read_applicant_ids(spark, data_dir)
    return sampling.repeated_folds(applicants, ["applicant_id"], folds, repeats, seed)


def shuffled_minibatches(
    spark: SparkSession, data_dir: str, size: int = 200, epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Assign applicants to training minibatches, reshuffling for each epoch."""
    applicants = _read_applicant_ids(spark, data_dir)
    batches = sampling.minibatches(applicants, ["applicant_id"], size, epochs, seed)
    return batches.select("epoch", "applicant_id", "batch_id")
