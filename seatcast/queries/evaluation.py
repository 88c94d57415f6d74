"""Queries that backtest saved models against last season's outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.config import SEASON, Season
from seatcast.functions.scores import predicted_class
from seatcast.jobs.boosted import staged_metrics, tree_count_range
from seatcast.models.saved import SCORECARD, STUMPS, Scorecard
from seatcast.models.trees import TreeEnsemble
from seatcast.operators import metrics
from seatcast.operators.joins import fill_missing_groups
from seatcast.plans.offers import OUTCOME_TABLES, applicant_outcomes
from seatcast.queries.support import load_enriched_training
from seatcast.session import materialize
from seatcast.sources.catalog import Sources


def frozen_model_staged_metrics(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    model: TreeEnsemble = STUMPS,
) -> DataFrame:
    """Compute a saved model's AUC, error and log loss on last season after each added tree."""
    metrics_df = staged_metrics(load_enriched_training(spark, data_dir, season), model)
    all_stages_df = fill_missing_groups(
        metrics_df, tree_count_range(spark, model), ["n_rows"]
    )
    return all_stages_df.select("n_trees", "n_rows", "auc", "error", "log_loss")


def scorecard_outcomes(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    scorecard: Scorecard = SCORECARD,
) -> DataFrame:
    """Return each accepted applicant's scorecard probability, outcome and language segment."""
    outcomes = applicant_outcomes(
        Sources.from_parquet(spark, data_dir, OUTCOME_TABLES), season
    )
    segment = F.expr("if(ell = 'Yes', 'ell', 'other') AS segment")
    score = scorecard.probability(season).alias("score")
    scored_df = outcomes.select("applicant_id", segment, "yield", score)
    return scored_df.withColumn("predicted", predicted_class(F.col("score")))


def _outcomes_by_segment(
    spark: SparkSession, data_dir: str, season: Season
) -> DataFrame:
    return metrics.with_overall_segment(
        scorecard_outcomes(spark, data_dir, season), "segment"
    )


def prediction_summary(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Summarize the scorecard's score range and expected versus actual attendance."""
    return metrics.prediction_summary(
        _outcomes_by_segment(spark, data_dir, season), "score", ["segment"]
    )


def score_losses(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compute the scorecard's accuracy, error, cross-entropy and squared error."""
    return metrics.losses(
        _outcomes_by_segment(spark, data_dir, season), "score", ["segment"]
    )


def roc_auc(spark: SparkSession, data_dir: str, season: Season = SEASON) -> DataFrame:
    """Compute the scorecard's exact ROC AUC, overall and per segment."""
    metrics_df = metrics.evaluate(
        _outcomes_by_segment(spark, data_dir, season), "score", ["segment"]
    )
    return metrics_df.select("segment", "n_positive", "n_negative", "auc")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Approximate the ROC AUC with guaranteed bounds, for datasets too large to sort."""
    scores = scorecard_outcomes(spark, data_dir, season).select(
        "segment", "yield", "score"
    )
    segmented_df = metrics.with_overall_segment(materialize(scores), "segment")
    return metrics.bounded_auc(segmented_df, "score", ["segment"])


def confusion_matrix(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count applicants by actual and scorecard-predicted attendance."""
    return metrics.confusion_matrix(
        scorecard_outcomes(spark, data_dir, season), "score"
    )


def classification_report(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compute the scorecard's per-class precision, recall and F1, with accuracy and averages."""
    return metrics.classification_report(
        scorecard_outcomes(spark, data_dir, season), "score"
    )


def score_density(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Estimate the smoothed density of the scorecard's probabilities for plotting."""
    scores = materialize(scorecard_outcomes(spark, data_dir, season).select("score"))
    return metrics.score_density(scores, "score")


def threshold_sweep(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compute true and false positives at each threshold, to help target family outreach."""
    return metrics.threshold_sweep(scorecard_outcomes(spark, data_dir, season), "score")


def band_calibration(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compare predicted and observed attendance rates in each probability band."""
    return metrics.band_calibration(
        scorecard_outcomes(spark, data_dir, season), "score"
    )
