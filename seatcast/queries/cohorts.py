"""Queries for the training and scoring cohorts and their intermediate datasets."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.jobs.snapshots import export_snapshot, prepare_numeric_table
from seatcast.plans import cohorts, offers
from seatcast.queries.support import (
    load_enriched_scoring,
    load_enriched_training,
    read_table,
)
from seatcast.session import new_work_dir
from seatcast.sources.catalog import Sources
from seatcast.sources.csv_files import read_csv
from seatcast.sources.stored_query import run_stored_query

OUTREACH_COHORT_SQL = (files(__package__) / "outreach_cohort.sql").read_text("utf-8")


def application_eligibility(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each application's cohort eligibility: 'eligible' or the first rule it fails."""
    return offers.with_eligibility_verdict(
        read_table(spark, data_dir, "applications"), season
    )


def first_offer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with the earliest offer date of its application."""
    offers_df = offers.with_first_offer_date(read_table(spark, data_dir, "offers"))
    return offers_df.select(
        "offer_id", "application_id", "offer_date", "first_offer_date"
    )


def accepted_best_offers(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the best offer's application and school per accepted applicant and enrollee ID."""
    sources = Sources.from_parquet(spark, data_dir, offers.OFFER_TABLES)
    enrollee_offers_df = offers.with_enrollee_ids(
        offers.best_offers(sources, season), sources["contacts"]
    )
    application_cols = ("application_id", "application_name", "parent_id", "grade")
    offer_cols = ("accepted_school", "best_offer_rank", "first_offer_date")
    return enrollee_offers_df.select(
        "applicant_id", "enrollee_id", *application_cols, *offer_cols
    )


def labelled_offers(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return accepted best offers with their outcome label and family flags."""
    sources = Sources.from_parquet(spark, data_dir, offers.LABELLED_TABLES)
    return offers.labelled_offers(sources, season).select(
        *("applicant_id", "enrollee_id", "priority_group", "application_id", "grade"),
        *("accepted_school", "first_offer_date", "yield", "accepted_first_rank"),
        *("had_enrolled_sib", "summer_intensive", "ell_status", "homeless_status"),
    )


def training_table(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return last season's labelled cohort as of 365 days before the run date."""
    sources = Sources.from_parquet(spark, data_dir, cohorts.TRAINING_TABLES)
    return cohorts.training_table(sources, season.as_of, season)


def scoring_table(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return this season's open offers as of the run date."""
    return cohorts.scoring_table(read_table(spark, data_dir, "current_offers"), season)


def enriched_training_table(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the training cohort with tract, commute and pooled school for tree model training."""
    return load_enriched_training(spark, data_dir, season)


def enriched_scoring_table(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return open offers with tract, commute and pooled school for tree model scoring."""
    return load_enriched_scoring(spark, data_dir, season)


def training_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the enriched training cohort as a CSV snapshot for the as-of date and read it back."""
    snapshot_dir = output_dir or new_work_dir(spark, "snapshots")
    cohort = load_enriched_training(spark, data_dir, season)
    path = export_snapshot(cohort, snapshot_dir, "enriched_training", season)
    return read_csv(spark, path, cohort.schema)


def numeric_model_table(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the null-free numeric table for regression and neural models from a cohort CSV."""
    snapshot_dir = output_dir or new_work_dir(spark, "snapshots")
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_TRAINING_TABLES)
    cohort, geography = cohorts.training_with_geography(sources, season)
    path = export_snapshot(cohort, snapshot_dir, "training", season)
    return prepare_numeric_table(spark, path, geography, snapshot_dir, season)


def stored_query_run(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    sql: str = OUTREACH_COHORT_SQL,
) -> DataFrame:
    """Run custom cohort SQL parameterized by the as-of date. Defaults to the outreach list."""
    sources = Sources.from_parquet(
        spark, data_dir, cohorts.TRAINING_TABLES | {"current_offers"}
    )
    return run_stored_query(sources, sql, season.as_of)
