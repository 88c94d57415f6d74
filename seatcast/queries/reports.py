"""Queries for last season's yield reports and data quality audits of the model inputs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.jobs.recipes import PRODUCTION
from seatcast.plans import audits, cohorts, numeric, reports
from seatcast.plans.geography import Geography
from seatcast.plans.offers import LABELLED_TABLES
from seatcast.queries.cohorts import training_table
from seatcast.sources.catalog import Sources

ENGAGEMENT_STEPS = (
    "uniform_ordered",
    "orientation_rsvp",
    "orientation_checkin",
    "virtual_event_attended",
    "in_person_event_attended",
    "new_family_day",
    "community_support_day",
)


def first_choice_yield(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compare the yield of first-choice offers with that of all other offers."""
    sources = Sources.from_parquet(spark, data_dir, LABELLED_TABLES)
    return reports.first_choice_yield(sources, season)


def actual_yield_by_segment(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Aggregate last season's offers and yield, overall and by school, grade and channel."""
    dimensions = ("accepted_school", "grade", "utm_source_bucketing")
    return reports.yield_by_segment(training_table(spark, data_dir, season), dimensions)


def engagement_lift(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compare the yield of families who did and did not complete each engagement step."""
    return reports.engagement_lift(
        training_table(spark, data_dir, season), ENGAGEMENT_STEPS
    )


def channel_conversion(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compute each marketing channel's conversion funnel: eligible, accepted, attended."""
    sources = Sources.from_parquet(spark, data_dir, LABELLED_TABLES | {"staff_sheets"})
    return reports.channel_conversion(sources, season)


def as_of_cohort_series(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    first: date = date(2023, 3, 7),
    weeks: int = 23,
) -> DataFrame:
    """Summarize the point-in-time training cohort for each week of last season."""
    sources = Sources.from_parquet(spark, data_dir, cohorts.TRAINING_TABLES)
    dates = [first + timedelta(weeks=week) for week in range(weeks)]
    return reports.cohort_series(cohorts.season_history(sources, season), dates)


def tract_yield(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Aggregate last season's yield and this season's open offers per census tract."""
    sources = Sources.from_parquet(spark, data_dir)
    return reports.tract_yield(
        *cohorts.enriched_cohorts(sources, season), sources["tracts"]
    )


def predictor_drift(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compare each predictor's distribution between the training cohort and open offers."""
    cohort_dfs = cohorts.enriched_cohorts(Sources.from_parquet(spark, data_dir), season)
    return reports.predictor_drift(*cohort_dfs, PRODUCTION.predictors)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sources for missing keys, duplicate keys and duplicate rows; fail on a bad schema."""
    return audits.audit_sources(Sources.from_parquet(spark, data_dir))


def cohort_funnel(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count the applicants remaining after each training cohort filter."""
    sources = Sources.from_parquet(spark, data_dir, cohorts.TRAINING_TABLES)
    return audits.cohort_funnel(sources, season)


def repeated_offer_audit(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Find applicants duplicated in the training cohort and the joins that cause the fan-out."""
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_TRAINING_TABLES)
    return audits.audit_duplicate_offers(sources, Geography(sources, season), season)


def unreadable_grades(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count unparseable grades in the training cohort. The numeric models drop these rows."""
    return numeric.count_unparseable_grades(training_table(spark, data_dir, season))


def commute_coverage(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count open offers with a measured versus default commute time per school."""
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_SCORING_TABLES)
    open_offers = cohorts.scoring_table(sources["current_offers"], season)
    return audits.commute_coverage(open_offers, Geography(sources, season), season)
