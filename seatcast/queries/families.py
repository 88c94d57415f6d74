"""Queries for family event engagement and marketing channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.plans import engagement, families
from seatcast.plans.offers import OFFER_TABLES
from seatcast.queries.support import read_table
from seatcast.sources.catalog import Sources


def parent_event_flags(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Aggregate registrations into flags and earliest timestamps per parent and event type."""
    return engagement.parent_event_flags(
        read_table(spark, data_dir, "event_log"), season
    )


def application_engagement(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each eligible application name with its parents' event history."""
    sources = Sources.from_parquet(spark, data_dir, ["applications", "event_log"])
    return engagement.application_engagement(sources, season)


def application_event_features(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Build event features for eligible applications, corrected by the paper check-in sheet."""
    sources = Sources.from_parquet(spark, data_dir, engagement.EVENT_FEATURE_TABLES)
    return engagement.application_event_features(sources, season)


def point_in_time_engagement(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count each family's check-ins available at forecast time and those that came later."""
    sources = Sources.from_parquet(spark, data_dir, OFFER_TABLES | {"event_log"})
    return engagement.checkin_timing(sources, season)


def approx_event_reach(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Approximate the distinct parent count per event type, by month and overall."""
    return engagement.event_reach(read_table(spark, data_dir, "event_log"), season)


def contact_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each contact's tracking tags to a marketing channel."""
    return families.contact_channels(read_table(spark, data_dir, "contacts"))


def application_channels(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Attribute each application to a channel by referral, recruiter or parent tracking tags."""
    sources = Sources.from_parquet(spark, data_dir, families.CHANNEL_TABLES)
    return families.application_channels(sources, season)
