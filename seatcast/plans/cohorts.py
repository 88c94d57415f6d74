"""The training cohort (last season's offers) and the scoring cohort (this season's offers)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.channels import is_quick_application
from seatcast.functions.columns import (
    days_since,
    fill_missing,
    occurred_on_or_before,
    concat_with_space,
    matches_any,
)
from seatcast.operators.joins import COPIES_PER_CHUNK, lookup_join, repeat_rows
from seatcast.plans.engagement import (
    EVENT_FEATURES,
    EVENT_ROW_COUNT_EXPR,
    application_engagement,
    engagement_patterns,
    with_checkin_override,
)
from seatcast.plans.families import max_join_fanout, with_channel, with_referrals
from seatcast.plans.geography import (
    GEOGRAPHY_TABLES,
    HOME_LATITUDE,
    HOME_LONGITUDE,
    Geography,
)
from seatcast.plans.offers import LABELLED_TABLES, is_first_choice, labelled_offers
from seatcast.session import run_concurrently
from seatcast.sources.catalog import Sources

TRAINING_TABLES = LABELLED_TABLES | {"staff_sheets", "event_log"}
ENRICHED_TRAINING_TABLES = TRAINING_TABLES | GEOGRAPHY_TABLES
ENRICHED_SCORING_TABLES = GEOGRAPHY_TABLES | {"current_offers"}

TRAINING_COLUMNS = {
    "first_offer_date": "date",
    "uniform_ordered_date": "date",
    "id": "string",
    HOME_LATITUDE: "double",
    HOME_LONGITUDE: "double",
    "grade": "string",
    "accepted_school": "string",
    "summer_intensive": "int",
    "yield": "int",
    "days_since_offer": "int",
    "uniform_ordered": "int",
    "accepted_first_rank": "int",
    "had_enrolled_sib": "int",
    "ell_status": "int",
    "homeless_status": "int",
    **dict.fromkeys(EVENT_FEATURES, "int"),
    "recruiter_full_name": "string",
    "utm_source_bucketing": "string",
}
TRAINING_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRAINING_COLUMNS.items()
)


def trainable_offers(
    labelled_df: DataFrame, engagement_df: DataFrame, sources: Sources, season: Season
) -> DataFrame:
    """Return the labelled offers eligible for training. Each row represents ``copies`` rows.

    Excludes the field team's quick applications, and early offers at late-opening or unknown
    schools. Events are not filtered by date, so they may include those after an as-of date.
    """
    name_lookup_df = with_referrals(engagement_df, sources["staff_sheets"])
    after_cutoff = F.col("first_offer_date") >= F.lit(season.late_opening_cutoff)

    offers_df = labelled_df.filter(after_cutoff | ~F.col("late_opening"))
    offers_df = lookup_join(offers_df, name_lookup_df, ["application_name"], "inner")
    offers_df = offers_df.filter(
        ~is_quick_application(F.col("referred"), F.col("recruiter_first"))
    )
    offers_df = with_channel(with_checkin_override(offers_df, sources), season)
    return offers_df.withColumns(
        {
            "id": F.col("applicant_id"),
            HOME_LATITUDE: fill_missing("home_lat", season.default_latitude),
            HOME_LONGITUDE: fill_missing("home_lon", season.default_longitude),
            "copies": F.expr(f"referral_lines * {EVENT_ROW_COUNT_EXPR}"),
        }
    )


def season_history(sources: Sources, season: Season) -> DataFrame:
    """Return all of last season's ``trainable_offers``."""
    labelled_df = labelled_offers(sources, season)
    engagement_df = engagement_patterns(sources, season)
    return trainable_offers(labelled_df, engagement_df, sources, season)


def offers_as_of(offers_df: DataFrame, as_of: date) -> DataFrame:
    """Filter to offers made on or before ``as_of`` and add the point-in-time features.

    The input can be the full season history or a cohort built for any later date.
    """
    return offers_df.filter(F.col("first_offer_date") <= F.lit(as_of)).withColumns(
        {
            "days_since_offer": days_since("first_offer_date", as_of),
            "uniform_ordered": occurred_on_or_before("uniform_ordered_date", as_of),
        }
    )


def training_table(sources: Sources, as_of: date, season: Season) -> DataFrame:
    """Return last season's accepted offers as of a date, with their features and label.

    Pre-aggregating event histories by application name and redistributing duplicate rows each
    cost a shuffle, so they are only planned when the measured join fan-out is high enough to need
    them. The output is the same either way.
    """
    max_fanout, labelled_df = run_concurrently(
        sources.spark,
        lambda: max_join_fanout(sources),
        lambda: labelled_offers(sources, season),
    )
    if max_fanout > COPIES_PER_CHUNK:
        engagement_df = engagement_patterns(sources, season)
    else:
        engagement_df = application_engagement(sources, season).withColumn(
            "histories", F.lit(1)
        )
    offers_df = offers_as_of(
        trainable_offers(labelled_df, engagement_df, sources, season), as_of
    )
    return repeat_rows(offers_df, F.col("copies"), ["id"], max_fanout).select(
        *TRAINING_COLUMNS
    )


def scoring_table(current_offers: DataFrame, season: Season) -> DataFrame:
    """Return this season's open offers as of the run date. Contact detail columns are null."""
    null_string = F.lit(None).cast("string")
    school = concat_with_space(F.lit(season.network_name), "site_short_name")
    contact_cols = (
        "address",
        "city__c",
        "zip_code__c",
        "gender__c",
        "how_did_you_hear_about_us__c",
    )
    return current_offers.filter("has_current_offer").select(
        null_string.alias("individual__c"),
        F.col("application_id").alias("round_app_id"),
        F.col("application_name").alias("round_app_name"),
        "application_date",
        school.alias("accepted_school"),
        "grade",
        fill_missing("home_lat", None).alias(HOME_LATITUDE),
        fill_missing("home_lon", None).alias(HOME_LONGITUDE),
        *(null_string.alias(name) for name in contact_cols),
        "parent_id",
        null_string.alias("parent_uuid"),
        F.col("priority_group").alias("preference_structure_verbiage"),
        F.col("best_offer_rank").alias("program_rank"),
        matches_any("grade", season.summer_grades).alias("summer_intensive"),
        days_since(F.lit(season.lottery_date), season.run_date).alias(
            "days_since_offer"
        ),
        is_first_choice().alias("accepted_first_rank"),
        matches_any("priority_group", season.sibling_priorities).alias(
            "had_enrolled_sib"
        ),
    )


def training_with_geography(
    sources: Sources, season: Season
) -> tuple[DataFrame, Geography]:
    """Build the training cohort and its geography lookups concurrently."""
    cohort, geography = run_concurrently(
        sources.spark,
        lambda: training_table(sources, season.as_of, season),
        lambda: Geography(sources, season),
    )
    return cohort, geography


def enriched_training_table(sources: Sources, season: Season) -> DataFrame:
    cohort, geography = training_with_geography(sources, season)
    return geography.enrich(cohort)


def enriched_scoring_table(sources: Sources, season: Season) -> DataFrame:
    return Geography(sources, season).enrich(
        scoring_table(sources["current_offers"], season)
    )


def enriched_cohorts(sources: Sources, season: Season) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring cohorts, enriched using shared geography lookups."""
    cohort, geography = training_with_geography(sources, season)
    open_offers_df = scoring_table(sources["current_offers"], season)
    return geography.enrich(cohort), geography.enrich(open_offers_df)
