"""Join last season's applicants to their accepted best offers and label the outcomes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import to_flag, matches_any
from seatcast.plans.attendance import ATTENDANCE_TABLES, with_outcome
from seatcast.sources.catalog import Sources

OFFER_TABLES = frozenset({"applicants", "contacts", "applications", "offers", "sites"})
LABELLED_TABLES = OFFER_TABLES | ATTENDANCE_TABLES
OUTCOME_TABLES = ATTENDANCE_TABLES | {"applicants", "contacts"}


def is_accepted() -> Column:
    return F.expr("offer_status = 'Accepted' AND archived = false")


def is_first_choice() -> Column:
    return to_flag(F.col("best_offer_rank") == 1)


def _eligibility_rules(season: Season) -> dict[str, Column]:
    """Return the eligibility predicates in evaluation order, keyed by failure reason."""
    reason = F.col("ineligibility_reason")
    return {
        "not_submitted": F.col("status") == "Submitted",
        "ineligible": reason.isNull() | ~reason.isin(*season.ineligible_reasons),
        "record_type": F.col("record_type") != season.excluded_record_type,
        "archived": ~F.col("archived"),
    }


def with_eligibility_verdict(applications: DataFrame, season: Season) -> DataFrame:
    """Return a ``verdict`` per application: the first rule it fails, or 'eligible'."""
    verdict = F.lit("eligible")
    for failure_reason, predicate in reversed(_eligibility_rules(season).items()):
        verdict = F.when(predicate, verdict).otherwise(failure_reason)
    return applications.select(
        "application_id", "applicant_id", verdict.alias("verdict")
    )


def is_eligible(season: Season) -> Column:
    return reduce(operator.and_, _eligibility_rules(season).values())


def eligible_applications(applications: DataFrame, season: Season) -> DataFrame:
    return applications.filter(is_eligible(season)).select(
        "application_id", "application_name", "applicant_id", "parent_id", "grade"
    )


def offer_totals(offers: DataFrame) -> DataFrame:
    """Aggregate the earliest offer date and ranked and offered school counts per application."""
    return offers.groupBy("application_id").agg(
        F.min("offer_date").alias("first_offer_date"),
        F.count("*").alias("n_ranked"),
        F.count("offer_date").alias("n_offered"),
    )


def with_first_offer_date(offers: DataFrame) -> DataFrame:
    """Add the application's earliest offer date to each offer, treating null IDs as one group.

    Uses an aggregate and join because a window would sort all rows of a skewed key in one task.
    """
    first_dates_df = offer_totals(offers).selectExpr(
        "application_id AS _application", "first_offer_date"
    )
    return offers.join(first_dates_df, F.expr("application_id <=> _application")).drop(
        "_application"
    )


def best_offers(sources: Sources, season: Season) -> DataFrame:
    """Return one row per accepted applicant whose best offer is on their own eligible application.

    ``choices`` holds the application's distinct (rank, lottery priority) pairs.
    """
    offers = sources["offers"]
    schools = sources["sites"].select(
        "site_id",
        F.col("site_name").alias("accepted_school"),
        F.max("late_opening")
        .over(Window.partitionBy("site_name"))
        .alias("late_opening"),
    )
    offer_keys_df = offers.selectExpr(
        "offer_id AS best_offer_id", "application_id", "site_id"
    )
    eligible_df = eligible_applications(sources["applications"], season)
    offer_summary_df = offers.groupBy("application_id").agg(
        F.min("offer_date").alias("first_offer_date"),
        F.collect_set(F.struct("program_rank", "priority_group")).alias("choices"),
    )
    applications_df = eligible_df.join(offer_summary_df, "application_id")
    return (
        sources["applicants"]
        .filter(is_accepted())
        .join(offer_keys_df, "best_offer_id")
        .join(applications_df, ["application_id", "applicant_id"])
        .join(schools, "site_id", "left")
    )


def with_enrollee_ids(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each row to every distinct ``enrollee_id`` (including null) in its contact records."""
    enrollee_ids_df = contacts.select("applicant_id", "enrollee_id").distinct()
    return df.join(enrollee_ids_df, "applicant_id")


def filter_with_contact(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep rows whose applicant has a contact record, without introducing duplicates."""
    return df.join(contacts.select("applicant_id").distinct(), "applicant_id")


def labelled_offers(sources: Sources, season: Season) -> DataFrame:
    """Return best offers per enrollee ID and lottery priority, with outcome and family flags."""
    priorities = F.expr(
        "filter(choices, own -> own.program_rank = best_offer_rank).priority_group"
    )
    offers = best_offers(sources, season).withColumn(
        "priority_group", F.explode_outer(priorities)
    )
    enrollee_offers_df = with_enrollee_ids(offers.drop("choices"), sources["contacts"])
    return with_outcome(enrollee_offers_df, sources, season).withColumns(
        {
            "accepted_first_rank": is_first_choice(),
            "had_enrolled_sib": matches_any(
                "priority_group", season.sibling_priorities
            ),
            "summer_intensive": matches_any("grade", season.last_summer_grades),
            "ell_status": to_flag(F.col("ell") == "Yes"),
            "homeless_status": to_flag(F.col("homeless")),
        }
    )


def applicant_outcomes(sources: Sources, season: Season) -> DataFrame:
    """Return accepted applicants, with ``yield`` = 1 if they attended under any enrollee ID."""
    enrollee_ids_df = sources["contacts"].select("applicant_id", "enrollee_id").dropna()
    by_applicant = with_outcome(enrollee_ids_df, sources, season).groupBy(
        "applicant_id"
    )
    outcomes = by_applicant.agg(F.max("yield").alias("yield"))
    accepted_df = sources["applicants"].filter(is_accepted())
    return accepted_df.join(outcomes, "applicant_id", "left").fillna({"yield": 0})
