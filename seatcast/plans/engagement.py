"""Engagement features from each family's event participation before school started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import to_flag
from seatcast.functions.events import (
    IN_PERSON,
    VIRTUAL,
    event_bucket,
    event_contact_id,
    event_signals,
    is_checkin,
)
from seatcast.operators.joins import lookup_join, repeat_rows
from seatcast.operators.metrics import with_overall_segment
from seatcast.plans.families import max_join_fanout, with_parent_records
from seatcast.plans.offers import (
    best_offers,
    eligible_applications,
    filter_with_contact,
)
from seatcast.session import materialize
from seatcast.sources.catalog import Sources

EVENT_FEATURE_TABLES = frozenset(
    {"contacts", "applications", "staff_sheets", "event_log"}
)

# How each signal is aggregated across registrations: max for flags, min for timestamps.
SIGNAL_AGGREGATIONS = {
    "rsvp": "max",
    "attended": "max",
    "orientation_checkin": "max",
    "orientation_check_in_time": "min",
    "orientation_rsvp": "max",
    "orientation_rsvp_date": "min",
    "community_support_day": "max",
    "new_family_day": "max",
}

EVENT_FEATURES = (
    "orientation_rsvp",
    "total_orientation_rsvps",
    "orientation_checkin",
    "virtual_event_attended",
    "in_person_event_attended",
    "new_family_day",
    "community_support_day",
)

# Number of event feature rows represented by one flag pattern.
EVENT_ROW_COUNT_EXPR = "histories * coalesce(checkin_lines, 1)"


def _with_event_signals(event_log: DataFrame, season: Season) -> DataFrame:
    key_cols = {"event_parent_id": event_contact_id(), "bucket": event_bucket(season)}
    return event_log.withColumns({**key_cols, **event_signals(season)})


def _aggregate_signals(*signals: str) -> list[Column]:
    return [
        F.expr(f"{SIGNAL_AGGREGATIONS[name]}({name}) AS {name}") for name in signals
    ]


def parent_event_flags(event_log: DataFrame, season: Season) -> DataFrame:
    """Aggregate event flags and earliest timestamps per parent and event type."""
    grouped = _with_event_signals(event_log, season).groupBy(
        "event_parent_id", "bucket"
    )
    return grouped.agg(*_aggregate_signals(*SIGNAL_AGGREGATIONS))


def application_engagement(sources: Sources, season: Season) -> DataFrame:
    """Join each eligible application name to the event history of each parent who uses it."""
    virtual = to_flag(F.col("bucket") == VIRTUAL)
    in_person = to_flag(F.col("bucket") == IN_PERSON)
    history_df = (
        _with_event_signals(sources["event_log"], season)
        .groupBy("event_parent_id")
        .agg(
            *_aggregate_signals("orientation_rsvp", "orientation_rsvp_date"),
            *_aggregate_signals("orientation_checkin", "orientation_check_in_time"),
            *_aggregate_signals("community_support_day", "new_family_day"),
            F.max(virtual * F.col("attended")).alias("virtual_event_attended"),
            F.max(in_person * F.col("rsvp")).alias("in_person_event_rsvp"),
            F.max(in_person * F.col("attended")).alias("in_person_event_attended"),
        )
    )
    parent_lookup_df = history_df.selectExpr("*", "event_parent_id AS parent_id")
    eligible_df = eligible_applications(sources["applications"], season)
    # Rows within a group have identical signals. Deduplicate with an aggregate rather than
    # distinct() so that Spark can prune unused signal columns.
    agg_exprs = (
        F.expr(f"coalesce(max({name}), {0 if dtype == 'int' else 'NULL'}) AS {name}")
        for name, dtype in history_df.drop("event_parent_id").dtypes
    )
    joined_df = lookup_join(eligible_df, parent_lookup_df, ["parent_id"])
    return joined_df.groupBy("application_name", "event_parent_id").agg(*agg_exprs)


def engagement_patterns(sources: Sources, season: Season) -> DataFrame:
    """Count event ``histories`` per application name and combination of flags (``pattern``).

    The rows per name are bounded by the number of patterns, however many parents share the name.
    """
    flag_cols = [name for name in EVENT_FEATURES if name != "total_orientation_rsvps"]
    grouped = application_engagement(sources, season).groupBy(
        "application_name", *flag_cols
    )
    return grouped.agg(
        F.concat(*flag_cols).alias("pattern"), F.count("*").alias("histories")
    )


def with_checkin_override(df: DataFrame, sources: Sources) -> DataFrame:
    """Set the check-in flag for parents with a paper check-in. RSVPs use only the event log."""
    return with_parent_records(df, sources).withColumns(
        {
            "total_orientation_rsvps": F.greatest(
                "orientation_rsvp", "orientation_checkin"
            ),
            "orientation_checkin": F.expr(
                "if(checkin_lines > 0, 1, orientation_checkin)"
            ),
        }
    )


def application_event_features(sources: Sources, season: Season) -> DataFrame:
    """Return one row per eligible application, event history under its name, and paper check-in."""
    eligible_df = eligible_applications(sources["applications"], season)
    patterns_df = engagement_patterns(sources, season)
    joined_df = lookup_join(eligible_df, patterns_df, ["application_name"], "inner")
    features_df = with_checkin_override(joined_df, sources)
    copies = F.expr(EVENT_ROW_COUNT_EXPR)
    expanded_df = repeat_rows(
        features_df, copies, ["application_id"], max_join_fanout(sources)
    )
    return expanded_df.select("application_id", *EVENT_FEATURES)


def checkin_timing(sources: Sources, season: Season) -> DataFrame:
    """Count each accepted applicant's family check-ins relative to the offer and as-of dates.

    Both sides are reduced to one row per parent and day before the join. Fan-out is therefore
    bounded by the number of dates, even for a hot key such as a front desk recorded as the parent
    of many families.
    """
    linked_df = filter_with_contact(best_offers(sources, season), sources["contacts"])
    # A struct join key is never null, so applicants without an offer date still match.
    family_key = F.struct("parent_id", "first_offer_date").alias("family")
    applicants_df = materialize(linked_df.select("applicant_id", family_key))
    daily_checkins_df = (
        sources["event_log"]
        .filter(is_checkin())
        .groupBy(
            event_contact_id().alias("parent_id"), F.expr("date(checked_in) AS day")
        )
        .count()
    )
    day, as_of = F.col("day"), F.lit(season.as_of)
    periods = {
        "n_before_offer": day < F.col("first_offer_date"),
        "n_known": day <= as_of,
        "n_later": day > as_of,
        "n_undated": day.isNull(),
    }
    counts_df = (
        applicants_df.select("family", "family.*")
        .distinct()
        .join(daily_checkins_df, "parent_id")
        .groupBy("family")
        .agg(
            *(
                F.sum(F.col("count") * to_flag(cond)).alias(name)
                for name, cond in periods.items()
            )
        )
    )
    timing_df = lookup_join(applicants_df, counts_df, ["family"]).fillna(
        0, list(periods)
    )
    return timing_df.select("applicant_id", "family.first_offer_date", *periods)


def event_reach(event_log: DataFrame, season: Season) -> DataFrame:
    """Count check-ins and approximate distinct parents per event type, by month and for 'all'.

    Fixed-size monthly theta sketches are merged into the season total, so parent ids are never
    shuffled. A sketch is exact up to 2^15 parents, with a standard error of about 0.6% above that.
    """
    month = F.trunc("checked_in", "month")
    monthly_df = (
        event_log.filter(
            is_checkin() & F.col("checked_in").isNotNull() & (event_contact_id() != "")
        )
        .groupBy(event_bucket(season).alias("bucket"), month.alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(event_contact_id(), 15).alias("parents"),
        )
        .withColumn("month", F.date_format("month", "yyyy-MM"))
    )
    approx_parents = F.theta_sketch_estimate(F.theta_union_agg("parents", 15))
    return (
        with_overall_segment(monthly_df, "month")
        .groupBy("bucket", "month")
        .agg(F.sum("n").alias("n_checkins"), approx_parents.alias("approx_parents"))
    )
