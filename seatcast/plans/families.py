"""Family attributes and marketing channels from contacts and manually maintained staff sheets.

Duplicate sheet rows cause join fan-out. They are therefore aggregated to counts before any join,
and the duplicates are expanded once, at the end of the plan.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.channels import (
    application_channel,
    first_matching_rule_index,
    channel_for_rule,
)
from seatcast.functions.columns import concat_with_space
from seatcast.operators.joins import lookup_join, repeat_rows
from seatcast.sources.catalog import Sources

CHANNEL_TABLES = frozenset({"applicants", "contacts", "applications", "staff_sheets"})


def contact_channels(contacts: DataFrame) -> DataFrame:
    """Return each contact's channel. Long UTM tags are mapped to a rule index before the shuffle."""
    rules_df = contacts.select(
        "contact_id", first_matching_rule_index().alias("tag_rule")
    ).distinct()
    return rules_df.select(
        "contact_id", channel_for_rule(F.col("tag_rule")).alias("channel")
    )


def _match_tag_rules(contacts: DataFrame) -> DataFrame:
    """Return one ``tag_rule`` per contact. Spark prunes the tag columns if the channel is unused."""
    by_parent = contacts.groupBy(F.col("contact_id").alias("parent_id"))
    return by_parent.agg(F.min(first_matching_rule_index()).alias("tag_rule"))


def with_parent_records(df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``tag_rule`` and the paper check-in count (``checkin_lines``) for parents in contacts."""
    checkin_counts_df = (
        sources["staff_sheets"]
        .filter("sheet = 'checkin'")
        .groupBy(F.col("record_key").alias("parent_id"))
        .agg(F.count("*").alias("checkin_lines"))
    )
    parents_df = _match_tag_rules(sources["contacts"]).join(
        checkin_counts_df, "parent_id", "left"
    )
    return lookup_join(df, parents_df, ["parent_id"])


def max_join_fanout(sources: Sources) -> int:
    """Return an upper bound on fan-out from shared application names and duplicate sheet rows."""
    sheets_df = sources["staff_sheets"].select("sheet", "record_key").dropna()
    names_df = sources["applications"].select(F.lit(None), "application_name")
    keys_df = sheets_df.filter("sheet IN ('referral', 'checkin')").union(names_df)
    counts_df = keys_df.groupBy("sheet", "record_key").count()
    return math.prod(
        max_count for _, max_count in counts_df.groupBy("sheet").max("count").collect()
    )


def with_referrals(df: DataFrame, staff_sheets: DataFrame) -> DataFrame:
    """Join referrals on application name, producing one row per distinct ``referred`` value.

    ``referral_lines`` is the number of matching sheet rows, or 1 if there are none.
    """
    referrals_df = (
        staff_sheets.filter("sheet = 'referral'")
        .selectExpr(
            "record_key AS application_name",
            "verified_parent <=> 'Verified' AS referred",
        )
        .groupBy("application_name", "referred")
        .agg(F.count("*").alias("referral_lines"))
    )
    return df.join(referrals_df, "application_name", "left").fillna(
        {"referral_lines": 1}
    )


def with_channel(df: DataFrame, season: Season) -> DataFrame:
    """Add the recruiter's full name and the channel. Requires ``referred`` and ``tag_rule``."""
    referred = F.col("referred")
    first_name = F.col("recruiter_first")
    full_name = concat_with_space(first_name, "recruiter_last")
    utm_channel = channel_for_rule(F.col("tag_rule"))
    channel = application_channel(
        referred, first_name, full_name, utm_channel, season.recruiters
    )
    return df.withColumns(
        {"recruiter_full_name": full_name, "utm_source_bucketing": channel}
    )


def attributed_applications(sources: Sources, season: Season) -> DataFrame:
    """Return all applications with their channel. Each row represents ``referral_lines`` rows."""
    applicants_df = sources["applicants"].select(
        "applicant_id", "recruiter_first", "recruiter_last"
    )
    recruited_df = applicants_df.filter("recruiter_first IS NOT NULL")
    applications_df = sources["applications"].join(recruited_df, "applicant_id", "left")
    joined_df = with_referrals(applications_df, sources["staff_sheets"])
    tagged_df = sources["contacts"].filter(
        "coalesce(utm_source, utm_medium, utm_campaign) IS NOT NULL"
    )
    return with_channel(
        lookup_join(joined_df, _match_tag_rules(tagged_df), ["parent_id"]), season
    )


def application_channels(sources: Sources, season: Season) -> DataFrame:
    """Return each application's channel, repeated for each matching referral sheet row."""
    attributed_df = attributed_applications(sources, season)
    return repeat_rows(
        attributed_df, F.col("referral_lines"), ["application_id"]
    ).select("application_id", "recruiter_full_name", "utm_source_bucketing")
