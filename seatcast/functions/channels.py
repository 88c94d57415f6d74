"""Ordered rules for marketing channel attribution from UTM tags, recruiters and referrals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.functions.columns import collection_literal, quoted

REFERRAL = "Parent Referral"
QUICK_APP = "Field Team Quick App"
FULL_APP = "Field Team Full App"
EVENT_LINK = "Field Team Event Link"
UNTRACKED = "Organic / No Tracking"


@dataclass(frozen=True)
class TagRule:
    """A UTM rule that matches when all of its specified conditions hold.

    Comparisons are case-sensitive, and null never matches.
    """

    channel: str
    source: Sequence[str] = ()
    medium: Sequence[str] = ()
    campaign: Sequence[str] = ()
    campaign_has: str | None = None


# Maps known UTM tags to channels. The first match wins.
TAG_RULES = (
    TagRule(FULL_APP, medium=["recruiter"]),
    TagRule(
        FULL_APP, ["scholar_recruitment"], ["print", "adpartnereblasts", "MommyPoppins"]
    ),
    TagRule(
        EVENT_LINK,
        ["scholar_recruitment"],
        ["in_person_tours", "in_person_tour", "open_house", "virtual_info_sessions"],
    ),
    TagRule(EVENT_LINK, ["schoar_recruitment"]),
    TagRule(EVENT_LINK, ["scholar-recruitment"], ["eztext"]),
    TagRule(EVENT_LINK, ["school_tours"], ["tour_brochure"]),
    TagRule("Email/SMS", ["braze", "emma"]),
    TagRule("Email/SMS", medium=["email"]),
    TagRule("Email/SMS", campaign_has="sms"),
    TagRule("Email/SMS", campaign=["email"]),
    TagRule("Bing Branded Search", ["bing"], ["cpc"]),
    TagRule("Paid Meta", ["FM_FB_IG"]),
    TagRule("Niche", ["niche"]),
    TagRule("Great Schools", ["GreatSchools"]),
    TagRule("Offline", ["offline"]),
    TagRule("Organic Social", medium=["social", "organic-social"]),
    TagRule(REFERRAL, ["parent_referral_program"]),
    TagRule(REFERRAL, ["Bitly"], ["Referral"]),
    TagRule("Tatari", ["tatari_streaming"]),
    TagRule("Thesis", ["thesis"]),
    TagRule("TikTok", ["FM_TIKTOK"]),
    TagRule("Website", ["faq-page", "app-dashboard"]),
    TagRule("Google Branded Search", ["google"], ["cpc"], ["Brand"]),
    TagRule("Google Branded Search", ["google"], ["cpc"], campaign_has="|Brand|"),
    TagRule("Google Non Brand Search", ["google"], ["cpc"], campaign_has="|NB|"),
    TagRule(
        "Google Performance Max", ["google"], ["cpc"], campaign_has="|PerformanceMax|"
    ),
    TagRule("Google Discovery", ["google"], ["cpc"], campaign_has="|Discovery|"),
    TagRule("Google Video - YouTube", ["google"], ["cpc"], campaign_has="|Video|"),
    TagRule("Google Non Brand Search", ["google"], ["cpc"]),
)


def _rule_to_sql(rule: TagRule) -> str:
    tag_values = {
        "utm_source": rule.source,
        "utm_medium": rule.medium,
        "utm_campaign": rule.campaign,
    }
    predicates = [
        f"{tag} IN ({', '.join(map(quoted, values))})"
        for tag, values in tag_values.items()
        if values
    ]
    if rule.campaign_has:
        predicates.append(f"contains(utm_campaign, {quoted(rule.campaign_has)})")
    return " AND ".join(predicates)


def first_matching_rule_index(rules: Sequence[TagRule] = TAG_RULES) -> Column:
    """Return the index of the first rule matching a contact's UTM tags, or null if none match."""
    when_clauses = (
        f"WHEN {_rule_to_sql(rule)} THEN {index}" for index, rule in enumerate(rules)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def channel_for_rule(
    rule_index: Column, rules: Sequence[TagRule] = TAG_RULES
) -> Column:
    """Return the channel for the rule at ``rule_index``, defaulting to ``UNTRACKED``."""
    channels = collection_literal([rule.channel for rule in rules], "array<string>")
    return F.coalesce(F.get(channels, rule_index), F.lit(UNTRACKED))


def is_quick_application(is_referred: Column, first_name: Column) -> Column:
    """Check for a short-form field team application with no verified referral. Never null."""
    return F.lower(first_name).contains("quick").eqNullSafe(
        True
    ) & ~is_referred.eqNullSafe(True)


def application_channel(
    is_referred: Column,
    first_name: Column,
    full_name: Column,
    utm_channel: Column,
    recruiters: Sequence[str],
) -> Column:
    """Return the channel by precedence: verified referral, recruiter name, then ``utm_channel``."""
    return (
        F.when(is_referred, REFERRAL)
        .when(is_quick_application(is_referred, first_name), QUICK_APP)
        .when(full_name.isin(*recruiters), FULL_APP)
        .otherwise(utm_channel)
    )
