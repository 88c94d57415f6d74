"""Test reports and audits against hand-computed results on a small dataset.

Three of the six families are in the cohort: 1 attended, 2 did not, and 3 attended and appears
twice because its school has a duplicate commute record. Family 4 received its offer after the
as-of date, 5 declined, and 6 never submitted an application.
"""

import math
from datetime import date, datetime

import pytest

from seatcast import queries
from seatcast.functions.channels import REFERRAL, UNTRACKED
from seatcast.models.trees import Leaf, Split, TreeEnsemble
from seatcast.sources.schemas import TABLES
from tests.building import Town
from tests.comparing import assert_same_rows

# The model predicts an attendance probability of 3/4 for first-choice offers and 1/4 otherwise.
LOG_ODDS = math.log(3)
MODEL = TreeEnsemble(
    ("commute_time", "accepted_first_rank"),
    0.0,
    (Split("accepted_first_rank", Leaf(-LOG_ODDS, 1), Leaf(LOG_ODDS, 1), threshold=0),),
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    town = Town().add(
        "sites", site_id="oak", site_name="Org Oak", site_code="OAK", pooled=True
    )
    town.add("tracts", boro_int=2, census_tract_int=7, lat=41.0, lon=-73.0)
    town.add("tracts", boro_int=3, census_tract_int=1, lat=0.0, lon=0.0)
    for minutes in ("40", "44"):
        town.add("commutes", site_code="OAK", time_walking_min=minutes)
    town.family(1, 5, child={"uniform_ordered_date": date(2023, 4, 5)})
    town.family(2, 4, child={"best_offer_rank": 2})
    oak_offer = {"site_id": "oak", "offer_date": date(2023, 4, 7)}
    town.family(3, 6, offer=oak_offer, application={"grade": "5"})
    town.family(4, 5, offer={"offer_date": date(2023, 4, 12)})
    town.family(5, child={"offer_status": "Declined"}).family(
        6, application={"status": "Draft"}
    )
    town.add(
        "staff_sheets", sheet="referral", record_key="N1", verified_parent="Verified"
    )
    town.add("contacts", contact_id="P1").add(
        "enrollee_info", enrollee_id=1, exit_reason_id=3
    )
    for checkin_time in (
        datetime(2023, 3, 31),
        datetime(2023, 4, 11, 23),
        datetime(2023, 4, 12),
        None,
    ):
        event = {
            "event_type": "Webinars",
            "status": "checkin_yes",
            "checked_in": checkin_time,
        }
        town.add("event_log", contact_ref="Contact:P1", **event)
    town.add("current_offers", application_id="B1", best_offer_rank=1)
    town.add("current_offers", application_id="B2", home_lat=41.0, home_lon=-73.0)
    town.add("current_offers", application_id="B3", best_offer_rank=1, grade="4")
    input_dir = town.write(tmp_path_factory.mktemp("town"))
    return lambda name, **options: queries.get_query_registry()[name](
        spark, input_dir, **options
    )


def test_cohort_funnel(report):
    stages = (
        "all",
        "accepted",
        "eligible",
        "linked",
        "offered",
        "in_cohort",
        "attended",
    )
    assert_same_rows(
        report("cohort_funnel"), zip(range(1, 8), stages, (6, 5, 4, 4, 3, 3, 2))
    )


def test_repeated_offer_audit(report):
    assert_same_rows(report("repeated_offer_audit"), [("S3", 2, 1, 1, 1, 2)])


def test_source_validation(report):
    actual = {
        name: tuple(counts) for name, *counts in report("source_validation").collect()
    }
    assert actual.keys() == TABLES.keys() and actual["applicants"] == (6, 0, 0, 0)
    assert (actual["contacts"], actual["enrollee_info"]) == (
        (13, 0, 1, 1),
        (7, 0, 1, 0),
    )


def test_commute_coverage(report):
    assert_same_rows(report("commute_coverage"), [("Org Elm", 3, 1, 0, 0, 2, 2, 18.0)])


def test_actual_yield_by_segment(report):
    expected = [
        ("all", "all", 3, 2, 2 / 3),
        ("accepted_school", "Org Elm", 2, 1, 0.5),
        ("accepted_school", "Org Oak", 1, 1, 1.0),
        ("grade", "K", 2, 1, 0.5),
        ("grade", "5", 1, 1, 1.0),
        ("utm_source_bucketing", REFERRAL, 1, 1, 1.0),
        ("utm_source_bucketing", UNTRACKED, 2, 1, 0.5),
    ]
    assert_same_rows(report("actual_yield_by_segment"), expected)


def test_engagement_lift(report):
    actual = {
        flag: tuple(stats) for flag, *stats in report("engagement_lift").collect()
    }
    assert (
        actual.pop("uniform_ordered")
        == actual.pop("virtual_event_attended")
        == (1, 2, 1, 0.5, 2)
    )
    assert list(actual.values()) == [(0, 3, None, 2 / 3, None)] * 5


def test_channel_conversion(report):
    expected = [(REFERRAL, 1, 1, 1, 1, 1.0), (UNTRACKED, 5, 4, 3, 2, 2 / 3)]
    assert_same_rows(report("channel_conversion"), expected)


def test_as_of_cohort_series(report):
    expected = [
        (date(2023, 3, 28), 0, 0, 0, None, None),
        (date(2023, 4, 4), 2, 1, 0, 0.5, 3.0),
        (date(2023, 4, 11), 3, 2, 1, 2 / 3, (10 + 10 + 4) / 3),
        (date(2023, 4, 18), 4, 3, 1, 0.75, (17 + 17 + 11 + 6) / 4),
    ]
    assert_same_rows(
        report("as_of_cohort_series", first=date(2023, 3, 28), weeks=4), expected
    )


def test_point_in_time_engagement(report):
    unengaged_rows = [
        (f"S{n}", date(2023, 4, day), 0, 0, 0, 0)
        for n, day in ((2, 1), (3, 7), (4, 12))
    ]
    expected = [("S1", date(2023, 4, 1), 1, 2, 1, 1), *unengaged_rows]
    assert_same_rows(report("point_in_time_engagement"), expected)


def test_tract_yield(report):
    empty_tract_stats = (0, 0, None, None)
    expected = [
        (1, 100, 4, 3, 0.75, 30.0, 2),
        (2, 7, *empty_tract_stats, 1),
        (3, 1, *empty_tract_stats, 0),
    ]
    assert_same_rows(report("tract_yield"), expected)


def test_predictor_drift(report):
    expected = [
        ("commute_time", "10", 2, 2, 0.5, 2 / 3, 0.5),
        ("commute_time", "30", 0, 1, 0.0, 1 / 3, None),
        ("commute_time", "40", 2, 0, 0.5, 0.0, 1.0),
        ("school", "Org Elm", 2, 3, 0.5, 1.0, 0.5),
        ("school", "Pooled MS", 2, 0, 0.5, 0.0, 1.0),
    ]
    drift_df = report("predictor_drift").filter(
        "predictor IN ('commute_time', 'school')"
    )
    assert_same_rows(drift_df, expected)


def test_feature_vectors(report):
    expected = [
        ("train", "S1", 1, [1, 0, 10, 1, 0, 18, 0]),
        ("train", "S2", 0, [1, 0, 10, 0, 0, 18, 0]),
        ("train", "S3", 1, [0, 1, 4, 1, 0, 40, 1]),
        ("train", "S3", 1, [0, 1, 4, 1, 0, 44, 1]),
        ("score", "B1", None, [1, 0, 6, 1, 0, 18, 0]),
        ("score", "B2", None, [1, 0, 6, 0, 0, 30, 0]),
        ("score", "B3", None, [2, 0, 6, 1, 0, 18, 1]),
    ]
    assert_same_rows(report("feature_vectors"), expected)
