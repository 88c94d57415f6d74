"""Tests for the cohort rules, using small datasets with hand-computed expected results."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from seatcast.config import SEASON
from seatcast.jobs.snapshots import export_snapshot, prepare_numeric_table
from seatcast.plans import attendance, cohorts, offers
from seatcast.plans.geography import Geography
from seatcast.session import materialize
from seatcast.sources.catalog import Sources
from seatcast.sources.csv_files import read_csv
from tests.building import make_edge_case_town, make_attendance_rows, table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return make_edge_case_town().sources(spark, tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="module")
def trained_on(town):
    return materialize(cohorts.training_table(town, SEASON.as_of, SEASON))


@pytest.fixture(scope="module")
def rows_by_child(trained_on):
    rows = trained_on.collect()
    return {row.id: [other for other in rows if other.id == row.id] for row in rows}


def test_training_table_matches_declared_schema(trained_on):
    assert trained_on.dtypes == list(cohorts.TRAINING_COLUMNS.items())


def test_cohort_includes_only_qualifying_students(rows_by_child):
    excluded = {
        4: "opened late",
        5: "unknown school",
        6: "too late",
        7: "no date",
        8: "not theirs",
    }
    assert set(rows_by_child) == {f"S{n}" for n in range(1, 15) if n not in excluded}


def test_unknown_school_is_included_from_cutoff_date(town):
    later_df = cohorts.training_table(town, date(2023, 5, 31), SEASON)
    actual_df = later_df.filter("id IN ('S4', 'S5', 'S6')").select(
        "id", "days_since_offer"
    )
    assert_same_rows(actual_df, [("S6", 30)])


def test_offers_as_of_matches_cohort_built_for_that_date(town, trained_on):
    later_df = cohorts.training_table(town, date(2023, 8, 1), SEASON)
    assert_same_rows(cohorts.offers_as_of(later_df, SEASON.as_of), trained_on)


def test_missing_coordinates_are_imputed_independently(rows_by_child):
    [row] = rows_by_child["S2"]
    assert (row.students_home__latitude__s, row.students_home__longitude__s) == (
        40.776676,
        -73.0,
    )


def test_paper_checkin_sets_flag_only_for_matched_parent(rows_by_child):
    [matched], [unmatched] = rows_by_child["S2"], rows_by_child["S12"]
    assert (matched.orientation_checkin, matched.total_orientation_rsvps) == (1, 0)
    assert unmatched.orientation_checkin == 0


def test_duplicate_lookup_keys_fan_out_joins(rows_by_child):
    n_pupil_ids = n_priorities = n_verified_rows = n_histories = n_paper_rows = 2
    expected = n_pupil_ids * n_priorities * n_verified_rows * n_histories * n_paper_rows
    channels = Counter(row.utm_source_bucketing for row in rows_by_child["S10"])
    assert channels == {"Parent Referral": expected}
    assert Counter(row["yield"] for row in rows_by_child["S10"]) == {0: 16, 1: 16}


def test_missing_commutes_are_imputed_for_trees_and_dropped_for_numeric_models(
    town, trained_on, tmp_path
):
    geography = Geography(town, SEASON)
    enriched_df = geography.enrich(trained_on).filter("id = 'S1'")
    assert sorted(row.commute_time for row in enriched_df.collect()) == [
        -1,
        0,
        0.5,
        7,
        30,
        30,
        120,
    ]

    snapshot = export_snapshot(trained_on, str(tmp_path), "training", SEASON)
    numeric_df = prepare_numeric_table(
        town.spark, snapshot, geography, str(tmp_path), SEASON
    )
    commute_times = [
        row.commute_time for row in numeric_df.filter("id = 'S1'").collect()
    ]
    assert sorted(commute_times) == [0, 0.5, 7, 30, 120]
    report_path = f"{tmp_path}/unreadable_grades_2023-04-11"
    assert_same_rows(
        read_csv(town.spark, report_path, "grade string, n_rows int"), [("5\n", 1)]
    )


def test_eligibility_verdict_uses_first_matching_rule(spark):
    cases = [
        ({"status": None, "archived": True}, "not_submitted"),
        ({"ineligibility_reason": "Duplicate", "record_type": None}, "ineligible"),
        ({"record_type": None}, "record_type"),
        ({"archived": None}, "archived"),
        ({"ineligibility_reason": "duplicate"}, "eligible"),
        ({}, "eligible"),
    ]
    applications_df = table(spark, "applications", [row for row, _ in cases])
    verdicts = offers.with_eligibility_verdict(applications_df, SEASON).collect()
    assert [row.verdict for row in verdicts] == [verdict for _, verdict in cases]
    assert offers.eligible_applications(applications_df, SEASON).count() == 2


def test_retained_enrollees_applies_attendance_and_enrollment_filters(spark):
    attendance_rows = [
        *make_attendance_rows(1, 4),
        *make_attendance_rows(2, 5),
        *make_attendance_rows(3, 5, attendance_status=None, excused=True),
        *make_attendance_rows(4, 5, in_session=None),
        *make_attendance_rows(5, 5, status_date=date(2023, 8, 13)),
        *make_attendance_rows(6, 1) * 5,
        *make_attendance_rows(7, 5),
        *make_attendance_rows(8, 5),
    ]
    enrollees = [{"enrollee_id": n} for n in (1, 2, 2, 3, 4, 5, 6)]
    enrollees += [
        {"enrollee_id": 7, "exit_reason_id": 78},
        {"enrollee_id": 7, "preregistered": "Yes"},
    ]
    rows_by_table = {"daily_status": attendance_rows, "enrollee_info": enrollees}
    sources = Sources(
        spark, {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    )
    assert_same_rows(
        attendance.retained_enrollees(sources, SEASON), [(2, 5), (3, 5), (6, 5)]
    )
    assert (
        attendance.retained_enrollees(sources, replace(SEASON, min_days=4)).count() == 4
    )


def test_milestone_date_and_load_time_are_ranked_independently(spark):
    rows = make_attendance_rows(1, 6)
    rows[0]["loaded_at"], rows[1]["loaded_at"] = datetime(2023, 9, 9), datetime(
        2023, 9, 1
    )
    actual_df = attendance.milestone_dates(table(spark, "daily_status", rows), SEASON)
    assert_same_rows(
        actual_df, [(1, date(2023, 8, 14), date(2023, 8, 18), datetime(2023, 9, 1), 6)]
    )
