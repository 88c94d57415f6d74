"""Test row-level column expressions against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.functions import channels, columns, events, scores
from seatcast.functions.channels import TagRule
from tests.building import table

INFINITY = math.inf


@pytest.fixture
def check(spark):
    def assert_expression_results(data_type: str, expression, cases: dict):
        df = spark.createDataFrame([(value,) for value in cases], f"v {data_type}")
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return assert_expression_results


def test_coerce_numeric_parses_only_plain_numbers(check):
    valid = {"+18": 18, ".5": 0.5, "7.": 7, "1.5e1": 15, " \t-1\n": -1}
    invalid = [
        "NaN",
        "Infinity",
        "12d",
        "12,5",
        "",
        ".",
        "1e",
        "0x10",
        "١٢",
        " 5",
        "1 2",
        None,
    ]
    check("string", columns.coerce_numeric("v"), valid | dict.fromkeys(invalid))


def test_id_is_extracted_after_first_colon(check):
    cases = {
        "a:b:c": "b:c",
        "abc": "abc",
        "a:": "",
        None: None,
        "x:" + "é" * 60: "é" * 50,
    }
    check("string", columns.id_after_delimiter("v"), cases)


def test_ordinal_grade_is_null_for_invalid_grades(check):
    invalid = dict.fromkeys(["k", "5 ", "5\n", "PK", "100", "-1", "٥", "", None])
    check(
        "string",
        columns.ordinal_grade("v"),
        {"K": 0, "7": 7, "07": 7, "10": 10} | invalid,
    )


def test_flags_require_exact_match_and_are_never_null(check):
    check(
        "string",
        columns.matches_any("v", ["5", "6"]),
        {"5": 1, "15": 0, "5 ": 0, None: 0},
    )
    date_cases = {date(2023, 4, 11): 1, date(2023, 4, 12): 0, None: 0}
    check("date", columns.occurred_on_or_before("v", date(2023, 4, 11)), date_cases)


def test_outliers_are_replaced_rather_than_clamped(check):
    cases = {120.0: 120, 120.1: 30, -1.0: -1, None: None}
    check("double", columns.replace_outliers(F.col("v"), 120, 30), cases)
    check("double", columns.fill_missing("v", 30), {math.nan: 30, None: 30, 0.0: 0})


def test_log_powers_of_zero_are_infinite(check):
    cases = {0.0: [-INFINITY, INFINITY, -INFINITY], math.e: [1, 1, 1]}
    check("double", F.array(*columns.log_powers("v", 3)), cases)


def test_boundary_values_fall_in_lower_band_and_class(check):
    cases = {
        None: "0-10%",
        0.1: "0-10%",
        0.11: "10-20%",
        0.6: "40-60%",
        0.8: "60-80%",
        0.9: ">80%",
    }
    check("double", scores.probability_band(F.col("v")), cases)
    check(
        "double",
        scores.predicted_class(F.col("v")),
        {0.5: 0, math.nextafter(0.5, 1): 1},
    )


def test_names_sort_by_magnitude_then_input_order(check):
    sorted_names = scores.sort_names_by_magnitude(
        {"d": F.lit(0.0), "c": -F.col("v"), "a": F.lit(2.0)}
    )
    check("double", sorted_names, {2.0: ["c", "a", "d"], 0.0: ["a", "d", "c"]})


def test_quoted_string_literals_round_trip(spark):
    strings = ["plain|text", "it's", "back\\slash", "${spark.app.name}", "é\n", ""]
    assert (
        list(spark.range(1).selectExpr(*map(columns.quoted, strings)).first())
        == strings
    )


def test_event_bucket_uses_first_matching_rule(spark):
    cases = {
        ("Uniform orientation", "Webinars"): "Uniform Fitting",
        ("ORG ORIENTATION", "Webinars"): "Orientation",
        ("Summer Intensive", "Family WEBINARS"): "Virtual Event",
        ("welcome broadcast", None): "Virtual Event",
        ("SUMMER INTENSIVE", "Webinars "): "Summer Intensive",
        (None, None): "In-Person Event",
    }
    event_log_df = table(
        spark, "event_log", [{"event_name": n, "event_type": t} for n, t in cases]
    )
    actual = event_log_df.select(events.event_bucket(SEASON)).collect()
    assert [row[0] for row in actual] == list(cases.values())


def test_channel_uses_first_matching_tag_rule(spark):
    cases = {
        ("google", "recruiter", "Brand"): "Field Team Full App",
        ("google", "cpc", "x" * 3990 + "sms|Brand|"): "Email/SMS",
        ("google", "cpc", "a|Video|b|NB|c"): "Google Non Brand Search",
        ("google", "cpc", "a|Video|b"): "Google Video - YouTube",
        ("google", "cpc", "Video"): "Google Non Brand Search",
        ("google", "cpc", None): "Google Non Brand Search",
        ("niche", "social", None): "Niche",
        ("thesis", "social", None): "Organic Social",
        ("Google", "cpc", "Brand"): "Organic / No Tracking",
        (None, None, None): "Organic / No Tracking",
    }
    tags_df = spark.createDataFrame(
        list(cases), ["utm_source", "utm_medium", "utm_campaign"]
    )
    actual = tags_df.select(
        channels.channel_for_rule(channels.first_matching_rule_index())
    ).collect()
    assert [row[0] for row in actual] == list(cases.values())

    custom_rules = [TagRule("Thesis", ["thesis", "o'brien"])]
    actual = tags_df.select(
        channels.channel_for_rule(
            channels.first_matching_rule_index(custom_rules), custom_rules
        )
    ).collect()
    assert [row[0] for row in actual].count("Thesis") == 1
