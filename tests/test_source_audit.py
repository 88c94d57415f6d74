"""Tests that source audit counts are exact regardless of how rows are partitioned."""

import random

import pytest

from seatcast.operators import joins
from seatcast.plans import audits
from seatcast.sources.catalog import Sources
from seatcast.sources.schemas import TABLES
from tests.building import table
from tests.comparing import assert_same_rows
from tests.test_scale import get_executed_plan


def run_source_audit(spark, table_name: str, rows: list[dict]):
    return audits.audit_sources(
        Sources(spark, {table_name: table(spark, table_name, rows)})
    )


@pytest.mark.parametrize("hot_share", [0, 0.5, 1000])
@pytest.mark.parametrize("name", ["applicants", "tracts"])
def test_audit_matches_reference_counts_for_any_hot_key_threshold(
    spark, monkeypatch, name, hot_share
):
    rng = random.Random(0)
    latitudes = [0.0, -0.0, float("nan"), None, 1.5]
    ids = [None, "desk"] * 20 + ["", "a", "A", "a ", *map(str, range(40))]
    column_values = {
        "applicants": {"applicant_id": ids, "home_lat": latitudes, "ell": [None, ""]},
        "tracts": {
            "boro_int": [None, 1, 1, 1],
            "census_tract_int": [None, 1, 2, 3],
            "lat": latitudes,
        },
    }[name]
    rows = [
        {column: rng.choice(values) for column, values in column_values.items()}
        for _ in range(300)
    ]
    keys = [tuple(row[column] for column in TABLES[name].key) for row in rows]
    valid_keys = [key for key in keys if None not in key]
    distinct_rows = {tuple(row.values()) for row in rows}
    monkeypatch.setattr(audits, "_HOT_SHARE", hot_share)
    for module in (audits, joins):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    expected = (
        name,
        300,
        300 - len(valid_keys),
        len(valid_keys) - len(set(valid_keys)),
        300 - len(distinct_rows),
    )
    assert_same_rows(run_source_audit(spark, name, rows), [expected])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 0, 0, 0)),
        ([{}, {"offer_id": "a"}], (2, 1, 0, 0)),
        ([{}, {}, {"site_id": "oak"}], (3, 3, 0, 1)),
        ([{"offer_id": "a"}, {"offer_id": "a", "site_id": "oak"}], (2, 0, 1, 0)),
    ],
)
def test_detects_null_and_duplicate_record_ids(spark, rows, expected):
    assert_same_rows(run_source_audit(spark, "offers", rows), [("offers", *expected)])


def test_shuffles_only_id_column_when_ids_are_unique(spark, monkeypatch):
    audited_columns = []
    original_key_findings = audits._key_findings

    def spy_key_findings(name, df):
        audited_columns.append(df.columns)
        return original_key_findings(name, df)

    monkeypatch.setattr(audits, "_key_findings", spy_key_findings)
    audit_df = run_source_audit(spark, "offers", [{"offer_id": "a"}, {"offer_id": "b"}])
    assert_same_rows(audit_df, [("offers", 2, 0, 0, 0)])
    assert audited_columns == [["offer_id"]]


def test_unskewed_keys_are_shuffled_once(spark):
    columns = (
        "id div 2 AS enrollee_id",
        "'No' AS preregistered",
        "int(id % 3) AS exit_reason_id",
    )
    enrollees_df = spark.range(200_000).selectExpr(*columns)
    audit_df = audits.audit_sources(Sources(spark, {"enrollee_info": enrollees_df}))
    assert get_executed_plan(audit_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_does_not_skew_partitions(spark, monkeypatch, hot):
    for module in (audits, joins):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 300)
    df = spark.range(9000).selectExpr(f"if(id % 3 = 0, {hot}, id) AS key", "id")
    counts = audits._skew_aware_row_counts(df, ["key"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    counts_pdf = counts.toPandas()
    assert counts_pdf["task"].value_counts().max() < 400
    assert list(counts_pdf[["n", "keys", "variants"]].sum()) == [9000, 6001, 9000]
