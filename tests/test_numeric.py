"""Test the numeric table's complete-case filter and its effect on the query plan."""

import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.plans.cohorts import training_table
from seatcast.plans.numeric import NUMERIC_COLUMNS, numeric_model_table, numeric_rows
from tests.comparing import assert_same_rows
from tests.test_scale import get_executed_plan


def test_attendance_join_is_pruned_unless_label_is_selected(
    sources, geography, numeric, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    df = numeric_model_table(
        training_table(sources, SEASON.as_of, SEASON), geography, SEASON
    )
    plan_without_label = get_executed_plan(df.select("school"))
    plan_with_label = get_executed_plan(df.select("school", "yield"))
    for filename in ("daily_status.parquet", "enrollee_info.parquet"):
        assert filename in plan_with_label and filename not in plan_without_label
    assert_same_rows(df.groupBy("school").count(), numeric.groupBy("school").count())


@pytest.mark.parametrize(
    ("column", "gap"),
    [
        ("yield", None),
        ("orientation_rsvp", None),
        ("ell_status", float("nan")),
        ("commute_time", float("nan")),
        ("commute_time", None),
        ("id", None),
        ("accepted_school", ""),
    ],
)
def test_drops_rows_with_missing_values_and_keeps_duplicates(spark, column, gap):
    string_values = {
        "id": "S1",
        "grade": "K",
        "accepted_school": "Elm",
        "utm_source_bucketing": "Niche",
    }
    values = dict.fromkeys(NUMERIC_COLUMNS, 1) | string_values
    complete_df = (
        spark.range(3)
        .toDF("n")
        .withColumns({name: F.lit(value) for name, value in values.items()})
    )
    df = complete_df.withColumn(
        column, F.when(F.col("n") == 0, gap).otherwise(F.col(column))
    )
    assert_same_rows(numeric_rows(df, SEASON).select("n", "id"), [(1, "S1"), (2, "S1")])
    assert numeric_rows(df.limit(0), SEASON).isEmpty()
