"""Build the null-free numeric feature table for the linear, logistic and neural network models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from seatcast.config import Season
from seatcast.functions.columns import to_flag, log_powers, ordinal_grade
from seatcast.plans.geography import TRACT_KEYS, Geography

NUMERIC_COLUMNS = (
    "id",
    "intercept",
    "yield",
    "uniform_ordered",
    "accepted_first_rank",
    "had_enrolled_sib",
    "ell_status",
    "homeless_status",
    "es_school",
    "ms_school",
    "orientation_rsvp",
    "virtual_event_attended",
    "in_person_event_attended",
    "scholar_grade",
    "commute_time",
    "log_commute",
    "log_commute_square",
    "log_commute_third",
    "school",
    "utm_source_bucketing",
)

# Valid grades with no numeric equivalent. They are dropped but not reported as unparseable.
PRESCHOOL_GRADES = ("PK", "Not In School")


def with_numeric_grades(cohort: DataFrame) -> DataFrame:
    """Add numeric ``scholar_grade`` and unpooled ``school``, dropping non-numeric grades."""
    derived_cols = {
        "scholar_grade": ordinal_grade("grade"),
        "school": F.col("accepted_school"),
    }
    return cohort.withColumns(derived_cols).filter("scholar_grade IS NOT NULL")


def count_unparseable_grades(cohort: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per unparseable grade value, excluding preschool grades."""
    is_unparseable = ordinal_grade("grade").isNull() & ~F.col("grade").isin(
        *PRESCHOOL_GRADES
    )
    return (
        cohort.filter(is_unparseable).groupBy("grade").agg(F.count("*").alias("n_rows"))
    )


def _drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any of the ``NUMERIC_COLUMNS``.

    Columns whose schema rules out both are skipped. Checking them would prevent column pruning,
    forcing Spark to compute them and their upstream joins even when they are unused downstream.
    """
    schema = rows.select(*NUMERIC_COLUMNS).schema
    fields_to_check = (
        f for f in schema if f.nullable or isinstance(f.dataType, FractionalType)
    )
    return rows.dropna(subset=[f.name for f in fields_to_check])


def numeric_rows(commutes_df: DataFrame, season: Season) -> DataFrame:
    """Derive ``NUMERIC_COLUMNS`` for a cohort with commute times.

    Rows with missing or invalid values are dropped rather than imputed.
    """
    grade = F.col("scholar_grade")
    log_cols = ("log_commute", "log_commute_square", "log_commute_third")
    return (
        with_numeric_grades(commutes_df)
        .filter(
            "commute_time >= 0 AND id != '' AND school != '' AND utm_source_bucketing != ''"
        )
        .withColumns(
            {
                "intercept": F.lit(1),
                "es_school": to_flag(grade.between(*season.elementary_grades)),
                "ms_school": to_flag(grade.between(*season.middle_grades)),
                **dict(zip(log_cols, log_powers("commute_time", len(log_cols)))),
            }
        )
        .transform(_drop_incomplete_rows)
    )


def numeric_model_table(
    cohort: DataFrame, geography: Geography, season: Season
) -> DataFrame:
    return numeric_rows(geography.with_commutes(cohort), season).select(
        *NUMERIC_COLUMNS
    )


def numeric_table_with_tracts(
    cohort: DataFrame, geography: Geography, season: Season
) -> DataFrame:
    """Return the numeric table with the home ``tract``, formatted as ``<borough>-<number>``."""
    tract = F.concat_ws("-", *TRACT_KEYS).alias("tract")
    return numeric_rows(geography.with_commutes(cohort), season).select(
        *NUMERIC_COLUMNS, tract
    )
