"""CSV snapshots of the training cohort, for offline use without the source tables."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import Season
from seatcast.jobs.reporting import log
from seatcast.plans.cohorts import TRAINING_SCHEMA
from seatcast.plans.geography import Geography
from seatcast.plans.numeric import numeric_model_table, count_unparseable_grades
from seatcast.sources.csv_files import dated_path, read_csv, write_csv


def export_snapshot(df: DataFrame, output_dir: str, name: str, season: Season) -> str:
    """Write ``df`` as the snapshot for the as-of date, overwriting any, and return its path."""
    path = dated_path(output_dir, name, season.as_of)
    write_csv(df, path)
    log.info("exported %s", path)
    return path


def prepare_numeric_table(
    spark: SparkSession,
    cohort_csv: str,
    geography: Geography,
    output_dir: str,
    season: Season,
) -> DataFrame:
    """Build the numeric table from a training cohort CSV and export unparseable grade counts."""
    cohort = read_csv(spark, cohort_csv, TRAINING_SCHEMA)
    export_snapshot(
        count_unparseable_grades(cohort), output_dir, "unreadable_grades", season
    )
    return numeric_model_table(cohort, geography, season)
