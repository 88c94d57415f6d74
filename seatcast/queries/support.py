"""Input loaders and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import Season
from seatcast.jobs.reporting import JobResult
from seatcast.plans import cohorts, numeric
from seatcast.session import new_work_dir
from seatcast.sources.catalog import Sources
from seatcast.sources.csv_files import dated_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Sources.from_parquet(spark, data_dir, [name])[name]


def load_enriched_training(
    spark: SparkSession, data_dir: str, season: Season
) -> DataFrame:
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_TRAINING_TABLES)
    return cohorts.enriched_training_table(sources, season)


def load_enriched_scoring(
    spark: SparkSession, data_dir: str, season: Season
) -> DataFrame:
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_SCORING_TABLES)
    return cohorts.enriched_scoring_table(sources, season)


def load_numeric_training(
    spark: SparkSession, data_dir: str, season: Season
) -> DataFrame:
    """Build the numeric table directly from the sources.

    An intermediate export would not change the result.
    """
    sources = Sources.from_parquet(spark, data_dir, cohorts.ENRICHED_TRAINING_TABLES)
    return numeric.numeric_model_table(
        *cohorts.training_with_geography(sources, season), season
    )


def load_numeric_and_open_offers(
    spark: SparkSession, data_dir: str, season: Season
) -> tuple[DataFrame, DataFrame]:
    """Return last season's numeric table and this season's enriched open offers."""
    sources = Sources.from_parquet(spark, data_dir)
    cohort, geography = cohorts.training_with_geography(sources, season)
    open_offers = cohorts.scoring_table(sources["current_offers"], season)
    return numeric.numeric_model_table(cohort, geography, season), geography.enrich(
        open_offers
    )


def save_report_and_get_rows(
    result: JobResult, name: str, season: Season, output_dir: str | None
) -> DataFrame:
    """Save the job's report under the run date and return its rows."""
    report_dir = output_dir or new_work_dir(result.rows.sparkSession, "reports")
    result.save_report(f"{dated_path(report_dir, name, season.run_date)}.json")
    return result.rows
