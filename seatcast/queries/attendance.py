"""Queries for attendance and the labels derived from it."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.jobs.attendance_counts import get_counts_table, merge_new_loads
from seatcast.plans import attendance
from seatcast.queries.support import read_table
from seatcast.session import new_work_dir
from seatcast.sources.catalog import Sources


def active_day_counts(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Count each enrollee's present, tardy or excused days since the first day of school."""
    return attendance.active_day_counts(
        read_table(spark, data_dir, "daily_status"), season
    )


def retained_enrollees(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return enrollees with at least five active days, whose offers count as yields."""
    sources = Sources.from_parquet(spark, data_dir, attendance.ATTENDANCE_TABLES)
    return attendance.retained_enrollees(sources, season)


def fifth_day_dates(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each enrollee's fifth active day and its load date, to measure label latency."""
    return attendance.milestone_dates(
        read_table(spark, data_dir, "daily_status"), season
    )


def attendance_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """The stored attendance counts, after merging every weekly load that they still lack."""
    table = get_counts_table(
        spark, f"{output_dir or new_work_dir(spark, 'tables')}/attendance_counts"
    )
    merge_new_loads(table, read_table(spark, data_dir, "daily_status"), season)
    return table.read()
