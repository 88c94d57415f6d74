"""Incrementally maintain a table of active-day counts per pupil."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.config import SEASON, Season
from seatcast.plans.attendance import is_active_day
from seatcast.session import new_work_dir
from seatcast.sources import files
from seatcast.sources.stored_table import StoredTable

_SCHEMA = "enrollee_id bigint, days_active bigint, first_date date, last_date date"
_MERGE_AGGREGATIONS = {"days_active": "sum", "first_date": "min", "last_date": "max"}


def get_counts_table(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(spark, table_dir, _SCHEMA, _MERGE_AGGREGATIONS)


def merge_new_loads(
    table: StoredTable,
    daily_status_df: DataFrame,
    season: Season = SEASON,
    today: date | None = None,
) -> list[str]:
    """Merge weekly loads after the last applied one, oldest first, and return their Monday dates.

    A load is one calendar week of ``loaded_at``. The last applied week may have been incomplete, so
    it is recomputed and replaced; earlier weeks are not read. If ``today`` is given, the current
    week is deferred to a later run. The source is scanned once, however many loads are pending.
    """
    pending_df = daily_status_df
    loaded_at = F.col("loaded_at")
    applied_weeks = table.applied()
    if applied_weeks:
        pending_df = pending_df.filter(
            loaded_at >= F.lit(applied_weeks[-1]).cast("timestamp_ntz")
        )
    if today:
        current_week_start = today - timedelta(days=today.weekday())
        pending_df = pending_df.filter(
            loaded_at < F.lit(current_week_start).cast("timestamp_ntz")
        )

    # Keep inactive rows under a null id so that a week with no active days still gets a partition.
    active_enrollee_id = F.when(is_active_day(season), F.col("enrollee_id")).alias(
        "enrollee_id"
    )
    staging_dir = new_work_dir(table.spark, "weekly-loads")
    pending_df.groupBy(
        F.expr("trunc(date(loaded_at), 'week') AS week"), active_enrollee_id
    ).agg(
        F.count("*").alias("days_active"),
        F.min("status_date").alias("first_date"),
        F.max("status_date").alias("last_date"),
    ).write.partitionBy(
        "week"
    ).parquet(
        staging_dir
    )

    partitions = (
        name.partition("=") for name in files.list_names(table.spark, staging_dir)
    )
    weeks = [week for column, _, week in partitions if column == "week"]
    for week in weeks:
        counts_df = table.spark.read.schema(_SCHEMA).parquet(
            f"{staging_dir}/week={week}"
        )
        merge_fn = table.revise if week in applied_weeks else table.apply
        merge_fn(week, counts_df.filter("enrollee_id IS NOT NULL"))
    return [week for week in weeks if week not in applied_weeks]
