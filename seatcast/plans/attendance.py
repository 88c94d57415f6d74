"""Attendance aggregates and the target label: whether a pupil attended at least five days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import to_flag
from seatcast.operators.joins import lookup_join
from seatcast.sources.catalog import Sources

ATTENDANCE_TABLES = frozenset({"daily_status", "enrollee_info"})

BITMAP_SCHEMA = "status_date date, block bigint, pupils bigint"
BITMAP_BLOCK_BITS = 6

LATE_DAYS = 2


def is_active_day(season: Season) -> Column:
    """Check for a present, tardy or excused status on an in-session day since school started."""
    is_present = F.expr("in_session AND (attendance_status IN ('P', 'T') OR excused)")
    return is_present & (F.col("status_date") >= F.lit(season.school_start))


def filter_active_days(daily_status: DataFrame, season: Season) -> DataFrame:
    """Filter to active-day records with a non-null ``enrollee_id``."""
    return daily_status.filter(is_active_day(season)).filter("enrollee_id IS NOT NULL")


def active_day_counts(daily_status: DataFrame, season: Season) -> DataFrame:
    """Count ``days_active`` per pupil. Duplicate records for a day are each counted."""
    active_df = daily_status.filter(is_active_day(season))
    return active_df.groupBy("enrollee_id").agg(F.count("*").alias("days_active"))


def enrolled_pupils(enrollee_info: DataFrame, season: Season) -> DataFrame:
    """Return the distinct enrollee ids with at least one completed, non-voided enrolment."""
    is_voided = F.col("exit_reason_id").eqNullSafe(season.void_exit_reason)
    valid_df = enrollee_info.filter("preregistered = 'No'").filter(~is_voided)
    return valid_df.select("enrollee_id").distinct()


def retained_enrollees(sources: Sources, season: Season) -> DataFrame:
    """Return the enrolled pupils who reached the minimum number of active days."""
    return (
        active_day_counts(sources["daily_status"], season)
        .filter(F.col("days_active") >= season.min_days)
        .join(enrolled_pupils(sources["enrollee_info"], season), "enrollee_id")
    )


def with_outcome(df: DataFrame, sources: Sources, season: Season) -> DataFrame:
    """Add the ``yield`` label: 1 if the row's ``enrollee_id`` was retained, else 0."""
    retained_df = retained_enrollees(sources, season).selectExpr(
        "enrollee_id", "1 AS yield"
    )
    return lookup_join(df, retained_df, ["enrollee_id"]).fillna({"yield": 0})


def added_marks(marks_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Count, per day, the distinct attendance records in ``marks_df`` but not in ``previous_df``.

    ``n_late`` counts the new records that were loaded ``LATE_DAYS`` or more days late.
    """
    is_late = F.datediff("loaded_at", "status_date") >= LATE_DAYS
    return (
        marks_df.withColumn("is_new", F.lit(True))
        .unionByName(previous_df.withColumn("is_new", F.lit(False)))
        .groupBy(*marks_df.columns)
        .agg(F.every("is_new").alias("is_new"))
        .groupBy("status_date")
        .agg(
            F.count_if("is_new").alias("n_marks"),
            F.count_if(F.col("is_new") & is_late).alias("n_late"),
        )
    )


def build_daily_bitmaps(marks_df: DataFrame, season: Season) -> DataFrame:
    """Encode active ``pupils`` as bitmaps, one row per day and ``block`` of 64 consecutive ids."""
    block = F.shiftright("enrollee_id", BITMAP_BLOCK_BITS).alias("block")
    bit_mask = F.expr(f"shiftleft(1L, int(enrollee_id & {2**BITMAP_BLOCK_BITS - 1}))")
    by_block = filter_active_days(marks_df, season).groupBy("status_date", block)
    return by_block.agg(F.bit_or(bit_mask).alias("pupils"))


def count_added_pupils(bitmaps_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Count, per day, the pupils in ``bitmaps_df`` but not in ``previous_df`` as ``n_active``.

    Both inputs are bitmaps produced by ``build_daily_bitmaps``.
    """
    known_df = previous_df.selectExpr(
        "status_date", "block", "0L AS pupils", "pupils AS known"
    )
    return (
        known_df.unionByName(bitmaps_df.withColumn("known", F.lit(0)))
        .groupBy("status_date", "block")
        .agg(F.expr("bit_count(bit_or(pupils) & ~bit_or(known)) AS n_active"))
        .groupBy("status_date")
        .agg(F.sum("n_active").alias("n_active"))
    )


def milestone_dates(daily_status: DataFrame, season: Season) -> DataFrame:
    """Return when each pupil reached the minimum active days, by event date and by load time."""
    active_df = filter_active_days(daily_status, season)
    timestamps = F.posexplode(
        F.array(F.col("status_date").cast("timestamp_ntz"), "loaded_at")
    )
    # Spark also applies the rank limit before the shuffle, so a heavily skewed enrollee_id
    # shuffles only a few rows from each input split.
    rank = F.row_number().over(
        Window.partitionBy("enrollee_id", "clock").orderBy("time")
    )
    milestones_df = (
        active_df.select("enrollee_id", timestamps.alias("clock", "time"))
        .withColumn("rank", rank)
        .filter(F.col("rank") == season.min_days)
        .groupBy("enrollee_id")
        .agg(
            F.expr("date(min(if(clock = 0, time, NULL))) AS fifth_date"),
            F.expr("min(if(clock = 1, time, NULL)) AS known_at"),
        )
    )
    return (
        active_df.groupBy("enrollee_id")
        .agg(
            F.min("status_date").alias("first_date"), F.count("*").alias("days_active")
        )
        .join(milestones_df, "enrollee_id")
        .select("enrollee_id", "first_date", "fifth_date", "known_at", "days_active")
    )
