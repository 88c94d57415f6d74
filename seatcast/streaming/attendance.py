"""Streaming attendance aggregations.

Attendance marks count however late they arrive, so these streams set no watermark. Marks are either
pre-aggregated before a shuffle or partitioned by all columns, so a placeholder pupil ID does not
cause skew.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from seatcast.config import SEASON, Season
from seatcast.functions.columns import equals_any
from seatcast.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    choose_partition_count,
)
from seatcast.plans.attendance import (
    LATE_DAYS,
    BITMAP_BLOCK_BITS,
    BITMAP_SCHEMA,
    filter_active_days,
    added_marks,
    count_added_pupils,
    build_daily_bitmaps,
    enrolled_pupils,
)
from seatcast.session import run_concurrently, kept_on_disk, materialize
from seatcast.sources.stored_table import StoredTable
from seatcast.streaming.feeds import LiveTable, merge_stream

_KEY_BYTES = 48
_ROLL_COUNT_COLUMNS = ("n_marks", "n_late", "n_active")

# Compaction rewrites all marks, so run it only often enough to limit the number of directories.
_BATCHES_PER_COMPACTION = 128

# Beyond this many pupils, point lookups would read a large share of a day's Parquet pages anyway.
_MAX_LOOKUPS = 512

# Spark can push Parquet filters down on numeric columns, but not on timestamp_ntz columns.
_LOAD_EPOCH_SECONDS_SQL = """timestampdiff(
    SECOND, TIMESTAMP_NTZ '1970-01-01', coalesce(loaded_at, cast(status_date AS timestamp_ntz)))"""
_SECONDS_PER_DAY = 24 * 60 * 60


def emit_retained_pupils(
    marks: DataFrame,
    enrollee_info: DataFrame,
    folder: str,
    season: Season = SEASON,
    interval: str | None = None,
) -> LiveTable:
    """Append each enrolled pupil once, in the micro-batch that contains their fifth active day.

    Each batch holds both its new active days and the running totals, which identifies the pupils
    who just reached the threshold without reading previously emitted rows.
    """
    enrolled = materialize(enrolled_pupils(enrollee_info, season))
    active_days = filter_active_days(marks, season).select("enrollee_id")
    totals = active_days.groupBy("enrollee_id").agg(F.count("*").alias("total"))
    table = StoredTable(marks.sparkSession, folder, "enrollee_id bigint", merge={})

    def find_newly_retained(batch: DataFrame, _load: str) -> DataFrame:
        day_counts = batch.groupBy("enrollee_id").agg(
            F.max("total").alias("total"), F.count_if(F.isnull("total")).alias("added")
        )
        newly_retained = day_counts.filter(
            f"total >= {season.min_days} AND total - added < {season.min_days}"
        )
        # Materialize first: a join with an empty table would skip the batch and its state update.
        pupils = broadcast_if_small(
            materialize(newly_retained.select("enrollee_id")), F.lit(_KEY_BYTES)
        )
        return enrolled.join(pupils, "enrollee_id", "left_semi")

    totals_and_days = totals.unionByName(active_days, allowMissingColumns=True)
    return merge_stream(totals_and_days, find_newly_retained, table, interval)


@dataclass(frozen=True)
class _Reach:
    """The range of stored history that a batch of ``n_marks`` marks can overlap.

    Marks are grouped by status date and load date. A few small groups are ``stragglers``, whose
    ``pupils`` are fetched by point lookup. The rest form the ``bulk``, which is read by range scan.
    """

    n_marks: int
    bulk: list[Row]
    stragglers: list[Row]
    pupils: list[int | None]

    @classmethod
    def of(cls, batch: DataFrame) -> "_Reach":
        """Split the batch's groups into bulk and stragglers.

        The oldest groups become stragglers first, as they would widen the bulk's load time range
        most. Stragglers within the bulk's dates and time range are moved into the bulk, since its
        scan reads their history anyway.
        """
        group_key = F.expr(
            f"concat(status_date, ' ', load_second div {_SECONDS_PER_DAY})"
        )
        agg_exprs = (
            "count(*) AS n",
            "min(load_second) AS first",
            "max(load_second) AS last",
        )
        groups = (
            batch.groupBy("status_date", group_key.alias("lot"))
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        bulk, stragglers, remaining_lookups = [], [], _MAX_LOOKUPS
        for group in sorted(
            groups, key=lambda group: (group.first // _SECONDS_PER_DAY, group.n)
        ):
            if group.n <= remaining_lookups:
                stragglers.append(group)
                remaining_lookups -= group.n
            else:
                bulk.append(group)
        bulk_dates, (start, end) = _distinct_status_dates(bulk), _times(bulk)
        on_bulk_dates = (
            group for group in stragglers if group.status_date in bulk_dates
        )
        covered = [
            group
            for group in on_bulk_dates
            if start <= group.first and group.last <= end
        ]
        bulk, stragglers = bulk + covered, [
            group for group in stragglers if group not in covered
        ]
        straggler_ids = batch.filter(
            group_key.isin([group.lot for group in stragglers])
        ).select("enrollee_id")
        pupils = list({pupil for [pupil] in straggler_ids.collect()})
        return cls(sum(group.n for group in groups), bulk, stragglers, pupils)


def _distinct_status_dates(groups: Sequence[Row]) -> set[date]:
    return {group.status_date for group in groups}


def _times(groups: Sequence[Row]) -> tuple[int, int]:
    load_times = [time for group in groups for time in (group.first, group.last)]
    return min(load_times, default=0), max(load_times, default=0)


def _stored_marks_upper_bound(daily_counts: StoredTable, reach: _Reach) -> int:
    """Return an upper bound on the distinct stored marks in the bulk's dates and load time range.

    Uses the daily counts instead of scanning the marks. If a date was already overdue at the start
    of the range, only its late marks can fall within the range.
    """
    first_load_day = _times(reach.bulk)[0] // _SECONDS_PER_DAY
    is_overdue = F.unix_date("status_date") <= first_load_day - LATE_DAYS
    marks_in_range = F.when(is_overdue, F.col("n_late")).otherwise(F.col("n_marks"))
    bulk_counts = daily_counts.read().filter(
        F.col("status_date").isin(_distinct_status_dates(reach.bulk))
    )
    return sum(count for [count] in bulk_counts.select(marks_in_range).collect())


def _stored_marks(received: StoredTable, reach: _Reach, load: str) -> DataFrame:
    """Read a superset of the stored marks that the batch duplicates. Rows may appear twice."""

    def read_load_range(groups: Sequence[Row]) -> DataFrame:
        in_load_range = F.col("load_second").between(*_times(groups))
        return received.read(_distinct_status_dates(groups), without=load).filter(
            in_load_range
        )

    straggler_marks = read_load_range(reach.stragglers).filter(
        equals_any("enrollee_id", reach.pupils)
    )
    return read_load_range(reach.bulk).union(straggler_marks)


def _stored_rolls(rolls: StoredTable, reach: _Reach, load: str) -> DataFrame:
    """Read a superset of the stored bitmap blocks that cover the batch's (date, pupil) pairs."""
    bulk_dates = _distinct_status_dates(reach.bulk)
    lookup_dates = _distinct_status_dates(reach.stragglers) - _distinct_status_dates(
        reach.bulk
    )
    blocks = list(
        {pupil >> BITMAP_BLOCK_BITS for pupil in reach.pupils if pupil is not None}
    )
    straggler_bitmaps = rolls.read(lookup_dates, without=load).filter(
        equals_any("block", blocks)
    )
    return rolls.read(bulk_dates, without=load).union(straggler_bitmaps)


def count_daily_attendance(
    marks: DataFrame, folder: str, season: Season = SEASON, interval: str | None = None
) -> LiveTable:
    """Incrementally maintain the attendance counts for each day.

    Deduplication needs the whole season's history, which is too large for a state store. It uses
    two Parquet tables instead, partitioned by date and sorted by pupil. The marks table detects
    duplicates: a duplicate has the same load time as its original, so files from other load times
    are skipped. The rolls table holds bitmaps with one bit per pupil, recording who has already
    been counted. As a result, late marks never force a rescan of their dates' earlier marks.
    """
    spark = marks.sparkSession
    dedup_columns = marks.columns
    dated_marks = marks.filter("status_date IS NOT NULL").withColumn(
        "load_second", F.expr(_LOAD_EPOCH_SECONDS_SQL)
    )
    storage_args = ({}, _BATCHES_PER_COMPACTION, "status_date")
    received = StoredTable(
        spark,
        f"{folder}/marks",
        dated_marks.schema,
        *storage_args,
        sorted_by="enrollee_id",
    )
    rolls = StoredTable(
        spark, f"{folder}/rolls", BITMAP_SCHEMA, *storage_args, sorted_by="block"
    )
    schema = ", ".join(
        ["status_date date", *(f"{name} bigint" for name in _ROLL_COUNT_COLUMNS)]
    )
    daily_counts = StoredTable(
        spark, folder, schema, dict.fromkeys(_ROLL_COUNT_COLUMNS, "sum")
    )
    for history in (received, rolls):
        if {*daily_counts.applied()} - {*history.applied()}:
            raise ValueError(
                f"{history.folder} lacks counted batches: start in a new folder"
            )

    def compute_count_deltas(batch: DataFrame, load: str) -> DataFrame:
        with ExitStack() as stack:
            # Persist the batch, or Spark would reread every column of its files for each job below.
            batch = stack.enter_context(kept_on_disk(batch))
            reach = _Reach.of(batch)
            batch_bitmaps = materialize(build_daily_bitmaps(batch, season))
            stored_marks, row_hash = _stored_marks(received, reach, load), F.xxhash64(
                *batch.columns
            )
            if reach.n_marks * _KEY_BYTES <= MAX_BROADCAST_BYTES:
                batch_hashes = F.broadcast(batch.select(row_hash.alias("digest")))
                stored_marks = stored_marks.withColumn("digest", row_hash).join(
                    batch_hashes, "digest", "left_semi"
                )
            else:
                # Most marks are distinct, so pre-aggregating or sorting whole splits only spills.
                # The daily counts exclude stored duplicates, so double the bound to allow for them.
                num_partitions = choose_partition_count(
                    spark,
                    reach.n_marks + 2 * _stored_marks_upper_bound(daily_counts, reach),
                )
                stored_marks = stored_marks.repartition(num_partitions, *dedup_columns)
                batch = stack.enter_context(
                    kept_on_disk(batch.repartition(num_partitions, *dedup_columns))
                )
            stored_bitmaps = _stored_rolls(rolls, reach, load)
            # Write before deduplicating, so the comparison reuses the already partitioned batch.
            run_concurrently(
                spark,
                lambda: received.apply(load, batch),
                lambda: rolls.apply(load, batch_bitmaps),
            )
            counts = added_marks(
                batch.select(dedup_columns), stored_marks.select(dedup_columns)
            ).unionByName(
                count_added_pupils(batch_bitmaps, stored_bitmaps),
                allowMissingColumns=True,
            )
            totals = (
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _ROLL_COUNT_COLUMNS
            )
            return materialize(counts.groupBy("status_date").agg(*totals))

    return merge_stream(dated_marks, compute_count_deltas, daily_counts, interval)
