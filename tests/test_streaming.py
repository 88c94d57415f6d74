"""Tests for streaming and incremental loads: late data, duplicates, failures and restarts."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.jobs.attendance_counts import get_counts_table, merge_new_loads
from seatcast.operators import joins
from seatcast.plans.attendance import added_marks
from seatcast.plans.cohorts import scoring_table
from seatcast.plans.engagement import parent_event_flags
from seatcast.queries.attendance import attendance_incremental_merge
from seatcast.sources.schemas import SchemaError
from seatcast.sources.stored_table import StoredTable
from seatcast.streaming import admissions, attendance
from seatcast.streaming.feeds import read_feed
from tests.building import (
    ORIENTATION_EVENT,
    make_arrow_table,
    make_edge_case_town,
    make_attendance_rows,
    table,
)
from tests.comparing import assert_same_rows


class StreamHarness:
    """Write batches to a landing directory and restart the streaming job on every ``run``."""

    def __init__(self, spark, base_dir: Path, name: str, job):
        self.spark, self.name, self.job = spark, name, job
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        self.landing.mkdir()

    def run(self, *batches: list[dict]):
        for rows in batches:
            file_index = len(list(self.landing.iterdir()))
            pq.write_table(
                make_arrow_table(self.name, rows),
                self.landing / f"{file_index}.parquet",
            )
        stream = read_feed(self.spark, self.name, str(self.landing), files_per_batch=1)
        return self.job(stream, str(self.output)).when_done()

    def crash(self, rows: list[dict], after_merging: bool):
        """Fail the micro-batch containing ``rows`` before Spark commits it to the checkpoint."""
        original_apply = StoredTable.apply

        def failing_apply(stored_table, load_id, changes):
            if after_merging:
                original_apply(stored_table, load_id, changes)
            raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patcher, pytest.raises(
            StreamingQueryException
        ):
            patcher.setattr(StoredTable, "apply", failing_apply)
            self.run(rows)


@pytest.fixture(params=["before merging", "after merging"])
def after_merging(request) -> bool:
    return request.param == "after merging"


def test_pupil_is_emitted_exactly_once_on_fifth_day(spark, tmp_path, after_merging):
    records = [{"enrollee_id": n} for n in (1, 1, 2)] + [
        {"enrollee_id": 3, "exit_reason_id": 78}
    ]
    pupils = table(spark, "enrollee_info", records)
    harness = StreamHarness(
        spark,
        tmp_path,
        "daily_status",
        lambda df, path: attendance.emit_retained_pupils(df, pupils, path),
    )
    assert harness.run(
        make_attendance_rows(1, 4)
        + make_attendance_rows(3, 9)
        + make_attendance_rows(None, 9)
    ).isEmpty()
    harness.crash(
        make_attendance_rows(1, 1) + make_attendance_rows(2, 3), after_merging
    )
    assert_same_rows(harness.run(), [(1,)])
    assert_same_rows(
        harness.run(make_attendance_rows(1, 5), make_attendance_rows(2, 2)),
        [(1,), (2,)],
    )


def test_days_are_counted_while_enrollee_table_is_empty(spark, tmp_path):
    records = []

    def job(stream, output_dir):
        return attendance.emit_retained_pupils(
            stream, table(spark, "enrollee_info", records), output_dir
        )

    harness = StreamHarness(spark, tmp_path, "daily_status", job)
    assert harness.run(make_attendance_rows(1, 2), make_attendance_rows(1, 2)).isEmpty()
    records.append({"enrollee_id": 1})
    assert_same_rows(harness.run(make_attendance_rows(1, 1)), [(1,)])


def test_daily_counts_include_late_marks_and_ignore_duplicates(
    spark, tmp_path, after_merging
):
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    mark = {"enrollee_id": 1}
    null_mark = {"attendance_status": None, "excused": None}
    correction = {**mark, "attendance_status": "T", "loaded_at": datetime(2023, 8, 16)}
    preterm_mark = {**mark, "status_date": date(2023, 8, 7)}
    assert_same_rows(
        harness.run([mark, mark, null_mark, {}]), [(date(2023, 8, 14), 3, 0, 1)]
    )
    harness.crash([mark, null_mark, correction, {"status_date": None}], after_merging)
    assert_same_rows(
        harness.run(
            [correction, preterm_mark, {"enrollee_id": 2}], [{"status_date": None}]
        ),
        [(date(2023, 8, 14), 5, 1, 2), (date(2023, 8, 7), 1, 1, 0)],
    )


def test_batch_is_compared_only_with_history_of_matching_pupils(
    spark, tmp_path, monkeypatch
):
    days = [date(2023, 8, 14) + timedelta(days=n) for n in range(12)]
    history_counts = []

    def spy_added_marks(marks, history):
        history_counts.append(history.count())
        return added_marks(marks, history)

    def make_batch(n: int) -> list[dict]:
        """Return 50 marks for day ``n``, a late mark for day 0 and a previous-day duplicate."""
        marks = [(pupil, days[n]) for pupil in range(50)] + [(100 + n, days[0])]
        marks += [(0, days[n - 1])] if n else []
        return [{"enrollee_id": pupil, "status_date": day} for pupil, day in marks]

    monkeypatch.setattr(attendance, "added_marks", spy_added_marks)
    monkeypatch.setattr(attendance, "_BATCHES_PER_COMPACTION", 5)
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    counts = harness.run(*map(make_batch, range(12))).select(
        "status_date", "n_marks", "n_active"
    )
    assert_same_rows(counts, [(days[0], 62, 62), *((day, 50, 50) for day in days[1:])])
    assert len(history_counts) == 12 and sum(history_counts) == 11


@pytest.fixture
def scanned(monkeypatch) -> dict[str, list[int]]:
    """Record how many rows each batch scans from the stored ``marks`` and ``rolls`` files."""
    counts = {"marks": [], "rolls": []}

    def record_scanned_rows(read_fn, row_counts: list[int], *args):
        stored_df = read_fn(*args)
        stored_df.collect()
        scans = stored_df._jdf.queryExecution().executedPlan().collectLeaves()
        scan_metrics = (scans.apply(n).metrics() for n in range(scans.size()))
        row_counts.append(
            sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)
        )
        return stored_df

    for table_name, row_counts in counts.items():
        spy = partial(
            record_scanned_rows,
            getattr(attendance, f"_stored_{table_name}"),
            row_counts,
        )
        monkeypatch.setattr(attendance, f"_stored_{table_name}", spy)
    return counts


def test_sparse_late_marks_avoid_full_day_scans(spark, tmp_path, scanned):
    days = [date(2023, 8, 14) + timedelta(days=n) for n in range(30)]
    num_pupils = 20_000

    def make_batch(n: int) -> list[dict]:
        """Return a day's unsorted marks, plus a duplicate and a late mark for 3 prior days each."""
        marks = [(pupil * 7919 % num_pupils, days[n]) for pupil in range(num_pupils)]
        marks += [
            (pupil, day) for day in days[:n][-3:] for pupil in (n * 601, num_pupils + n)
        ]
        return [{"enrollee_id": pupil, "status_date": day} for pupil, day in marks]

    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    counts = harness.run(*map(make_batch, range(30))).select("status_date", "n_marks")
    assert_same_rows(
        counts, [(day, num_pupils + min(29 - n, 3)) for n, day in enumerate(days)]
    )
    assert (
        len(scanned["marks"]) == 30 and 0 < max(scanned["marks"]) < 3 * num_pupils / 15
    )


def test_bulk_late_marks_scan_only_rolls_of_affected_days(spark, tmp_path, scanned):
    days = [date(2023, 8, 14) + timedelta(days=n) for n in range(4)]
    num_pupils = 20_000

    def make_mark(pupil: int, day: int, load_day: int) -> dict:
        loaded_at = datetime(2023, 8, 15 + load_day, 3)
        return {"enrollee_id": pupil, "status_date": days[day], "loaded_at": loaded_at}

    def make_batch(n: int) -> list[dict]:
        """Return a day's marks, plus 800 corrections and 200 new pupils for each earlier day."""
        late_ids = [
            *range(n, num_pupils, 25),
            *range(num_pupils + 200 * n, num_pupils + 200 * n + 200),
        ]
        on_time = [make_mark(pupil, n, n) for pupil in range(num_pupils)]
        duplicates = [make_mark(7, 0, 0)] if n == 3 else []
        return (
            on_time
            + [make_mark(pupil, day, n) for day in range(n) for pupil in late_ids]
            + duplicates
        )

    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    expected = [
        (
            day,
            num_pupils + 1000 * late_batches,
            1000 * late_batches,
            num_pupils + 200 * late_batches,
        )
        for late_batches, day in enumerate(reversed(days))
    ]
    assert_same_rows(harness.run(*map(make_batch, range(4))), expected)
    assert (
        scanned["marks"][:3] == [0, 0, 0] and 0 < scanned["marks"][3] <= num_pupils / 20
    )
    assert 0 < max(scanned["rolls"]) < 3 * num_pupils / 30


@pytest.mark.parametrize(("lookups", "broadcast_bytes"), [(0, 0), (25, 1 << 20)])
def test_daily_counts_match_reference_for_any_arrival_order(
    spark, tmp_path, monkeypatch, lookups, broadcast_bytes
):
    rng = random.Random(lookups)
    column_values = {
        "enrollee_id": [None, -(2**63), -65, -1, 0, 31, 32, 63, 64, 2**63 - 1],
        "status_date": [date(2023, 8, 13), date(2023, 8, 14), date(2023, 8, 15)],
        "attendance_status": ["P", "A", None],
        "loaded_at": [
            None,
            datetime(1969, 12, 31, 12),
            datetime(2023, 8, 16, 2, 0, 0, 5),
        ],
    }
    marks = [tuple(map(rng.choice, column_values.values())) for _ in range(240)]
    monkeypatch.setattr(attendance, "_MAX_LOOKUPS", lookups)
    monkeypatch.setattr(attendance, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(attendance, "_BATCHES_PER_COMPACTION", 2)
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    counts = harness.run(
        *([dict(zip(column_values, mark)) for mark in marks[n::4]] for n in range(4))
    )

    def compute_expected_counts(day: date) -> tuple:
        day_marks = {mark for mark in marks if mark[1] == day}
        num_late = sum(
            bool(loaded_at) and (loaded_at.date() - day).days >= 2
            for *_, loaded_at in day_marks
        )
        active_ids = {pupil for pupil, _, status, _ in day_marks if status == "P"} - {
            None
        }
        return (
            day,
            len(day_marks),
            num_late,
            len(active_ids) if day >= SEASON.school_start else 0,
        )

    assert_same_rows(counts, map(compute_expected_counts, column_values["status_date"]))


def test_large_batch_is_deduplicated_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    max_partition_sizes = []

    def spy_added_marks(marks, history):
        for df in (marks, history):
            sizes = df.groupBy(F.spark_partition_id()).count().collect()
            max_partition_sizes.append(
                max((num_rows for _, num_rows in sizes), default=0)
            )
        return added_marks(marks, history)

    monkeypatch.setattr(attendance, "added_marks", spy_added_marks)
    monkeypatch.setattr(attendance, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    counts = harness.run(
        *(
            [{"enrollee_id": start_id + n} for n in range(3000)]
            for start_id in (0, 1000)
        )
    )
    assert_same_rows(counts, [(date(2023, 8, 14), 4000, 0, 4000)])
    assert len(max_partition_sizes) == 4 and max(max_partition_sizes) < 300


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_batch_and_history_are_read_once(spark, tmp_path, monkeypatch, broadcast_bytes):
    history_reads = spark.sparkContext.accumulator(0)
    streams = []
    count_udf = F.udf(
        lambda: history_reads.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    read_marks = attendance._stored_marks

    def job(stream, output_dir):
        streams.append(attendance.count_daily_attendance(stream, output_dir))
        return streams[-1]

    def make_batch(start_id: int) -> list[dict]:
        """Return marks from two nightly loads, plus a duplicated null-ID mark loaded in between."""
        load_times = [datetime(2023, 8, 15), datetime(2023, 8, 17)] * 10
        marks = [
            {"enrollee_id": n, "loaded_at": loaded_at}
            for n, loaded_at in enumerate(load_times, start_id)
        ]
        return (
            marks
            + [{"attendance_status": None, "loaded_at": datetime(2023, 8, 16)}] * 2
        )

    monkeypatch.setattr(
        attendance, "_stored_marks", lambda *args: read_marks(*args).filter(count_udf())
    )
    monkeypatch.setattr(attendance, "_MAX_LOOKUPS", 5)
    monkeypatch.setattr(attendance, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    counts = StreamHarness(spark, tmp_path, "daily_status", job).run(
        make_batch(0), [], make_batch(10)
    )
    assert_same_rows(counts, [(date(2023, 8, 14), 31, 16, 30)])
    assert sum(batch.numInputRows for batch in streams[0].query.recentProgress) == 44
    assert history_reads.value == 22
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_large_batch_is_shuffled_once_for_write_and_deduplication(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []

    def count_exchanges(node) -> int:
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (node.nodeName() == "Exchange") + sum(map(count_exchanges, children))

    def spy_added_marks(marks, history):
        counts = added_marks(marks, history)
        shuffle_counts.append(
            count_exchanges(counts._jdf.queryExecution().executedPlan().initialPlan())
        )
        return counts

    monkeypatch.setattr(attendance, "added_marks", spy_added_marks)
    monkeypatch.setattr(attendance, "MAX_BROADCAST_BYTES", 0)
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    counts = harness.run([{"enrollee_id": 1}], [{"enrollee_id": 1}, {"enrollee_id": 2}])
    assert_same_rows(counts, [(date(2023, 8, 14), 2, 0, 2)])
    # Each batch needs one shuffle for the stored marks and one for the daily aggregation.
    assert shuffle_counts == [2, 2]


@pytest.mark.parametrize(("load_day", "most"), [(1, 300), (2, 203), (3, 7)])
def test_upper_bound_counts_only_late_marks_for_overdue_days(
    spark, tmp_path, load_day, most
):
    rows = [
        (date(1970, 1, 1), 100, 3),
        (date(1970, 1, 2), 200, 4),
        (date(1970, 1, 3), 400, 5),
    ]
    counts = spark.createDataFrame(
        rows, "status_date date, n_marks bigint, n_late bigint"
    )
    stored_table = StoredTable(spark, str(tmp_path), counts.schema, {})
    stored_table.apply("batch-0", counts)
    load_time = load_day * 24 * 60 * 60
    bulk_days = [
        Row(status_date=day, first=load_time, last=load_time) for day, *_ in rows[:2]
    ]
    assert (
        attendance._stored_marks_upper_bound(
            stored_table, attendance._Reach(2, bulk_days, [], [])
        )
        == most
    )


def test_daily_counts_fail_to_resume_without_history(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "daily_status", attendance.count_daily_attendance
    )
    StoredTable(spark, str(harness.output), "id bigint", {}).apply(
        "batch-0", spark.range(1)
    )
    with pytest.raises(ValueError, match="lacks counted batches"):
        harness.run([{"enrollee_id": 1}])


def test_streaming_event_flags_match_batch_result(spark, tmp_path, after_merging):
    harness = StreamHarness(spark, tmp_path, "event_log", admissions.track_event_flags)
    rows = make_edge_case_town().rows["event_log"]
    early_checkin = {
        "contact_ref": "P10",
        "status": "checkin_yes",
        "checked_in": datetime(2023, 1, 1),
    }
    later_rows = [{**early_checkin, **ORIENTATION_EVENT}, *rows[2:]]
    harness.run(rows[:3])
    harness.crash(later_rows, after_merging)
    all_events = table(spark, "event_log", rows + later_rows)
    assert_same_rows(harness.run(rows[:1]), parent_event_flags(all_events, SEASON))


def test_late_record_updates_first_offer_date(spark, tmp_path, after_merging):
    harness = StreamHarness(spark, tmp_path, "offers", admissions.track_first_offers)
    assert harness.run().isEmpty()
    harness.run(
        [{"application_id": "a"}, {"application_id": "b", "offer_date": None}, {}]
    )
    harness.crash(
        [{"application_id": "a", "offer_date": date(2023, 2, 1)}], after_merging
    )
    actual = harness.run([{"application_id": "a", "offer_date": None}])
    assert_same_rows(actual, [("a", date(2023, 2, 1), 3, 2), ("b", None, 1, 0)])


def test_read_feed_rejects_mismatched_schema(spark, tmp_path):
    pq.write_table(make_arrow_table("sites", []), tmp_path / "0.parquet")
    with pytest.raises(SchemaError, match="offer_id"):
        read_feed(spark, "offers", str(tmp_path))


def test_weekly_loads_are_merged_once_and_only_when_complete(spark, tmp_path):
    sunday = datetime(2023, 8, 20, 23, 59)
    monday = datetime(2023, 8, 21)
    rows = make_attendance_rows(1, 2, loaded_at=sunday) + make_attendance_rows(
        None, 1, loaded_at=sunday
    )
    rows += make_attendance_rows(1, 3, loaded_at=monday) + make_attendance_rows(
        2, 1, loaded_at=datetime(2023, 9, 5)
    )
    marks = table(spark, "daily_status", rows)
    first_day = date(2023, 8, 14)

    def merge_pending_loads(today):
        return merge_new_loads(
            get_counts_table(spark, str(tmp_path)), marks, today=today
        )

    assert merge_pending_loads(date(2023, 8, 27)) == ["2023-08-14"]
    assert merge_pending_loads(None) == ["2023-08-21", "2023-09-04"]
    assert merge_pending_loads(None) == []
    expected = [(1, 5, first_day, date(2023, 8, 16)), (2, 1, first_day, first_day)]
    assert_same_rows(get_counts_table(spark, str(tmp_path)).read(), expected)


def test_partially_merged_week_is_completed_on_next_run(spark, tmp_path):
    absent_rows = make_attendance_rows(
        3, 1, attendance_status="A", loaded_at=datetime(2023, 8, 15)
    )
    midweek_rows = absent_rows + make_attendance_rows(
        1, 2, loaded_at=datetime(2023, 8, 23)
    )
    all_rows = midweek_rows + make_attendance_rows(
        1, 1, loaded_at=datetime(2023, 8, 23)
    )
    all_rows += make_attendance_rows(2, 1, loaded_at=datetime(2023, 8, 27))
    all_rows += make_attendance_rows(1, 1, loaded_at=datetime(2023, 8, 28))

    def run_merge(rows: list[dict]):
        pq.write_table(
            make_arrow_table("daily_status", rows), tmp_path / "daily_status.parquet"
        )
        counts = attendance_incremental_merge(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
        return counts.select("enrollee_id", "days_active")

    assert_same_rows(run_merge(midweek_rows), [(1, 2)])
    for _ in range(2):
        assert_same_rows(run_merge(all_rows), [(1, 4), (2, 1)])
    stored_table = StoredTable.open(spark, str(tmp_path / "attendance_counts"))
    assert stored_table.applied() == ["2023-08-14", "2023-08-21", "2023-08-28"]
