"""Tests for crash-safe publishing and the stored forecast history."""

from datetime import date
from itertools import count

import pytest

from seatcast.cli import main
from seatcast.jobs.forecast_history import ForecastHistory
from seatcast.sources import files

FIRST, SECOND, THIRD = (date(2024, 4, day) for day in (10, 17, 24))
SCORE_TO_BAND = {0.05: "0-10%", 0.3: "20-40%", 0.5: "40-60%", 0.9: ">80%"}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def history(spark, tmp_path) -> ForecastHistory:
    return ForecastHistory(spark, f"{tmp_path}/history")


def inject_failure(monkeypatch, operation: str, fail_on_call: int) -> None:
    """Make the nth call to a file operation fail, as if the job had been killed just before it."""
    original = getattr(files, operation)
    call_counter = count(1)

    def failing_operation(*args):
        if next(call_counter) == fail_on_call:
            raise SimulatedCrash
        return original(*args)

    monkeypatch.setattr(files, operation, failing_operation)


def test_next_writer_completes_interrupted_publish_before_writing(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/model.json"
    files.publish_text(spark, path, "one")
    inject_failure(monkeypatch, "move", 3)
    with pytest.raises(SimulatedCrash):
        files.publish_text(spark, path, "two")
    assert files.read_text(spark, path) == "two"
    files.publish_text(spark, path, "three")
    assert (tmp_path / "model.json").read_text() == "three"
    assert sorted(
        backup.read_text() for backup in tmp_path.glob("_superseded/model*")
    ) == ["one", "two"]
