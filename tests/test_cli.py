import json

import pyarrow.parquet as pq
import pytest

from seatcast import queries
from seatcast.cli import main
from seatcast.models.saved import STUMPS
from tests.building import make_arrow_table, make_edge_case_town


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on test data, writing to ``tmp_path / "out"``."""
    data_dir = make_edge_case_town().write(tmp_path)
    common_args = [
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
        "--run-date",
        "2024-04-10",
    ]
    return lambda *args: main([*map(str, args), *common_args])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.get_query_registry().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_forecast_publishes_from_saved_model(run, tmp_path):
    (tmp_path / "model.json").write_text(STUMPS.to_json())
    run("forecast", "--model", tmp_path / "model.json", "--return-only")
    assert not (tmp_path / "out").exists()
    run("forecast", "--model", tmp_path / "model.json")
    assert (tmp_path / "out" / "forecast_2024-04-10" / "_SUCCESS").exists()


def test_query_uses_season_config_file(run, tmp_path):
    (tmp_path / "season.json").write_text('{"min_days": 6}')
    run("query", "retained_enrollees", "--season", tmp_path / "season.json")
    retained = pq.read_table(tmp_path / "out" / "retained_enrollees.parquet")
    assert sorted(retained["enrollee_id"].to_pylist()) == [3, 12]


def test_sql_binds_as_of_to_previous_season_date(run, tmp_path):
    (tmp_path / "mine.sql").write_text(
        "SELECT string(:as_of) AS day, count(*) AS n FROM sites"
    )
    run("sql", tmp_path / "mine.sql")
    rows = pq.read_table(tmp_path / "out" / "stored_query.parquet").to_pylist()
    assert rows == [{"day": "2023-04-11", "n": 5}]


@pytest.mark.parametrize(
    ("stream", "table", "shown"),
    [
        ("retained-pupils", "daily_status", "|12 "),
        ("daily-attendance", "daily_status", "2023-08-22"),
        ("event-flags", "event_log", "Virtual Event"),
        ("first-offers", "offers", "A14"),
        ("offer-scores", "current_offers", "Pooled MS"),
    ],
)
def test_stream_processes_available_data_and_stops(
    run, tmp_path, capsys, stream, table, shown
):
    (tmp_path / "feed").mkdir()
    pq.write_table(
        pq.read_table(tmp_path / f"{table}.parquet"), tmp_path / "feed" / "0.parquet"
    )
    run("stream", stream, "--feed", tmp_path / "feed")
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("recipe", "message"),
    [
        ('{"settings": {"num_leafs": 4}}', "unknown settings: num_leafs"),
        (
            '{"predictors": ["ell_status"]}',
            "scoring cohort lacks the predictors: ell_status",
        ),
        (
            '{"predictors": ["program_rank"]}',
            "training cohort lacks the predictors: program_rank",
        ),
    ],
)
def test_invalid_recipe_exits_with_error(run, tmp_path, capsys, recipe, message):
    (tmp_path / "mine.json").write_text(recipe)
    with pytest.raises(SystemExit, match="1"):
        run("forecast", "--recipe", tmp_path / "mine.json")
    assert message in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_schema_mismatch_exits_with_error(run, tmp_path, capsys):
    pq.write_table(
        make_arrow_table("sites", []).drop_columns("pooled"), tmp_path / "sites.parquet"
    )
    with pytest.raises(SystemExit, match="1"):
        run("forecast")
    assert "table sites: column pooled is missing" in capsys.readouterr().err
