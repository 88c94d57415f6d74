"""Forecast, on Spark, which school offers turn into attending pupils."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatcast import queries
from seatcast.config import SEASON, Season
from seatcast.jobs import attendance_counts, boosted, csv_import, csv_models, forecast
from seatcast.jobs.forecast_history import ForecastHistory
from seatcast.jobs.recipes import LEAFWISE, PRODUCTION, BoostingRecipe, RecipeError
from seatcast.jobs.reporting import log
from seatcast.models.growth import BoostingSettings
from seatcast.models.saved import STUMPS
from seatcast.models.trees import TreeEnsemble
from seatcast.models.tuning import FULL_SEARCH, QUICK_SEARCH
from seatcast.operators.metrics import LABEL
from seatcast.plans import cohorts
from seatcast.plans.geography import GEOGRAPHY_TABLES, Geography
from seatcast.session import get_session
from seatcast.sources import files
from seatcast.sources.catalog import Sources
from seatcast.sources.schemas import TABLES, SchemaError
from seatcast.sources.stored_query import run_stored_query
from seatcast.streaming import admissions, attendance
from seatcast.streaming.feeds import read_feed

# Each stream, with the table whose files it follows.
_QUERY_SOURCE_TABLES = {
    "retained-pupils": "daily_status",
    "daily-attendance": "daily_status",
    "event-flags": "event_log",
    "first-offers": "offers",
    "offer-scores": "current_offers",
}

_MAX_DISPLAY_COLUMNS = 1000


class _Run:
    """One command's options, and what they refer to."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        rules = (
            Season.from_json(self._text(options.season)) if options.season else SEASON
        )
        self.season = rules.on(options.run_date or date.today())

    def _text(self, path: str | None) -> str | None:
        return path and files.read_text(self.spark, path)

    def _sources(self, names: Iterable[str] = TABLES) -> Sources:
        if self.options.catalog:
            return Sources.from_catalog(self.spark, self.options.catalog, names)
        return Sources.from_parquet(self.spark, self.options.data, names)

    def _model(self) -> TreeEnsemble:
        return (
            forecast.read_model(self.spark, self.options.model)
            if self.options.model
            else STUMPS
        )

    def _recipe(self, usual: BoostingRecipe = PRODUCTION) -> BoostingRecipe:
        path = self.options.recipe
        return boosted.read_recipe(self.spark, path) if path else usual

    def _emit(self, rows: DataFrame, name: str) -> None:
        """Write ``rows`` as Parquet under the output folder or, without one, show a few."""
        if not self.options.output:
            rows.show(truncate=False)
            return
        path = f"{self.options.output}/{name}.parquet"
        with files.publishing(self.spark, path) as staged:
            rows.write.parquet(staged)
        log.info("wrote %s", path)

    def forecast(self) -> None:
        """Fit on last season, then score and publish the open offers of one day."""
        options, season = self.options, self.season
        if options.model:
            sources = self._sources(cohorts.ENRICHED_SCORING_TABLES)
            offers = cohorts.enriched_scoring_table(sources, season)
            result = forecast.forecast_with_model(offers, self._model(), season)
        else:
            result = forecast.run_forecast(
                self._sources(),
                season.run_date,
                return_only=True,
                season=season,
                recipe=self._recipe(),
                training_sql=self._text(options.training_query),
                scoring_sql=self._text(options.scoring_query),
            )
        if options.return_only:
            result.rows.show(truncate=False)
        else:
            result.publish(options.output)

    def backfill(self) -> None:
        """Publish a forecast for each of several days that does not have one yet."""
        dates = self.options.dates
        folder = self.options.output
        done = forecast.backfill(
            self._sources(), dates, folder, self.season, self._recipe()
        )
        log.info("%d of %d dates were due", len(done), len(dates))

    def tune(self) -> None:
        """Search the boosting settings, and store the best as a recipe for the forecast."""
        options = self.options
        sources = self._sources(cohorts.ENRICHED_TRAINING_TABLES)
        tuning = boosted.tune_hyperparameters(
            cohorts.enriched_training_table(sources, self.season),
            self._recipe(),
            BoostingSettings(n_rounds=options.trees),
            QUICK_SEARCH if options.quick else FULL_SEARCH,
            output_dir=options.output,
        )
        tuning.save_recipe(f"{options.output}/recipe.json")
        self._emit(tuning.rows, "tuning_trials")

    def train(self) -> None:
        """Fit trees on all of last season, and store them for forecasts that only score."""
        sources = self._sources(cohorts.ENRICHED_TRAINING_TABLES)
        cohort = cohorts.enriched_training_table(sources, self.season)
        boosted.train_and_store(
            cohort, f"{self.options.output}/model.json", self._recipe(LEAFWISE)
        )

    def load_forecasts(self) -> None:
        """Load new and republished forecasts into the stored history, and count the band moves."""
        history = ForecastHistory(self.spark, self.options.output)
        loaded = history.load(self.options.forecasts)
        log.info("loaded the dates: %s", ", ".join(map(str, loaded)) or "none")
        moves = history.movements().groupBy("ds", "bands_moved").count()
        moves.orderBy("ds", "bands_moved", ascending=False).show()

    def import_csv(self) -> None:
        """Store CSV files as Parquet tables with inferred types, and describe their columns."""
        options = self.options
        for path in options.files:
            profile = csv_import.import_csv(
                self.spark, path, options.output, options.text
            )
            profile.show(_MAX_DISPLAY_COLUMNS, truncate=False)

    def fit(self) -> None:
        """Fit a regression or a network on your own cohort CSV, read by column name."""
        options = self.options
        geography = Geography(self._sources(GEOGRAPHY_TABLES), self.season)
        asked = (options.family, options.target, options.predictors)
        rows = csv_models.fit_from_csv(
            self.spark, options.csv, geography, *asked, self.season
        )
        self._emit(rows, f"{options.family}_fit")

    def sql(self) -> None:
        """Run a stored Spark SQL query over the sources, with :as_of bound."""
        as_of = self.options.as_of or self.season.as_of
        rows = run_stored_query(self._sources(), self._text(self.options.file), as_of)
        self._emit(rows, "stored_query")

    def query(self) -> None:
        """Run one of the named queries."""
        query = queries.get_query_registry()[self.options.name]
        offered = {"season": self.season, "output_dir": self.options.output}
        taken = {
            k: v for k, v in offered.items() if k in inspect.signature(query).parameters
        }
        if self.options.model:
            taken["model"] = self._model()
        self._emit(query(self.spark, self.options.data, **taken), self.options.name)

    def merge_attendance(self) -> None:
        """Merge the finished weeks of attendance into the stored counts."""
        table = attendance_counts.get_counts_table(self.spark, self.options.output)
        marks = self._sources(["daily_status"])["daily_status"]
        season = self.season
        weeks = attendance_counts.merge_new_loads(
            table, marks, season, today=season.run_date
        )
        log.info("merged the weeks of: %s", ", ".join(weeks) or "none")

    def stream(self) -> None:
        """Keep a table current from the Parquet files that land in a folder."""
        options = self.options
        feed = read_feed(
            self.spark,
            _QUERY_SOURCE_TABLES[options.name],
            options.feed,
            options.files_per_batch,
        )
        where = (options.output, self.season, options.interval)
        match options.name:
            case "retained-pupils":
                pupils = self._sources(["enrollee_info"])["enrollee_info"]
                live = attendance.emit_retained_pupils(feed, pupils, *where)
            case "daily-attendance":
                live = attendance.count_daily_attendance(feed, *where)
            case "event-flags":
                live = admissions.track_event_flags(feed, *where)
            case "first-offers":
                live = admissions.track_first_offers(
                    feed, options.output, options.interval
                )
            case _:
                geography = Geography(self._sources(GEOGRAPHY_TABLES), self.season)
                live = admissions.score_arriving_offers(
                    feed, geography, self._model(), *where
                )
        live.when_done().show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("seatcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def without_sources(action, needs_output: bool = True) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(action=action, catalog=None, run_date=None, season=None)
        options.add_argument(
            "--output", required=needs_output, help="folder to write to"
        )
        return options

    def command(action, needs_output: bool = False) -> argparse.ArgumentParser:
        options = without_sources(action, needs_output)
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--data", help="folder that holds <table>.parquet for each source"
        )
        if action is not _Run.query:
            source.add_argument(
                "--catalog", help="catalog namespace that holds the sources"
            )
        options.add_argument(
            "--run-date", type=date.fromisoformat, help="default: today"
        )
        options.add_argument(
            "--season", help="JSON file of season settings to override"
        )
        return options

    daily = command(_Run.forecast)
    daily.add_argument(
        "--return-only", action="store_true", help="show it and write nothing"
    )
    daily.add_argument(
        "--training-query", help="SQL file to use for the training cohort"
    )
    daily.add_argument("--scoring-query", help="SQL file to use for the open offers")
    backfill = command(_Run.backfill, True)
    backfill.add_argument("dates", nargs="+", type=date.fromisoformat)
    command(_Run.merge_attendance, True)

    tune = command(_Run.tune, True)
    tune.add_argument(
        "--trees", type=int, default=BoostingSettings.n_rounds, help="at most"
    )
    tune.add_argument(
        "--quick", action="store_true", help="try fewer values of each setting"
    )
    for options in (daily, backfill, tune, command(_Run.train, True)):
        options.add_argument("--recipe", help="JSON file of predictors and settings")

    fit = command(_Run.fit)
    fit.add_argument("family", choices=csv_models.FAMILIES)
    fit.add_argument("csv", help="file or folder of the cohort, with a header")
    fit.add_argument("--target", default=LABEL, help="the column to predict")
    fit.add_argument("--predictors", nargs="+", help="default: the family's usual ones")

    imported = without_sources(_Run.import_csv)
    imported.add_argument(
        "files", nargs="+", help="CSV files with a header, or folders of them"
    )
    imported.add_argument(
        "--text",
        nargs="*",
        default=csv_import.STRING_COLUMNS,
        help="columns that stay text",
    )
    without_sources(_Run.load_forecasts).add_argument(
        "forecasts", help="where they are published"
    )

    stored = command(_Run.sql)
    stored.add_argument("file")
    stored.add_argument(
        "--as-of", type=date.fromisoformat, help="default: 365 days before the run"
    )

    named = command(_Run.query)
    named.add_argument("name", choices=queries.get_query_registry(), metavar="name")

    stream = command(_Run.stream, True)
    stream.add_argument("name", choices=_QUERY_SOURCE_TABLES)
    stream.add_argument("--feed", required=True, help="folder in which the files land")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )

    for options in (daily, named, stream):
        options.add_argument(
            "--model", help="JSON file of a fitted tree model to score with"
        )
    return parser


def _validate_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    if options.command == "forecast":
        if not (options.output or options.return_only):
            parser.error("forecast needs --output or --return-only")
        if options.model and (
            options.recipe or options.training_query or options.scoring_query
        ):
            parser.error(
                "--model fits nothing, so it takes no recipe and no stored queries"
            )
    if options.command == "query" and options.model:
        if (
            "model"
            not in inspect.signature(
                queries.get_query_registry()[options.name]
            ).parameters
        ):
            parser.error(f"{options.name} does not use a saved model")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, query in queries.get_query_registry().items():
            print(f"{name}: {query.__doc__}")
        return
    _validate_options(parser, options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(_Run(SparkSession.getActiveSession() or get_session(), options))
    except (SchemaError, RecipeError) as error:
        parser.exit(1, f"seatcast: {error}\n")
