"""History table of all published forecasts, used to track how offers change between runs."""

import hashlib
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatcast.jobs.forecast import forecast_path, published_dates
from seatcast.jobs.reporting import log
from seatcast.plans.forecast import FORECAST_SCHEMA, forecast_movements
from seatcast.sources import csv_files, files
from seatcast.sources.stored_table import StoredTable


class ForecastHistory:
    """All rows of all loaded forecasts, stored with the full forecast schema.

    Each run date is loaded atomically as its own batch. A load writes a new directory and then a
    commit marker, without moving or modifying existing files, so readers always see either the
    complete old forecast or the complete new one for a date.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._table = StoredTable(
            spark, table_dir, FORECAST_SCHEMA, merge={}, compact_every=None
        )

    def load(
        self, forecasts_dir: str, run_dates: Iterable[date] | None = None
    ) -> list[date]:
        """Load published CSV forecasts (all by default) and return the new or updated dates.

        A republished date overwrites only its own rows. Dates can be loaded in any order.
        """
        spark, loaded_dates = self._spark, []
        for run_date in (
            published_dates(spark, forecasts_dir) if run_dates is None else run_dates
        ):
            path = files.resolve_published_path(
                spark, forecast_path(forecasts_dir, run_date)
            )
            if not csv_files.is_complete(spark, path):
                raise FileNotFoundError(
                    f"{forecasts_dir} has no complete forecast for {run_date}"
                )
            # Every write generates new file names, so their hash identifies the published version.
            version = hashlib.sha256(
                "/".join(files.list_names(spark, path)).encode()
            ).hexdigest()
            if self._table.edition(str(run_date)) != version:
                forecast_df = csv_files.read_csv(spark, path, FORECAST_SCHEMA)
                self._table.replace(str(run_date), forecast_df, version)
                log.info("loaded %s", path)
                loaded_dates.append(run_date)
        return loaded_dates

    def rows(self) -> DataFrame:
        return self._table.read()

    def movements(self) -> DataFrame:
        return forecast_movements(self.rows())
