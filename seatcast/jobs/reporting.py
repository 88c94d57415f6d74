"""Summary tables that a job reports alongside its result."""

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seatcast.session import run_concurrently
from seatcast.sources import files

log = logging.getLogger("seatcast")

Report = dict[str, list[dict]]


def build_report(spark: SparkSession, **tables: DataFrame | list[dict]) -> Report:
    """Collect and log named summary tables. Each must have a small, fixed number of rows."""

    def collect_rows(table: DataFrame | list[dict]) -> list[dict]:
        return (
            [row.asDict() for row in table.collect()]
            if isinstance(table, DataFrame)
            else table
        )

    results = run_concurrently(
        spark, *(partial(collect_rows, table) for table in tables.values())
    )
    report = dict(zip(tables, results))
    for name, rows in report.items():
        log.info("%s: %s", name, json.dumps(rows, default=str))
    return report


def report_to_json(report: Report) -> str:
    return json.dumps(report, indent=1, default=str)


@dataclass(frozen=True)
class JobResult:
    rows: DataFrame
    report: Report

    def save_report(self, path: str) -> None:
        """Write the report as JSON, overwriting any existing file."""
        files.publish_text(self.rows.sparkSession, path, report_to_json(self.report))
