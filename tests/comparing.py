"""Order-insensitive row comparisons, with a tolerance for floating-point error."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from seatcast.sources.schemas import TABLES

Rows = DataFrame | Iterable[Sequence]

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def _sort_key(value, digits: int = 7):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item, digits) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, digits))
    return (0, 0) if value is None else (1, value)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by rounded values, breaking ties at higher precision so input order does not matter."""
    return _sort_key(row), _sort_key(row, 15)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows):
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the source tables; return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str):
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)
