"""General-purpose column expressions for flags, strings, numbers and dates."""

import json
import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number. Spark's own cast would also accept "NaN", "Infinity" and "12d".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal that is constant-folded during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quoted(text: str) -> str:
    """Return ``text`` as a SQL literal.

    Strings with special characters are hex-encoded so that parser settings cannot alter them.
    """
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w |-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def to_flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def matches_any(column: str, values: Iterable[str]) -> Column:
    """Return 1 if the column exactly matches one of ``values``, including case and whitespace."""
    return to_flag(F.col(column).isin(*values))


def equals_any(column: str, values: Sequence[int | None]) -> Column:
    """Build a null-safe integer membership predicate that allows Parquet page skipping.

    With a long ``IN`` list, Parquet's page index would use only the minimum and maximum values.
    """

    def build_or_tree(predicates: Sequence[str]) -> str:
        mid = len(predicates) // 2
        return (
            f"({build_or_tree(predicates[:mid])} OR {build_or_tree(predicates[mid:])})"
            if mid
            else predicates[0]
        )

    predicates = [
        f"`{column}` <=> {'NULL' if value is None else f'{value:d}L'}"
        for value in values
    ]
    return F.expr(build_or_tree(predicates or ["false"]))


def occurred_on_or_before(column: str, cutoff_date: date) -> Column:
    """Return 1 if the date is on or before ``cutoff_date``."""
    return to_flag(F.col(column) <= F.lit(cutoff_date))


def days_since(start_date: Column | str, end_date: date) -> Column:
    """Return the signed number of calendar days from ``start_date`` to ``end_date``."""
    return F.datediff(F.lit(end_date), start_date)


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space, returning null if either is null."""
    return F.concat(first, F.lit(" "), second)


def id_after_delimiter(column: str, delimiter: str = ":", length: int = 50) -> Column:
    """Extract up to ``length`` characters after the first delimiter, or from the start if absent."""
    return F.substring(column, F.instr(column, delimiter) + 1, length)


def date_prefix(column: str) -> Column:
    """Extract the date part of a timestamp string, as a string."""
    return F.substring(column, 1, 10)


def coerce_numeric(column: str) -> Column:
    """Parse a string column as a double, returning null for non-numeric values."""
    text = F.col(column)
    return F.when(text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z"), text.try_cast("double"))


def fill_missing(column: str, default: float | None) -> Column:
    """Replace null and NaN with ``default``."""
    fill_value = F.lit(default).cast("double")
    return F.coalesce(F.nanvl(column, fill_value), fill_value)


def replace_outliers(value: Column, limit: float, default: float) -> Column:
    """Replace values above ``limit`` with ``default``. They are treated as errors, not clamped."""
    return F.when(value > limit, default).otherwise(value)


def bucketize(column: str, edges: Sequence[float], values: Sequence[float]) -> Column:
    """Map the column to its bucket's value, given ascending, inclusive upper ``edges``.

    ``values`` has one more entry than ``edges``. The last is used for null, NaN and anything above
    the highest edge.
    """
    *bucket_values, fallback = (f"double('{value}')" for value in values)
    when_clauses = [
        f"WHEN `{column}` <= double('{edge}') THEN {value}"
        for edge, value in zip(edges, bucket_values)
    ]
    return F.expr(
        f"CASE {' '.join(when_clauses)} ELSE {fallback} END"
        if when_clauses
        else fallback
    )


def log_powers(column: str, degree: int) -> list[Column]:
    """Return powers 1 to ``degree`` of the natural log. Zero yields infinities rather than null."""
    logarithm = F.when(F.col(column) == 0, float("-inf")).otherwise(F.log(column))
    return [F.pow(logarithm, power) for power in range(1, degree + 1)]


def ordinal_grade(column: str) -> Column:
    """Encode a grade as an integer, with 0 for kindergarten and null for unrecognised values."""
    grade = F.col(column)
    return F.when(grade == "K", 0).when(
        grade.rlike(r"\A[0-9]{1,2}\z"), grade.try_cast("int")
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
