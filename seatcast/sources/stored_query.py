"""Run analyst-maintained cohort queries stored as Spark SQL text."""

import re
from datetime import date

from pyspark.sql import DataFrame

from seatcast.sources.catalog import Sources

# Matches a comment or a code token. Quoted text is one token, since it may contain comment markers.
_SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|(?P<code>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[^\s;])""",
    re.S,
)


def _strip_query_terminator(sql: str) -> str:
    """Remove trailing semicolons and comments from the query."""
    return sql[
        : max(
            (
                match.end()
                for match in _SQL_TOKEN_PATTERN.finditer(sql)
                if match["code"]
            ),
            default=0,
        )
    ]


def run_stored_query(sources: Sources, sql: str, as_of: date) -> DataFrame:
    """Run a single query that references source tables by name and the date as ``:as_of``.

    The date is bound as a typed parameter, never interpolated into the SQL. The tables are exposed
    as CTEs scoped to this statement, so the session's views are unaffected.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in sources.tables)
    escaped_sql = _strip_query_terminator(sql).replace("{", "{{").replace("}", "}}")
    statement = f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)"
    return sources.spark.sql(statement, args={"as_of": as_of}, **sources.tables)
