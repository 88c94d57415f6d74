"""What the queries return, stated plainly in DuckDB's SQL. The tests hold the two together.

These statements favour the obvious over the fast: they search all tracts for the nearest, and
try every set of predictors for a Shapley value. One that builds on others names them on a
``-- uses:`` line.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in entries if name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text("utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """The statements that ``statement`` builds on, each after those that it needs itself."""
    used: dict[str, str] = {}
    for line in statement.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).split():
                used |= {
                    **_resolve_dependencies(_read_sql(name)),
                    name: _read_sql(name),
                }
    return used


def inline_dependencies(statement: str) -> str:
    """``statement`` with everything that it uses spelled out, so it reads source tables only."""
    steps = [
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in _resolve_dependencies(statement).items()
    ]
    return (
        f"WITH {', '.join(steps)}\nSELECT * FROM (\n{statement})"
        if steps
        else statement
    )


def load_definition(name: str) -> str:
    return inline_dependencies(_read_sql(name))
