"""Ready-made results. Each is a function of a session and the folder that holds the sources."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seatcast.queries import (
    attendance,
    cohorts,
    evaluation,
    experiments,
    families,
    features,
    geography,
    reports,
)

_QUERY_MODULES = (
    cohorts,
    attendance,
    families,
    geography,
    features,
    experiments,
    evaluation,
    reports,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
