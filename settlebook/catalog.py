"""Every named query of the library. Each takes a session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from settlebook.matching import queries as matching
from settlebook.models import queries as models
from settlebook.operators import queries as operators
from settlebook.plans import queries as plans
from settlebook.reports import queries as reports
from settlebook.sources import queries as sources
from settlebook.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module, by name."""
    return {
        name: function
        for module in (plans, sources, operators, reports, matching, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
