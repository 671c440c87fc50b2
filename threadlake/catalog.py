"""Registry of the library's queries, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.ingest",
    "plans.prepare",
    "plans.quality",
    "plans.history",
    "plans.archive",
    "plans.analytics",
    "plans.network",
    "plans.models",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"threadlake.{package}.queries") for package in _QUERY_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_options(query: Query) -> dict[str, Any]:
    """Return a query's parameters after ``spark`` and ``data_dir``, mapped to their defaults."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}
