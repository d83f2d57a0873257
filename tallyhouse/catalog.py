"""Catalog of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "reports",
    "baskets",
    "streaming",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries keyed by name. Each takes a session and a data directory; other parameters are optional."""
    modules = (import_module(f"tallyhouse.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
