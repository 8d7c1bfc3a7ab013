"""Registry of the queries and jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "sales", "inventory", "supply", "dashboards", "models")


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module. Each takes a SparkSession and a path."""
    module = import_module(f"tallyloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
