"""Discover the built-in queries: the public functions in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "operators",
    "sources",
    "quality",
    "upkeep",
    "monitoring",
    "evaluation",
    "explain",
    "campaigns",
    "training",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by qualified name, such as ``evaluation.decile_lift``."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"offerscore.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{package}.{name}"] = function
    return queries
