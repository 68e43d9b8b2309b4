"""Registry of named queries: the public functions in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "service",
    "streaming",
    "warehouse",
    "reports",
    "stats",
    "features",
    "models",
    "evaluation",
    "text",
    "vectors",
    "graph",
    "web",
)


def get_query_registry() -> dict[str, Query]:
    """Map names to queries. Each takes a session and a data directory and returns a DataFrame."""
    modules = (
        importlib.import_module(f"delaycast.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
