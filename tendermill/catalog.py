"""Registry of named queries: the public functions in each package's ``queries.py``."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "reports", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query functions by name. Each takes a SparkSession and a dataset directory."""
    modules = [
        import_module(f"tendermill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
