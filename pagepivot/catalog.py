"""All queries by name. Each is a function of a session and a folder of input tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("operators", "plans", "sources", "analytics", "streaming", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"pagepivot.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
