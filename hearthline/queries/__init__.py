"""Predefined queries over the loaded tables. Each takes a SparkSession and the data directory.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the output path,
call the underlying job in :mod:`hearthline.plans` or :mod:`hearthline.streaming` directly.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "extracts",
    "profiling",
    "rates",
    "cleaning",
    "features",
    "districts",
    "outliers",
    "deliveries",
    "markets",
    "estimates",
    "models",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, collected from the public functions of :data:`QUERY_MODULES`."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
