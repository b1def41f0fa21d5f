"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that run a job write its tables to a new scratch directory and return the stored output. The
``*_sql`` modules provide equivalent DuckDB SQL as an independent check.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "medallion",
    "scoring",
    "reports",
    "trends",
    "companies",
    "quality",
    "streams",
    "learning",
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all public query functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
