"""Predefined queries over a directory of Parquet input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the underlying jobs directly to choose the location.
The ``sql`` directory contains reference SQL that defines the expected results of most queries.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.plans import (
    archives,
    lookups,
    models,
    quality,
    reports,
    search,
    standardization,
    updates,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            standardization,
            archives,
            search,
            lookups,
            reports,
            quality,
            updates,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
