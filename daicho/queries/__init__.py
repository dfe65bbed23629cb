"""Predefined jobs and reports over a data directory.

Each takes ``(spark, data_dir)``, reads the directory's tables in full and returns a DataFrame. Queries that
write data use a new store in the cluster's shared directory; the data directory is never modified.

Constants ending in ``_SQL`` are reference implementations in plain SQL (DuckDB dialect) and are not
optimized for scale. The tests check that both produce the same result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daicho.queries import (
    deliveries,
    estimates,
    history,
    ledger,
    lines,
    merging,
    quality,
    serving,
    streams,
    syncing,
)

QUERY_MODULES = (
    syncing,
    deliveries,
    lines,
    quality,
    merging,
    serving,
    history,
    ledger,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
