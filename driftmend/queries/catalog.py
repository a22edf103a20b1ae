"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftmend.queries import (
    drift,
    incremental,
    profiles,
    quality,
    repair,
    repair_logs,
    reporting,
    source_files,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public query functions by name, in build, analysis and repair order."""
    build_modules = (reporting, incremental, source_files)
    analysis_modules = (versions, quality, profiles, drift)
    repair_modules = (repair, repair_logs)
    return {
        name: function
        for module in (*build_modules, *analysis_modules, *repair_modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
