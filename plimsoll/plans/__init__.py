"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The `*_sql` modules define equivalent DuckDB SQL queries, used to validate the results independently.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "ingest",
    "archive",
    "messages",
    "collections",
    "draught",
    "weather",
    "tracks",
    "streams",
    "learning",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in this package's query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
