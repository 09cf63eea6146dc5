"""Entry points for all jobs and reports: `query(spark, data_dir)` returns a DataFrame.

`data_dir` is a directory of source tables. Queries that persist data write to a new directory under
`spark.checkpoint.dir`; to choose the output path, call the job in `plans` or `streaming` directly.

Most queries have a matching `..._SQL` constant: a simple, unoptimised DuckDB reference
implementation that the tests compare the query's result against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "sources",
    "warehouse",
    "reports",
    "dashboard",
    "recommendations",
    "segments",
    "clustering",
    "incremental",
    "streams",
    "estimates",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the modules in `AREAS`), keyed by name."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in AREAS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
