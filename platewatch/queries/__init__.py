"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of Parquet inputs, as described in ``sources.datasets``, and is never
modified. A query that runs a job does so in a new warehouse under the session's shared directory
and returns the job's output table.

Each module has a companion ``NAME_sql`` module with unoptimised reference implementations in
DuckDB SQL. The tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

MODULES = (
    "loading",
    "intake",
    "coordinates",
    "searches",
    "quality",
    "reports",
    "streams",
)


def get_queries_by_name() -> dict[str, Callable]:
    """Return all queries by name. Every public function defined in ``MODULES`` is a query."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{module}") for module in MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
