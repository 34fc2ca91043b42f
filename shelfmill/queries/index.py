"""Discover named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "selections counts correlations estimates catalog cleaning pages loads dumps collection"
).split()


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        import_module(f"shelfmill.queries.{module_name}")
        for module_name in _QUERY_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement that produces the same rows as ``query``, if there is one."""
    sql_module_name = f"{query.__module__}_sql"
    if find_spec(sql_module_name) is None:
        return None
    return getattr(import_module(sql_module_name), query.__name__.upper(), None)
