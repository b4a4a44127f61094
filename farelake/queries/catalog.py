"""Registry of the queries and their reference SQL, keyed by query name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from farelake import queries

_QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in iter_modules(queries.__path__)
    if module.name not in ("catalog", "inputs", "sql_terms")
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

QUERY_SQL: dict[str, str] = {
    name.removesuffix("_SQL").lower(): sql
    for module in _QUERY_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
