"""Predefined jobs, with one module per subject area.

Every job takes ``(spark, raw_dir, settings)`` and returns a DataFrame. Some also write tables to the configured
warehouse. Where a job's result can be specified exactly, ``sql/<job>.sql`` is an independent DuckDB reference query
over the raw tables, assuming the default settings. The tests compare each job's output against its reference query.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Return the complete DuckDB reference query for each job that has one, keyed by job name."""
    return {
        name: prepend_shared_sql(statement)
        for name, statement in _read_sql_files("sql").items()
    }


def prepend_shared_sql(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that a statement references, directly or transitively."""
    shared_ctes = _read_sql_files("sql/shared")

    def resolve_dependencies(sql: str) -> list[str]:
        direct_deps = [name for name in shared_ctes if re.search(rf"\b{name}\b", sql)]
        return [
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    definitions = ", ".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(statement))
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
        if definitions
        else statement
    )


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    entries = (
        entry
        for entry in files(__name__).joinpath(folder).iterdir()
        if entry.name.endswith(".sql")
    )
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text(encoding="utf-8"))
            for entry in entries
        )
    )
