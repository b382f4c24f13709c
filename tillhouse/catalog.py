"""Registry of built-in queries, with reference SQL definitions for those that can be expressed in SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "star",
    "marts",
    "reports",
    "dashboard",
    "audit",
    "reconcile",
    "lifecycle",
    "analysis",
    "models",
    "streaming",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module by name. Each takes a SparkSession and a source directory."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def get_sql_definition(name: str) -> str:
    """Return a query's reference SQL as a single DuckDB statement over the source tables.

    The definitions are written for readability rather than scale. The tests validate the Spark jobs against them.
    """
    return prepend_sql_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_sql_dependencies(statement: str) -> str:
    """Prepend a statement's ``-- uses:`` dependencies, including transitive ones, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
