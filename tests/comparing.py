"""Helpers for comparing Spark results with their SQL definitions."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillhouse.sources.schemas import SOURCES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# These queries return unrounded floating-point statistics. All other results must match exactly.
APPROX_MATCH_QUERIES = {"score_delay_regression", "reconcile_measures"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(source_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_nulls_first_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=_nulls_first_key)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=_nulls_first_key)[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, query: str, source_dir: str, *, exact: bool = True
) -> list[tuple]:
    """Assert that column names, types and rows match the query's result, and return the sorted rows."""
    relation = connect_duckdb(source_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))

    actual = collect_sorted_rows(df)
    expected = sorted(relation.fetchall(), key=_nulls_first_key)
    if exact:
        assert_same_rows(actual, expected)
    else:
        assert actual == [tuple(map(_approx_if_float, row)) for row in expected]
    return actual


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
