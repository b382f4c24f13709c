"""Temporary view registration for Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each table as a read-only temporary view and return the view names.

    Spark allows ``INSERT`` into a view that is a plain file scan. The no-op filter prevents this,
    and the optimizer removes it at query time.
    """
    for name, df in tables.items():
        df.filter(lit(True)).createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{name}" for name in tables]
