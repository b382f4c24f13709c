"""Entry points that refresh each streaming table from a source directory.

Repeated calls with the same output directory are incremental: only files added since the last run are processed.
Without an output directory, all files are processed into a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import create_scratch_dir
from tillhouse.streaming import tables


def stream_daily_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily order counts and sales by channel and province."""
    return tables.DAILY_SALES.catch_up(
        spark, source_dir, output_dir or create_scratch_dir(spark, "stream")
    )


def stream_daily_active_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily session counts and exact active user counts."""
    return tables.DAILY_ACTIVE_USERS.catch_up(
        spark, source_dir, output_dir or create_scratch_dir(spark, "stream")
    )


def stream_rolling_nps(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return NPS per channel over a four-week window that slides weekly."""
    return tables.ROLLING_NPS.catch_up(
        spark, source_dir, output_dir or create_scratch_dir(spark, "stream")
    )


def stream_unpaid_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return orders with no payment made by the deadline."""
    return tables.UNPAID_ORDERS.catch_up(
        spark, source_dir, output_dir or create_scratch_dir(spark, "stream")
    )
