"""Job entry points that run on a source directory. Output defaults to a scratch directory scoped to the application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import console, gate
from tillhouse.plans.warehouse import refresh_warehouse
from tillhouse.sources.extract import read_extract
from tillhouse.sources.storage import create_scratch_dir


def warehouse_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild, validate, write and export the star schema and marts. Return the published tables with row counts."""
    output_dir = output_dir or create_scratch_dir(spark, "warehouse")
    return refresh_warehouse(read_extract(spark, source_dir), output_dir).manifest


def strict_load_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract only if it needs no cleansing. Return each table's violation counts and pass/fail status."""
    return gate.publish_if_valid(
        spark, source_dir, output_dir or create_scratch_dir(spark, "gate")
    )


def order_load_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected orders and their rejection reasons to a quarantine table, and return it."""
    return gate.quarantine_orders(
        read_extract(spark, source_dir),
        output_dir or create_scratch_dir(spark, "quarantine"),
    )


def adhoc_sql_views(
    spark: SparkSession, source_dir: str, statement: str = console.SALES_BY_LAYER_SQL
) -> DataFrame:
    """Run SQL against the source, star schema and mart views. The default query reconciles sales across all three."""
    return console.run_sql(spark, source_dir, statement)
