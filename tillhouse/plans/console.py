"""Expose every layer as named views for ad hoc SQL."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.build import build_lazy_marts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.extract import read_extract, discover_undeclared_tables
from tillhouse.sources.storage import run_concurrently
from tillhouse.sources.views import register_views
from tillhouse.star.build import build_lazy_star
from tillhouse.star.model import SourceModel

# Reconciles monthly sales across the source table, the order fact and the sales mart.
SALES_BY_LAYER_SQL = """
    WITH source AS (
        SELECT left(CAST(order_date AS STRING), 7) AS year_month, count(*) AS source_rows
        FROM sales_order
        GROUP BY ALL
    ),
    star AS (
        SELECT year_month, sum(orders) AS loaded_orders, CAST(sum(sales) AS DECIMAL(22, 2)) AS star_sales
        FROM (
            SELECT order_date_key AS date_key, count(*) AS orders, sum(sales_amount) AS sales
            FROM fact_sales_order
            GROUP BY ALL
        )
        JOIN dim_date USING (date_key)
        GROUP BY ALL
    ),
    mart AS (
        SELECT period AS year_month, sales_amount AS mart_sales
        FROM mart_sales_kpi
        WHERE period_type = 'month' AND channel = 'Todos' AND province = 'Todas'
    )
    SELECT year_month, source_rows, loaded_orders, star_sales, mart_sales
    FROM source LEFT JOIN star USING (year_month) LEFT JOIN mart USING (year_month)
"""


def register_layers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    *,
    only: Container[str] | None = None,
) -> list[str]:
    """Register the source, star schema and mart tables as read-only views, and return the view names.

    With a ``warehouse``, the star schema and marts are read from storage. Otherwise they are computed at query time.
    Any undeclared CSV table in the source directory is also registered. If ``only`` is given, tables whose
    lowercase names are not in it are skipped without being opened.
    """
    extract = read_extract(spark, source_dir)
    star = warehouse.star if warehouse else build_lazy_star(extract)
    marts = warehouse.marts if warehouse else build_lazy_marts(SourceModel(extract))
    tables = ChainMap(
        extract, star, marts, discover_undeclared_tables(spark, source_dir)
    )
    table_names = [name for name in tables if only is None or name.lower() in only]
    return register_views(
        run_concurrently(spark, lambda name: tables[name], table_names)
    )


def run_sql(
    spark: SparkSession,
    source_dir: str,
    statement: str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a SQL statement, registering only the tables that it references, or all tables for ``SHOW``."""
    tokens = re.findall(r"\w+", statement.lower())
    register_layers(
        spark,
        source_dir,
        warehouse,
        only=None if tokens[:1] == ["show"] else set(tokens),
    )
    return spark.sql(statement)
