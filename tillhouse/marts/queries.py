"""Entry points that each build a single mart from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import sales
from tillhouse.operators.periods import PERIOD_COLUMNS
from tillhouse.sources.storage import materialize
from tillhouse.star.model import load_source_model


def mart_sales_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, valid orders and average order value by period, channel and province."""
    return sales.sales_kpi(load_source_model(spark, source_dir))


def mart_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and amounts by period, channel, province and status."""
    return sales.order_status(load_source_model(spark, source_dir))


def mart_sales_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's units, revenue, rank and share by period, channel and province."""
    return sales.sales_product(load_source_model(spark, source_dir))


def mart_product_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of months in which each product ranked first by revenue and by units."""
    return sales.product_leaders(
        sales.monthly_product_sales(load_source_model(spark, source_dir))
    )


def mart_payment_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment and failure counts by period, channel and payment method."""
    return sales.payment_kpi(load_source_model(spark, source_dir))
