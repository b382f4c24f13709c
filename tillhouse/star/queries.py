"""Standalone queries that each build one dimension or fact table from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.extract import read_extract
from tillhouse.star import dimensions
from tillhouse.star.code_usage import code_usage
from tillhouse.star.facts import FactLoader


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with dense surrogate keys, sign-up cohort and home province, excluding contact details."""
    return dimensions.dim_customer(read_extract(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with the category hierarchy flattened to category and family."""
    return dimensions.dim_product(read_extract(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension referenced by all date keys."""
    return dimensions.dim_date(read_extract(spark, source_dir))


def dim_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return provinces with ISO codes, plus an unknown member."""
    return dimensions.dim_province(read_extract(spark, source_dir))


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores with their location, plus a member for the online store."""
    return dimensions.dim_store(read_extract(spark, source_dir))


def dim_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the members of the five static code dimensions, each with its source row count."""
    return code_usage(read_extract(spark, source_dir))


def fact_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return loaded orders with dimension keys, line item totals, and sales and average ticket measures."""
    return FactLoader(read_extract(spark, source_dir)).fact_sales_order()


def fact_sales_order_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with the product key and the order's dimension keys."""
    return FactLoader(read_extract(spark, source_dir)).fact_sales_order_item()


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments with order and payment date keys and the minutes from order to payment."""
    return FactLoader(read_extract(spark, source_dir)).fact_payment()


def fact_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipments with milestone date keys and the lead times between order, dispatch and delivery."""
    return FactLoader(read_extract(spark, source_dir)).fact_shipment()


def fact_web_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web sessions with their duration and customer, traffic source and device keys."""
    return FactLoader(read_extract(spark, source_dir)).fact_web_session()


def fact_nps_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return NPS responses with their group and ``nps_points``, whose average is the Net Promoter Score."""
    return FactLoader(read_extract(spark, source_dir)).fact_nps_response()
