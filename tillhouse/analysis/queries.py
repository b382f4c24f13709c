"""Query entry points that run each analysis against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import (
    categories,
    conversion,
    customers,
    estimates,
    satisfaction,
)
from tillhouse.sources.extract import read_extract
from tillhouse.sources.storage import create_scratch_dir, store


def cohort_repurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly buyers, repeat buyers and sales for each sign-up cohort."""
    return customers.cohort_repurchase(read_extract(spark, source_dir))


def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return failed orders, recovered orders and the unrecovered amount per payment method."""
    return customers.failed_payment_recovery(read_extract(spark, source_dir))


def linked_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared emails or addresses."""
    return customers.linked_customer_groups(read_extract(spark, source_dir))


def session_conversion_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the session conversion rate per traffic source."""
    return conversion.conversion_by_source(read_extract(spark, source_dir))


def nps_by_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return NPS by the rated order's delivery time in days."""
    return satisfaction.nps_by_delivery_delay(read_extract(spark, source_dir))


def score_delay_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress the survey score on delivery time in days, overall and per province."""
    return satisfaction.score_delay_regression(read_extract(spark, source_dir))


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up product sales through every level of the category hierarchy."""
    return categories.category_sales_rollup(read_extract(spark, source_dir))


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one sketch per day and traffic source, and use them to estimate active users per period."""
    sketches = estimates.build_daily_user_sketches(read_extract(spark, source_dir))
    return estimates.estimate_active_users(
        store(sketches, create_scratch_dir(spark, "sketches"), "daily_users")
    )


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery time by carrier and province."""
    return estimates.estimate_delivery_percentiles(read_extract(spark, source_dir))
