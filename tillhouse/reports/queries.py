"""Entry points that compute each report from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import audience, experience, sales
from tillhouse.sources.extract import read_extract
from tillhouse.star.model import load_source_model

# Sort columns for displaying each multi-row report. A leading minus means descending.
DISPLAY_ORDER = {
    "monthly_sales_by_channel": ("year_month", "channel"),
    "sales_by_province": ("-sales_millions", "province"),
    "monthly_product_ranking": ("year_month", "revenue_rank", "product"),
    "product_mix_by_channel": ("channel", "-units", "product"),
    "orders_by_status": ("-orders", "status_code"),
    "payment_failure_rate": ("-failed_pct", "payment_method"),
    "growth_drivers": ("year",),
    "store_fulfilment_split": ("store_id",),
    "monthly_active_users": ("year_month",),
    "traffic_by_source": ("-sessions", "source"),
    "sessions_by_device": ("-sessions", "device"),
    "monthly_nps_by_channel": ("year_month", "channel"),
    "nps_distribution": ("channel", "nps_group"),
    "top_detractor_comments": ("channel", "year_month", "position"),
    "incident_complaints": ("channel", "position"),
    "delivery_time_by_province": ("-avg_days_order_to_door", "province"),
    "nps_vs_delivery": ("year_month",),
    "nps_by_home_province": ("-nps", "province"),
}


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all-time sales and their breakdown, valid orders, average ticket, active users and NPS."""
    return sales.headline_kpis(load_source_model(spark, source_dir))


def monthly_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales, valid orders and average ticket by channel."""
    return sales.monthly_sales_by_channel(load_source_model(spark, source_dir))


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and percentage of total sales by province."""
    return sales.sales_by_province(load_source_model(spark, source_dir))


def monthly_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by revenue within each month."""
    return sales.monthly_product_ranking(load_source_model(spark, source_dir))


def product_mix_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's units and percentage of revenue within each channel."""
    return sales.product_mix_by_channel(load_source_model(spark, source_dir))


def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count and total amount by status."""
    return sales.orders_by_status(load_source_model(spark, source_dir))


def payment_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of failed payments by payment method."""
    return sales.payment_failure_rate(load_source_model(spark, source_dir))


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down sales growth into buyers, orders per buyer and average ticket."""
    return sales.growth_drivers(load_source_model(spark, source_dir))


def store_fulfilment_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count carry-out and shipped orders by store."""
    return sales.store_fulfilment_split(read_extract(spark, source_dir))


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly logged-in users, sessions and logged-in percentage."""
    return audience.monthly_active_users(load_source_model(spark, source_dir))


def active_user_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active users with and without anonymous sessions."""
    return audience.active_user_definitions(load_source_model(spark, source_dir))


def traffic_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return session count, logged-in percentage and mean duration by traffic source."""
    return audience.traffic_by_source(load_source_model(spark, source_dir))


def sessions_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return session count and percentage of all sessions by device."""
    return audience.sessions_by_device(load_source_model(spark, source_dir))


def monthly_nps_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly response count and Net Promoter Score by channel."""
    return experience.monthly_nps_by_channel(load_source_model(spark, source_dir))


def nps_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count promoters, passives and detractors by channel."""
    return experience.nps_distribution(load_source_model(spark, source_dir))


def top_detractor_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three most frequent detractor comments per channel and month."""
    return experience.top_detractor_comments(load_source_model(spark, source_dir))


def incident_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three most frequent detractor comments per channel across the configured incident months."""
    model = load_source_model(spark, source_dir)
    return experience.top_detractor_comments_for_months(
        model, model.settings.incident_months
    )


def delivery_time_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean and 90th percentile of order-to-delivery days by province."""
    return experience.delivery_time_by_province(load_source_model(spark, source_dir))


def nps_vs_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly online NPS with carrier transit time."""
    return experience.nps_vs_delivery(load_source_model(spark, source_dir))


def nps_by_home_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return online NPS by home province with that province's delivery time."""
    return experience.nps_by_home_province(load_source_model(spark, source_dir))
