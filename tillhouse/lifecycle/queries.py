"""Queries that apply the lifecycle business rules to a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lifecycle import campaigns, pricing, progress
from tillhouse.sources.extract import read_extract


def order_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order, payment and shipment statuses as of the configured ``status_cut_off``."""
    extract = read_extract(spark, source_dir)
    return progress.status_as_of(extract, extract.settings.status_cut_off)


def reprice_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recalculate each order's total and compare it with the booked total."""
    return pricing.reprice(read_extract(spark, source_dir))


def promised_delivery_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shipment's promised dispatch and delivery dates, based on business days, with lateness flags."""
    return progress.compute_promised_dates(read_extract(spark, source_dir))


def campaign_order_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag each order with the campaigns active on its order date. Campaigns may overlap."""
    return campaigns.tag_orders(read_extract(spark, source_dir))


def survey_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer survey due time for each completed order."""
    return progress.survey_schedule(read_extract(spark, source_dir))


def dormant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dormant customers, who have either stopped ordering or never ordered."""
    return progress.dormant_customers(read_extract(spark, source_dir))
