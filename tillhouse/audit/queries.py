"""Entry points for running the full audit or a single rule set against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import amounts, integrity, lifecycle, timing
from tillhouse.audit.report import build_audit_report
from tillhouse.audit.summary import build_monthly_summary
from tillhouse.sources.extract import read_extract
from tillhouse.sources.storage import create_scratch_dir


def source_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each rule's result, violation count and examples. The ``audit`` command adds the monthly summary."""
    return build_audit_report(
        read_extract(spark, source_dir), create_scratch_dir(spark, "findings")
    )


def monthly_source_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly KPIs directly from the source tables as an independent check on the dashboard."""
    return build_monthly_summary(read_extract(spark, source_dir))


def audit_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate IDs, emails, SKUs and province codes."""
    return integrity.repeated_keys(read_extract(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphan rows whose foreign key references a missing parent."""
    return integrity.missing_parents(read_extract(spark, source_dir))


def audit_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unknown codes, out-of-range scores, quantities below 1 and non-ASCII emails."""
    return integrity.bad_values(read_extract(spark, source_dir))


def audit_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find lines and orders whose prices, totals or tax do not reconcile."""
    return amounts.wrong_amounts(read_extract(spark, source_dir))


def audit_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose store, destination, shipping fee or shipment is inconsistent with their channel."""
    return lifecycle.fulfilment_conflicts(read_extract(spark, source_dir))


def audit_order_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders with the wrong number of payments or shipments, or an invalid status combination."""
    return lifecycle.state_conflicts(read_extract(spark, source_dir))


def audit_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments that are inconsistent with their status or order."""
    return lifecycle.payment_conflicts(read_extract(spark, source_dir))


def audit_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find shipments that are inconsistent with their status or payment."""
    return lifecycle.shipment_conflicts(read_extract(spark, source_dir))


def audit_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find post-snapshot timestamps, orders outside the reporting period or store hours, and negative session durations."""
    return timing.impossible_times(read_extract(spark, source_dir))


def audit_customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find activity that predates its customer account or address, and inactive customers with recent orders."""
    return timing.timeline_conflicts(read_extract(spark, source_dir))


def audit_shared_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer addresses used by more than one customer."""
    return timing.shared_addresses(read_extract(spark, source_dir))


def audit_orders_outside_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find online orders that were not placed during any of the customer's web sessions."""
    return timing.orders_outside_sessions(read_extract(spark, source_dir))


def audit_survey_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find NPS responses submitted before the customer was eligible for a survey."""
    return timing.early_responses(read_extract(spark, source_dir))
