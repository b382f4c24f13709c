"""Point-in-time order status, promised shipping dates, survey scheduling and customer dormancy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    hour,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse import staging
from tillhouse.functions.business_days import BusinessCalendar
from tillhouse.functions.dates import as_date, days_before, hours, timestamp_ntz_lit
from tillhouse.functions.values import holds, alias_columns
from tillhouse.operators.frames import join_copartitioned
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract


def status_as_of(extract: Extract, cutoff: datetime) -> DataFrame:
    """Derive order, payment and shipment statuses as of the cutoff, using only milestone timestamps.

    Orders placed after the cutoff are excluded, and later milestone timestamps are set to null.
    """

    def has_reached(milestone: str) -> Column:
        return holds(col(milestone) <= timestamp_ntz_lit(cutoff))

    def build_statuses(order_status: str, payment_status: str) -> Column:
        return struct(
            *alias_columns(
                order_status=lit(order_status), payment_status=lit(payment_status)
            )
        )

    is_carry_out = col("is_carry_out")
    state = (
        when(has_reached("failed_at"), build_statuses("CANCELLED", "FAILED"))
        .when(~has_reached("paid_at"), build_statuses("CREATED", "PENDING"))
        .when(has_reached("cancelled_at"), build_statuses("CANCELLED", "REFUNDED"))
        .when(has_reached("refunded_at"), build_statuses("REFUNDED", "REFUNDED"))
        .when(
            is_carry_out | has_reached("delivered_at"),
            build_statuses("FULFILLED", "PAID"),
        )
        .otherwise(build_statuses("PAID", "PAID"))
    )
    shipment_status = (
        when(is_carry_out | ~has_reached("paid_at"), None)
        .when(has_reached("cancelled_at"), "CANCELLED")
        .when(has_reached("delivered_at"), "DELIVERED")
        .when(has_reached("shipped_at"), "SHIPPED")
        .otherwise("READY")
    )
    orders = _with_milestones(
        extract,
        extract["sales_order"].filter(col("order_date") <= timestamp_ntz_lit(cutoff)),
    )
    return orders.withColumn("state", state).select(
        "order_id",
        "state.*",
        shipment_status.alias("shipment_status"),
        *(
            when(has_reached(name), col(name)).alias(name)
            for name in ("paid_at", "shipped_at", "delivered_at")
        ),
    )


def compute_promised_dates(extract: Extract) -> DataFrame:
    """Compute the promised dispatch and delivery dates for each paid shipment and flag any that were missed.

    Orders paid before the daily cutoff on a business day are due for dispatch that day; all others on the next one.
    """
    settings = extract.settings
    shipments = extract["shipment"]
    calendar = BusinessCalendar(settings.holidays)
    payments = (
        staging.first_payments(extract)
        .filter(isnotnull("paid_at"))
        .select("order_id", "paid_at")
    )
    missed_cutoff = (hour("paid_at") >= settings.dispatch_cutoff_hour).cast("int")
    promised_dates = {
        "promised_dispatch_date": calendar.day("dispatch_day"),
        "promised_delivery_date": calendar.day(
            col("dispatch_day") + settings.transit_business_days
        ),
    }
    return (
        lookup(deduplicate(shipments), payments, "order_id", "inner", like=shipments)
        .withColumn("ready_on", date_add(as_date("paid_at"), missed_cutoff))
        .withColumn("dispatch_day", calendar.number("ready_on"))
        .withColumns(promised_dates)
        .select(
            "shipment_id",
            "order_id",
            *promised_dates,
            (as_date("shipped_at") > col("promised_dispatch_date")).alias(
                "dispatched_late"
            ),
            (as_date("delivered_at") > col("promised_delivery_date")).alias(
                "delivered_late"
            ),
        )
    )


def survey_schedule(extract: Extract) -> DataFrame:
    """Schedule a survey for each paid, uncancelled order, a configured number of days after delivery or carry-out."""
    settings = extract.settings
    due_date = when(
        col("is_carry_out"),
        date_add(as_date("order_date"), settings.survey_days_after_carry_out),
    ).otherwise(date_add(as_date("delivered_at"), settings.survey_days_after_delivery))
    due_at = due_date.cast("timestamp_ntz") + hours(settings.survey_hour)
    return (
        _with_milestones(extract, extract["sales_order"])
        .filter(isnotnull("paid_at") & isnull("cancelled_at"))
        .select("order_id", "customer_id", "channel_id", due_at.alias("due_at"))
        .filter(isnotnull("due_at"))
    )


def dormant_customers(extract: Extract) -> DataFrame:
    """Return customers whose last order, or signup if they never ordered, is older than its dormancy threshold."""
    settings = extract.settings
    last_orders = (
        extract["sales_order"]
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_at"))
    )
    is_lapsed = col("last_order_at") < days_before(
        settings.snapshot, settings.dormant_after_order_days
    )
    is_old_account = col("created_at") < days_before(
        settings.snapshot, settings.dormant_after_signup_days
    )
    reason = when(is_lapsed, "no_recent_order").when(
        isnull("last_order_at") & is_old_account, "never_ordered"
    )
    idle_days = datediff(
        lit(settings.snapshot.date()), as_date(coalesce("last_order_at", "created_at"))
    )
    return (
        extract["customer_account"]
        .join(last_orders, "customer_id", "left")
        .select(
            "customer_id",
            reason.alias("reason"),
            "last_order_at",
            idle_days.alias("idle_days"),
        )
        .filter(isnotnull("reason"))
    )


def _with_milestones(extract: Extract, orders: DataFrame) -> DataFrame:
    """Deduplicate orders and left join each to its first payment and first shipment."""
    payments = staging.first_payments(extract)
    shipments = staging.first_shipments(extract)
    return staging.with_carry_out(
        extract,
        join_copartitioned(
            "order_id", deduplicate(orders), payments, shipments, how="left"
        ),
    )
