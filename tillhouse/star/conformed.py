"""Conformed layer: deduplicated fact rows with their code keys, date keys and measures.

Customers, stores, addresses and products are still identified by their source ids. The fact builders add surrogate
keys, and reports that don't need those keys can read this layer directly. Codes are mapped to integers before any
shuffle; callers use ``texts`` to list the string columns that must be preserved as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, trim, when

from tillhouse import staging
from tillhouse.codes import (
    DETRACTOR,
    DEVICES,
    OFFLINE,
    ONLINE,
    ORDER_STATUSES,
    PASSIVE,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PROMOTER,
    TRAFFIC_SOURCES,
)
from tillhouse.functions.dates import (
    date_key,
    days_between,
    hours_between,
    minutes_between,
    seconds_between,
)
from tillhouse.functions.numbers import max_columns, zero_if_null
from tillhouse.functions.values import holds, alias_columns, literal_at, translate
from tillhouse.operators.frames import join_copartitioned
from tillhouse.operators.repeats import deduplicate, deduplicate_within_key
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize


def accepted_orders(extract: Extract) -> DataFrame:
    """Return orders with a valid channel, status and payment method and exactly one payment, joined to that payment."""
    is_valid = col("channel_id").isin(ONLINE, OFFLINE) & col("status").isin(
        *ORDER_STATUSES.codes
    )
    headers = (
        extract["sales_order"]
        .filter(is_valid)
        .select(
            "order_id",
            "order_date",
            "customer_id",
            "store_id",
            "shipping_address_id",
            "subtotal",
            "tax_amount",
            "shipping_fee",
            "total_amount",
            col("channel_id").alias("channel_key"),
            ORDER_STATUSES.key("status").alias("order_status_key"),
            staging.is_sale(extract.settings).alias("is_sale"),
        )
    )
    payments = _payments_by_order(extract).filter(
        ~col("several_payments") & isnotnull("payment_method_key")
    )
    return join_copartitioned(
        "order_id", deduplicate(headers), payments.drop("several_payments")
    ).withColumns(_order_measures())


def loaded_orders(extract: Extract) -> DataFrame:
    """Return the orders loaded into the warehouse: accepted orders with at least one line item."""
    return join_copartitioned(
        "order_id", accepted_orders(extract), _orders_with_lines(extract)
    )


def materialize_orders(orders: DataFrame) -> DataFrame:
    """Materialize orders for reuse across jobs. Derived columns are recomputed on read rather than stored."""
    measures = _order_measures()
    return materialize(orders.drop(*measures)).withColumns(measures)


def rejected_orders(extract: Extract) -> DataFrame:
    """Return the orders excluded from the load, each with the first matching rejection reason."""
    reason = (
        when(isnull("has_lines"), "no_items")
        .when(~col("channel_id").isin(ONLINE, OFFLINE), "unknown_channel")
        .when(isnull(ORDER_STATUSES.key("status")), "unknown_status")
        .when(isnull("payment_id"), "no_payment")
        .when(col("several_payments"), "several_payments")
        .when(isnull("payment_method_key"), "unknown_method")
    )
    lines = _orders_with_lines(extract).withColumn("has_lines", lit(True))
    return (
        join_copartitioned(
            "order_id",
            deduplicate(extract["sales_order"]),
            lines,
            _payments_by_order(extract),
            how="left",
        )
        .select(
            "order_id", reason.alias("reason"), "order_date", "status", "total_amount"
        )
        .filter(isnotnull("reason"))
    )


def get_order_payments(extract: Extract, orders: DataFrame) -> DataFrame:
    """Return one payment per loaded order. Orders already have the payment columns, except unrecognized status strings."""
    unknown_statuses = (
        extract["payment"]
        .filter(~col("status").isin(*PAYMENT_STATUSES))
        .select("order_id", "status")
    )
    return orders.join(
        materialize(unknown_statuses.distinct()), "order_id", "left"
    ).withColumns(
        {
            "payment_status": coalesce(
                literal_at(PAYMENT_STATUSES, "payment_status_key"), "status"
            ),
            "paid_date_key": date_key("paid_at"),
            "minutes_to_pay": minutes_between("order_date", "paid_at"),
        }
    )


def join_order_lines(extract: Extract, orders: DataFrame) -> DataFrame:
    """Join deduplicated line items to the given orders. Lines with unknown products are not filtered out."""
    source = extract["sales_order_item"]
    lines = lookup(
        deduplicate_within_key(source, "order_id"),
        orders.drop("discount_amount"),
        "order_id",
        "inner",
        like=source,
    )
    return lines.withColumn(
        "sales_line_total", zero_if_null(when(col("is_sale"), col("line_total")))
    )


def join_order_shipments(
    extract: Extract, orders: DataFrame, texts: Sequence[str] = ()
) -> DataFrame:
    """Join deduplicated shipments to the given orders and add milestone date keys and lead times."""
    source = extract["shipment"]
    flagged = source.withColumn("is_delivered", col("status") == "DELIVERED")
    shipments = deduplicate_within_key(
        flagged.withColumnRenamed("status", "shipment_status"),
        "order_id",
        texts,
        like=source,
    )
    return lookup(shipments, orders, "order_id", "inner", like=source).select(
        "*",
        *alias_columns(
            shipped_date_key=date_key("shipped_at"),
            delivered_date_key=date_key("delivered_at"),
            hours_to_ship=hours_between("order_date", "shipped_at"),
            days_to_deliver=days_between("shipped_at", "delivered_at"),
            days_order_to_door=days_between("order_date", "delivered_at"),
        ),
    )


def session_rows(extract: Extract) -> DataFrame:
    """Return web sessions without deduplicating, so that distinct counts avoid an extra shuffle."""
    return extract["web_session"].select(
        "session_id",
        "customer_id",
        *alias_columns(
            date_key=date_key("started_at"),
            traffic_source_key=TRAFFIC_SOURCES.key("source"),
            device_key=DEVICES.key("device"),
            is_logged_in=isnotnull("customer_id"),
            duration_seconds=seconds_between("started_at", "ended_at"),
        ),
    )


def responses(extract: Extract, texts: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated NPS responses from the online and offline channels, classified by Net Promoter group."""
    points = staging.nps_points()
    return deduplicate(
        extract["nps_response"].filter(col("channel_id").isin(ONLINE, OFFLINE)), texts
    ).select(
        "nps_id",
        "customer_id",
        "score",
        "comment",
        *alias_columns(
            date_key=date_key("responded_at"),
            channel_key="channel_id",
            nps_points=points,
            nps_group=translate(points, {100: PROMOTER, 0: PASSIVE}, DETRACTOR),
            is_promoter=(points > 0).cast("int"),
            is_passive=(points == 0).cast("int"),
            is_detractor=(points < 0).cast("int"),
            has_comment=holds(trim("comment") != ""),
        ),
    )


def _order_measures() -> dict[str, Column]:
    """Return the derived order columns. For non-sale orders, summed amounts are 0 and averaged amounts are null,
    so each KPI is a simple aggregate over one column."""
    gross = when(col("is_sale"), col("total_amount"))
    net = gross - col("tax_amount")
    return {
        "order_date_key": date_key("order_date"),
        "sale_count": col("is_sale").cast("int"),
        "sales_amount": zero_if_null(gross),
        "sales_net_amount": zero_if_null(net),
        "ticket_amount": gross,
        "ticket_net_amount": net,
    }


def _orders_with_lines(extract: Extract) -> DataFrame:
    return extract["sales_order_item"].select("order_id").distinct()


def _payments_by_order(extract: Extract) -> DataFrame:
    """Aggregate payments to one row per order id. Payment columns are valid only if ``several_payments`` is false."""
    payments = extract["payment"].select(
        "order_id",
        "payment_id",
        "amount",
        "paid_at",
        *alias_columns(
            payment_method_key=PAYMENT_METHODS.key("method"),
            payment_status_key=translate(
                "status",
                {code: key for key, code in enumerate(PAYMENT_STATUSES, start=1)},
            ),
            is_paid=col("status") == "PAID",
            is_failed=col("status") == "FAILED",
        ),
    )
    return payments.groupBy("order_id").agg(
        *max_columns(*payments.columns[1:]),
        (F.min("payment_id") < F.max("payment_id")).alias("several_payments"),
    )
