"""Audit rules for consistency between orders, payments and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse import staging
from tillhouse.audit.rule_set import RuleSet
from tillhouse.codes import (
    OFFLINE,
    ONLINE,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    SHIPMENT_STATUSES,
)
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.values import any_of, holds, is_non_empty, is_one_of, translate
from tillhouse.operators.constraints import Check, find_violations
from tillhouse.operators.frames import join_copartitioned
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import lookup, lookup_ignoring_duplicates
from tillhouse.sources.extract import Extract

NO_SHIPMENT = None

# Allowed shipment statuses for each valid (order status, payment status) pair.
VALID_STATES = {
    ("CREATED", "PENDING"): [NO_SHIPMENT],
    ("PAID", "PAID"): ["READY", "SHIPPED"],
    ("FULFILLED", "PAID"): ["DELIVERED", NO_SHIPMENT],
    ("CANCELLED", "FAILED"): [NO_SHIPMENT],
    ("CANCELLED", "REFUNDED"): ["CANCELLED"],
    ("REFUNDED", "REFUNDED"): ["DELIVERED", NO_SHIPMENT],
}

# The payment methods that each channel accepts.
CHANNEL_METHODS = {ONLINE: ["CARD", "GATEWAY"], OFFLINE: ["CASH", "CARD", "TRANSFER"]}

# Whether (shipped_at, delivered_at) should be non-null for each shipment status.
SHIPMENT_MILESTONES = {
    "READY": (False, False),
    "SHIPPED": (True, False),
    "DELIVERED": (True, True),
    "CANCELLED": (False, False),
}


def fulfilment_conflicts(extract: Extract) -> DataFrame:
    """Find orders whose store, destination, shipping fee or shipment is inconsistent with their channel."""
    raw_orders = extract["sales_order"]
    shipment_flags = (
        extract["shipment"]
        .select("order_id")
        .distinct()
        .withColumn("has_shipment", lit(True))
    )
    store_addresses = staging.store_addresses(extract).withColumn(
        "sent_to_store", lit(True)
    )
    headers = deduplicate(
        raw_orders.withColumn(
            "was_paid", col("status").isin("PAID", "FULFILLED", "REFUNDED")
        )
    )
    orders = staging.with_carry_out(
        extract, join_copartitioned("order_id", headers, shipment_flags, how="left")
    )
    orders = staging.with_destination(
        extract, lookup(orders, store_addresses, "shipping_address_id", like=raw_orders)
    )

    is_online = col("channel_id") == ONLINE
    is_carry_out = col("is_carry_out")
    has_shipment = holds("has_shipment")
    has_shipping_fee = col("shipping_fee") != 0
    free_shipping_eligible = col("subtotal") >= extract.settings.free_shipping_from
    tariff_mismatch = col("shipping_fee") != col("shipping_tariff")
    return find_violations(
        orders,
        Check("store_matches_channel", is_online == isnotnull("store_id")),
        Check(
            "carry_out_has_no_shipping",
            is_carry_out & (has_shipping_fee | has_shipment),
        ),
        Check("online_not_to_store", is_online & col("sent_to_store")),
        Check(
            "shipping_tariff",
            ~is_carry_out
            & has_shipping_fee
            & (free_shipping_eligible | tariff_mismatch),
        ),
        Check("paid_online_has_shipment", is_online & col("was_paid") & ~has_shipment),
    )


def state_conflicts(extract: Extract) -> DataFrame:
    """Find orders with the wrong number of payments or shipments, or an invalid status combination."""
    # Encode statuses as integers first so that Spark can aggregate them without a sort.
    status_ids = {
        code: index
        for index, code in enumerate(
            [*ORDER_STATUSES.codes, *PAYMENT_STATUSES, *SHIPMENT_STATUSES]
        )
    }
    tables = ("sales_order", "payment", "shipment")
    encoded_status = translate("status", status_ids)
    encoded_extract = extract.replacing(
        **{
            table: extract[table].withColumn("status", encoded_status)
            for table in tables
        }
    )
    orders = deduplicate(
        encoded_extract["sales_order"].select("order_id", "status")
    ).withColumn("order_exists", lit(True))
    orders = join_copartitioned(
        "order_id", orders, staging.first_payments(encoded_extract), how="left"
    )
    orders = join_copartitioned(
        "order_id", orders, staging.first_shipments(encoded_extract), how="full"
    )
    is_valid = any_of(
        (col("status") == status_ids[order_status])
        & (col("payment_status") == status_ids[payment_status])
        & (
            isnull("shipment_id")
            if shipment_status is NO_SHIPMENT
            else col("shipment_status") == status_ids[shipment_status]
        )
        for (order_status, payment_status), shipment_statuses in VALID_STATES.items()
        for shipment_status in shipment_statuses
    )
    return find_violations(
        orders,
        Check(
            "exactly_one_payment",
            col("order_exists") & (isnull("payment_id") | col("several_payments")),
        ),
        Check("at_most_one_shipment", col("several_shipments")),
        Check("state_combination", isnotnull("payment_id") & ~holds(is_valid)),
    )


def payment_conflicts(extract: Extract) -> DataFrame:
    """Find payments whose fields conflict with their status, or whose amount, method or time conflicts with the order."""
    orders = deduplicate(
        extract["sales_order"].select(
            "order_id", "channel_id", "order_date", "total_amount"
        )
    )
    has_paid_at = isnotnull("paid_at")
    has_transaction_ref = is_non_empty("transaction_ref")
    has_inconsistent_fields = (
        (has_paid_at != is_one_of("status", ["PAID", "REFUNDED"]))
        | (has_transaction_ref & ~has_paid_at)
        | (has_paid_at & ~has_transaction_ref & ~is_one_of("method", ["CASH"]))
    )
    has_invalid_method = any_of(
        (col("channel_id") == channel) & ~is_one_of("method", methods)
        for channel, methods in CHANNEL_METHODS.items()
    )
    is_late = (
        seconds_between("order_date", "paid_at")
        > extract.settings.store_payment_seconds
    )
    payments = extract["payment"].withColumn(
        "is_contradictory", has_inconsistent_fields
    )
    return find_violations(
        lookup_ignoring_duplicates(
            payments, orders, "order_id", like=extract["payment"]
        ),
        Check("payment_fields", col("is_contradictory")),
        Check("payment_amount", col("amount") != col("total_amount")),
        Check("method_for_channel", has_invalid_method),
        Check("paid_after_order", col("paid_at") < col("order_date")),
        Check("store_payment_immediate", (col("channel_id") == OFFLINE) & is_late),
    ).distinct()


def shipment_conflicts(extract: Extract) -> DataFrame:
    """Find shipments whose timestamps or tracking number conflict with their status or payment, flagging each reason."""
    has_shipped_at = isnotnull("shipped_at")
    has_delivered_at = isnotnull("delivered_at")
    pre_join_flags = {
        "status_mismatch": any_of(
            (col("status") == status)
            & (
                (has_shipped_at != expect_shipped)
                | (has_delivered_at != expect_delivered)
            )
            for status, (
                expect_shipped,
                expect_delivered,
            ) in SHIPMENT_MILESTONES.items()
        ),
        "tracking_mismatch": has_shipped_at != is_non_empty("tracking_number"),
    }
    payments = staging.first_payments(extract).select("order_id", "paid_at")
    raw_shipments = extract["shipment"]
    shipments = lookup_ignoring_duplicates(
        raw_shipments.withColumns(pre_join_flags),
        payments,
        "order_id",
        like=raw_shipments,
    )
    flags = {
        "status_mismatch": holds("status_mismatch"),
        "tracking_mismatch": holds("tracking_mismatch"),
        "shipped_before_payment": holds(col("shipped_at") < col("paid_at")),
        "delivered_too_early": holds(col("delivered_at") <= col("shipped_at")),
    }
    return find_violations(
        shipments, Check("shipment_fields", any_of(flags.values()), **flags)
    ).distinct()


RULE_SETS = (
    RuleSet(
        "lifecycle",
        fulfilment_conflicts,
        [
            "store_matches_channel",
            "carry_out_has_no_shipping",
            "online_not_to_store",
            "shipping_tariff",
            "paid_online_has_shipment",
        ],
    ),
    RuleSet(
        "lifecycle",
        state_conflicts,
        ["exactly_one_payment", "at_most_one_shipment", "state_combination"],
    ),
    RuleSet(
        "lifecycle",
        payment_conflicts,
        [
            "payment_fields",
            "payment_amount",
            "method_for_channel",
            "paid_after_order",
            "store_payment_immediate",
        ],
    ),
    RuleSet("lifecycle", shipment_conflicts, ["shipment_fields"]),
)
