"""Staging transformations on the extract, shared by the load, audit and analysis jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillhouse.codes import PASSIVE_FROM, PROMOTER_FROM, UNKNOWN_PROVINCE
from tillhouse.config import Settings
from tillhouse.functions.values import holds, is_one_of
from tillhouse.operators.repeats import first_row_per_key, deduplicate
from tillhouse.operators.skew import (
    register_key_lineage,
    detect_hot_keys,
    lookup,
    filter_preserving_profile,
)
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize

_DETAIL_TABLES_BY_ID = {"order_item_id": "sales_order_item", "shipment_id": "shipment"}


def is_sale(settings: Settings) -> Column:
    """Return whether an order's ``status`` counts as a sale."""
    return is_one_of("status", settings.sale_statuses)


def nps_points() -> Column:
    """Map ``score`` to 100 for promoters, 0 for passives and -100 for detractors. The mean is the NPS."""
    return (
        when(col("score") >= PROMOTER_FROM, 100)
        .when(col("score") >= PASSIVE_FROM, 0)
        .otherwise(-100)
    )


def first_payments(extract: Extract) -> DataFrame:
    """Return the payment with the lowest ID for each order, with a ``several_payments`` flag."""
    return first_row_per_key(
        extract["payment"].withColumnRenamed("status", "payment_status"),
        "order_id",
        "several_payments",
    )


def first_shipments(extract: Extract) -> DataFrame:
    """Return the shipment with the lowest ID for each order, with a ``several_shipments`` flag."""
    shipments = extract["shipment"].withColumnRenamed("status", "shipment_status")
    return first_row_per_key(shipments, "order_id", "several_shipments")


def deliveries(extract: Extract) -> DataFrame:
    """Return deduplicated delivered shipments that have a delivery timestamp, inner-joined to their orders."""
    delivered = extract["shipment"].filter(
        (col("status") == "DELIVERED") & isnotnull("delivered_at")
    )
    shipments = deduplicate(
        delivered.select("shipment_id", "order_id", "carrier", "delivered_at")
    )
    return lookup(
        shipments,
        deduplicate(extract["sales_order"]),
        "order_id",
        "inner",
        like=extract["shipment"],
    )


def logged_in_sessions(extract: Extract) -> DataFrame:
    """Return sessions with a non-null ``customer_id``, including duplicates."""
    return filter_preserving_profile(extract["web_session"], isnotnull("customer_id"))


def order_skew_proxy(extract: Extract, df: DataFrame) -> DataFrame:
    """Return a cheap proxy with the same hot customer and address keys as ``df`` (orders, order lines or shipments).

    An order with a large share of all lines makes its customer and address hot keys, even if they have few orders.
    """
    orders = extract["sales_order"]
    detail_table = _DETAIL_TABLES_BY_ID.get(df.columns[0])
    hot_order_ids = (
        list(detect_hot_keys(extract[detail_table], "order_id")) if detail_table else []
    )
    if not hot_order_ids:
        return orders
    hot_orders = materialize(
        deduplicate(orders.filter(col("order_id").isin(hot_order_ids)))
    )
    return orders.unionByName(
        extract[detail_table].select("order_id").join(hot_orders, "order_id")
    )


def shipping_provinces(extract: Extract) -> DataFrame:
    """Return a lookup from ``shipping_address_id`` to ``province_id`` covering every address."""
    return extract["address"].select(
        col("address_id").alias("shipping_address_id"), "province_id"
    )


def with_province_id(
    extract: Extract, df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the shipping address's ``province_id``. If given, ``like`` is used to detect hot address keys."""
    like = order_skew_proxy(extract, df) if like is None else like
    return lookup(df, shipping_provinces(extract), "shipping_address_id", like=like)


def with_destination(
    extract: Extract, df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the shipping address's ``province`` name (``UNKNOWN_PROVINCE`` if unmatched) and ``shipping_tariff``."""
    provinces = extract["province"].select(
        "province_id", col("name").alias("province"), "shipping_tariff"
    )
    joined = lookup(
        with_province_id(extract, df, like),
        provinces,
        "province_id",
        like=extract["address"],
    )
    return joined.fillna({"province": UNKNOWN_PROVINCE})


def with_carry_out(extract: Extract, orders: DataFrame) -> DataFrame:
    """Add ``is_carry_out``, which flags in-store pickups: orders whose shipping address is their own store's."""
    stores = extract["store"].select(
        "store_id", col("address_id").alias("store_address_id")
    )
    joined = lookup(orders, stores, "store_id", like=extract["sales_order"])
    return joined.withColumn(
        "is_carry_out", holds(col("store_address_id") == col("shipping_address_id"))
    )


def store_addresses(extract: Extract) -> DataFrame:
    """Return the distinct store address IDs as ``shipping_address_id``."""
    return (
        extract["store"]
        .select(col("address_id").alias("shipping_address_id"))
        .distinct()
    )


def unpivot_order_addresses(extract: Extract) -> DataFrame:
    """Unpivot each order's billing and shipping addresses into ``role`` and ``address_id``, dropping nulls."""
    orders = extract["sales_order"]
    roles = ["billing_address_id", "shipping_address_id"]
    unpivoted = orders.unpivot(
        ["order_id", "customer_id", "order_date"], roles, "role", "address_id"
    )
    unpivoted = unpivoted.filter(isnotnull("address_id"))
    return register_key_lineage(
        unpivoted,
        order_id=[(orders, "order_id")],
        address_id=[(orders, role) for role in roles],
    )


def customer_addresses(extract: Extract) -> DataFrame:
    """Return ``customer_id`` and ``address_id`` for every non-store address on an order, including duplicates."""
    addresses = unpivot_order_addresses(extract).filter(
        col("address_id") > extract.settings.last_store_address_id
    )
    return addresses.select("customer_id", "address_id")
