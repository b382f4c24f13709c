"""Customer analyses: cohort repurchases, failed payment recovery and account linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse import staging
from tillhouse.codes import PAYMENT_METHODS
from tillhouse.functions.dates import hours, month_key, month_label, month_key_diff
from tillhouse.functions.numbers import (
    zero_if_null,
    share,
    sum_where,
    sum_columns,
    cast_money_total,
)
from tillhouse.functions.values import holds, is_non_empty, alias_columns
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.skew import lookup
from tillhouse.operators.timeline import asof_join_max
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize
from tillhouse.star.conformed import loaded_orders


def cohort_repurchase(extract: Extract) -> DataFrame:
    """Return buyers, repeat buyers and sales by sign-up cohort and calendar months since sign-up.

    A repeat buyer is a customer who also made a purchase in an earlier month.
    """
    cohorts = extract["customer_account"].select(
        "customer_id", month_key("created_at").alias("cohort")
    )
    buyer_months = (
        loaded_orders(extract)
        .filter("is_sale")
        .groupBy("customer_id", month_key("order_date").alias("month"))
        .agg(count("*").alias("sale_orders"), *sum_columns("total_amount"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_metrics = (
        buyer_months.join(cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(
            *alias_columns(
                buyers=count("*"),
                repeat_buyers=count_if(col("month") > col("first_month")),
            ),
            *sum_columns("sale_orders", "total_amount"),
        )
    )
    return cohort_metrics.join(
        cohorts.groupBy("cohort").agg(count("*").alias("cohort_size")), "cohort"
    ).select(
        month_label("cohort").alias("cohort_month"),
        month_key_diff("cohort", "month").cast("int").alias("months_since_signup"),
        "cohort_size",
        "buyers",
        "repeat_buyers",
        "sale_orders",
        cast_money_total("total_amount").alias("sales_amount"),
        share("buyers", "cohort_size").alias("buyer_share"),
    )


def failed_payment_recovery(extract: Extract) -> DataFrame:
    """Return failed orders, recovered orders and the unrecovered amount per payment method.

    A failed order counts as recovered if the same customer has a later sale within the recovery window.
    """
    required_columns = [
        "customer_id",
        "order_date",
        "total_amount",
        "payment_method_key",
        "is_sale",
        "is_failed",
    ]
    orders = materialize(loaded_orders(extract).select(*required_columns))
    window_end = col("order_date") + hours(extract.settings.recovery_hours)
    failed_orders = orders.filter("is_failed").withColumn("at", window_end)
    sales = orders.filter("is_sale").select(
        "customer_id", *alias_columns(at="order_date", last_sale_at="order_date")
    )
    is_recovered = holds(col("last_sale_at") > col("order_date"))
    return (
        asof_join_max(
            failed_orders, sales, ["customer_id"], "at", like=[extract["sales_order"]]
        )
        .groupBy(PAYMENT_METHODS.code("payment_method_key").alias("method_code"))
        .agg(
            *alias_columns(
                failed_orders=count("*"),
                recovered_orders=count_if(is_recovered),
                failed_amount=cast_money_total(F.sum("total_amount")),
                lost_amount=cast_money_total(
                    zero_if_null(sum_where(~is_recovered, "total_amount"))
                ),
                recovered_share=share(count_if(is_recovered), count("*")),
            )
        )
    )


def linked_customer_groups(extract: Extract) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by an identical email or a shared address."""
    accounts = extract["customer_account"]
    customer_addresses = staging.customer_addresses(extract)
    address_pairs = customer_addresses.select("address_id", "customer_id").distinct()
    matched_pairs = lookup(
        address_pairs,
        accounts.select("customer_id"),
        "customer_id",
        "left_semi",
        like=customer_addresses,
    )
    address_edges = build_edges_by_shared_value(
        materialize(matched_pairs), "customer_id", "address_id"
    )
    email_edges = build_edges_by_shared_value(
        accounts.filter(is_non_empty("email")), "customer_id", "email"
    )
    components = connected_components(address_edges.unionByName(email_edges))
    return components.select(
        *alias_columns(customer_id="node", group_id="component", group_size="size")
    )
