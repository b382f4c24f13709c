"""Reports on sales by product, channel and location, and on payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.codes import OFFLINE, ORDER_STATUSES, PAYMENT_METHODS
from tillhouse.functions.dates import month_label, date_key_to_month_key
from tillhouse.functions.numbers import (
    mean,
    to_millions,
    zero_if_null,
    percent,
    ratio,
    share,
    sum_where,
    sum_columns,
)
from tillhouse.functions.values import alias_columns
from tillhouse.marts.cells import channel_code
from tillhouse.marts.growth import yearly_sales
from tillhouse.marts.sales import monthly_product_sales
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.ranking import rank_within_group, sum_within_group
from tillhouse.operators.repeats import count_distinct_ids
from tillhouse.operators.skew import lookup_ignoring_duplicates
from tillhouse.sources.extract import Extract
from tillhouse.star.model import Model


def headline_kpis(model: Model) -> DataFrame:
    """Return one row of all-time KPIs: sales and their breakdown, valid orders, average ticket, active users and NPS."""
    amount_cols_by_alias = {
        "sales_millions": "sales_amount",
        "net_sales_millions": "sales_net_amount",
        "subtotal_millions": "subtotal",
        "tax_millions": "tax_amount",
        "shipping_millions": "shipping_fee",
    }
    sales_df = model.orders().agg(
        *(
            to_millions(zero_if_null(sum_where("is_sale", column)), 1).alias(alias)
            for alias, column in amount_cols_by_alias.items()
        ),
        count_if("is_sale").alias("sale_orders"),
        mean("ticket_amount", 1, unit=1_000).alias("ticket_thousands"),
        mean("ticket_net_amount", 1, unit=1_000).alias("net_ticket_thousands"),
    )
    users_df = model.visitors().agg(
        ratio(count_if("is_known"), 1_000, 2).alias("active_users_thousands")
    )
    return full_outer_join_all(
        [sales_df, users_df, model.responses().agg(mean("nps_points", 1).alias("nps"))]
    )


def monthly_sales_by_channel(model: Model) -> DataFrame:
    """Return sales, valid orders and average ticket for each month and channel with at least one order."""
    monthly_sales_df = (
        model.orders()
        .groupBy(date_key_to_month_key("order_date_key"), channel_code())
        .agg(*sum_columns("sales_amount", "sale_count"))
    )
    return monthly_sales_df.select(
        *alias_columns(
            year_month=month_label("month"),
            channel="channel",
            sales_millions=to_millions("sales_amount", 2),
            sale_orders="sale_count",
            ticket_amount=ratio("sales_amount", "sale_count", 0),
        )
    )


def sales_by_province(model: Model) -> DataFrame:
    """Return sales and percentage of total sales by destination province."""
    province_sales_df = (
        model.with_province(model.orders())
        .groupBy("province")
        .agg(*sum_columns("sales_amount"))
    )
    return province_sales_df.select(
        "province",
        to_millions("sales_amount", 2).alias("sales_millions"),
        percent("sales_amount", sum_within_group("sales_amount")).alias("share_pct"),
    )


def monthly_product_ranking(model: Model) -> DataFrame:
    """Rank products by line revenue within each month, with their units and percentage of monthly revenue."""
    return monthly_product_sales(model).select(
        *alias_columns(
            year_month="period",
            revenue_rank=rank_within_group("sales_line_amount", "period"),
            product="product",
            units="units",
            revenue_millions=to_millions("sales_line_amount", 2),
            share_pct=percent(
                "sales_line_amount", sum_within_group("sales_line_amount", "period")
            ),
        )
    )


def product_mix_by_channel(model: Model) -> DataFrame:
    """Return each product's units and percentage of revenue within each channel."""
    product_sales_df = (
        model.sold_lines()
        .groupBy(channel_code(), "product")
        .agg(*sum_columns("quantity", "line_total"))
    )
    revenue_pct = percent("line_total", sum_within_group("line_total", "channel"))
    return product_sales_df.select(
        "channel", "product", *alias_columns(units="quantity", revenue_pct=revenue_pct)
    )


def orders_by_status(model: Model) -> DataFrame:
    """Return order count and total amount by status, showing the cost of cancellations and refunds."""
    status_totals_df = (
        model.orders()
        .groupBy(ORDER_STATUSES.code("order_status_key").alias("status_code"))
        .agg(
            *alias_columns(
                orders=count("*"), amount_millions=to_millions(F.sum("total_amount"), 2)
            )
        )
    )
    return status_totals_df.withColumn(
        "orders_pct", percent("orders", sum_within_group("orders"))
    )


def payment_failure_rate(model: Model) -> DataFrame:
    """Return payment count and failure percentage by payment method."""
    return (
        model.payments()
        .groupBy(PAYMENT_METHODS.label("payment_method_key").alias("payment_method"))
        .agg(
            *alias_columns(
                payments=count("*"),
                failed_pct=percent(count_if("is_failed"), count("*")),
            )
        )
    )


def growth_drivers(model: Model) -> DataFrame:
    """Break down sales over the same months of each year into buyers, orders per buyer and average ticket."""
    yearly_sales_df = yearly_sales(model).filter(col("sale_orders") > 0)
    return yearly_sales_df.select(
        col("year").cast("int"),
        to_millions("sales_amount", 1).alias("sales_millions"),
        "sale_orders",
        "buyers",
        ratio("sales_amount", col("sale_orders") * 1_000, 2).alias("ticket_thousands"),
        ratio("sale_orders", "buyers", 1).alias("orders_per_buyer"),
    )


def store_fulfilment_split(extract: Extract) -> DataFrame:
    """Count carry-out and shipped orders by store, regardless of order status."""
    stores_df = extract["store"].withColumnRenamed("name", "store_name")
    offline_orders_df = extract["sales_order"].filter(col("channel_id") == OFFLINE)
    orders_df = lookup_ignoring_duplicates(
        offline_orders_df, stores_df, "store_id", "inner"
    )
    is_carry_out = col("shipping_address_id") == col("address_id")
    conditions = {
        "orders": lit(True),
        "carried_away": is_carry_out,
        "shipped": ~is_carry_out,
    }
    return count_distinct_ids(
        orders_df, ["store_id", "store_name"], conditions
    ).withColumn("shipped_share", share("shipped", "orders"))
