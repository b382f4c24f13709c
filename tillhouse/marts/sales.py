"""Order, product and payment marts, aggregated by order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.codes import ORDER_STATUSES, PAYMENT_METHODS
from tillhouse.functions.dates import month_label, date_key_to_month_key
from tillhouse.functions.numbers import (
    zero_if_null,
    ratio,
    share,
    sum_where,
    sum_columns,
    cast_money_total,
)
from tillhouse.functions.values import alias_columns
from tillhouse.marts.cells import channel_code, totals
from tillhouse.operators.periods import PERIOD_COLUMNS, period_cube
from tillhouse.operators.ranking import rank_within_group, sum_within_group
from tillhouse.star.model import Model

_CELL_KEYS = (*PERIOD_COLUMNS, "channel", "province")


def sales_kpi(model: Model) -> DataFrame:
    """Compute sales, valid orders and average order value by period, channel and province.

    Net amounts exclude tax but include the shipping fee, which is revenue for the retailer.
    """
    is_sale = col("is_sale")
    measures = alias_columns(
        orders_total=F.sum("orders"),
        sale_orders=zero_if_null(sum_where(is_sale, "orders")),
        gross=zero_if_null(sum_where(is_sale, "total_amount")),
        tax=sum_where(is_sale, "tax_amount"),
        shipping=sum_where(is_sale, "shipping_fee"),
        lost=sum_where(~is_sale, "total_amount"),
    )
    net_amount = col("gross") - zero_if_null("tax")
    return period_cube(
        _aggregate_orders(model), measures, totals("channel", "province")
    ).select(
        *_CELL_KEYS,
        "orders_total",
        "sale_orders",
        *alias_columns(
            non_sale_orders=col("orders_total") - col("sale_orders"),
            sale_order_share=share("sale_orders", "orders_total"),
            sales_amount=cast_money_total("gross"),
            sales_net_amount=cast_money_total(net_amount),
            sales_tax_amount=cast_money_total("tax"),
            sales_shipping_amount=cast_money_total("shipping"),
            non_sale_amount=cast_money_total("lost"),
            ticket_amount=ratio("gross", "sale_orders", 2),
            ticket_net_amount=ratio(net_amount, "sale_orders", 2),
            ticket_no_shipping=ratio(col("gross") - col("shipping"), "sale_orders", 2),
        ),
    )


def order_status(model: Model) -> DataFrame:
    """Compute order counts and amounts by period, channel, province and status."""
    measures = alias_columns(
        orders=F.sum("orders"), total_amount=cast_money_total(F.sum("total_amount"))
    )
    cube_df = period_cube(
        _aggregate_orders(model),
        measures,
        totals("channel", "province"),
        ["order_status_key", "is_sale"],
    )
    return cube_df.select(
        *_CELL_KEYS,
        ORDER_STATUSES.code("order_status_key").alias("status_code"),
        ORDER_STATUSES.label("order_status_key").alias("status_description"),
        "is_sale",
        "orders",
        "total_amount",
    )


def sales_product(model: Model) -> DataFrame:
    """Compute each product's units, line revenue, rank and share by period, channel and province.

    Products with the same name are aggregated together.
    """
    monthly_df = (
        model.sold_lines(located=True)
        .groupBy(
            date_key_to_month_key("order_date_key"),
            channel_code(),
            "province",
            "product",
        )
        .agg(*sum_columns("quantity", "line_total"))
    )
    measures = alias_columns(
        units=F.sum("quantity"), sales_line_amount=cast_money_total(F.sum("line_total"))
    )
    return period_cube(
        monthly_df, measures, totals("channel", "province"), ["product"]
    ).select(
        "*",
        rank_within_group("sales_line_amount", *_CELL_KEYS).alias("rank_in_period"),
        share(
            "sales_line_amount", sum_within_group("sales_line_amount", *_CELL_KEYS)
        ).alias("share_of_period"),
    )


def monthly_product_sales(model: Model) -> DataFrame:
    """Return the monthly, all-channel, all-province rows of ``sales_product`` without computing the full cube."""
    return (
        model.sold_lines()
        .groupBy(date_key_to_month_key("order_date_key"), "product")
        .agg(
            *alias_columns(
                units=F.sum("quantity"), sales_line_amount=F.sum("line_total")
            )
        )
        .select(
            month_label("month").alias("period"),
            "product",
            "units",
            "sales_line_amount",
        )
    )


def product_leaders(monthly_sales_df: DataFrame) -> DataFrame:
    """Count each product's months with sales and months ranked first by revenue and by units, including ties."""
    ranks = alias_columns(
        by_revenue=rank_within_group("sales_line_amount", "period"),
        by_units=rank_within_group("units", "period"),
    )
    return (
        monthly_sales_df.select("product", *ranks)
        .groupBy("product")
        .agg(
            count("*").alias("months"),
            count_if(col("by_revenue") == 1).alias("months_top_sales"),
            count_if(col("by_units") == 1).alias("months_top_units"),
        )
    )


def payment_kpi(model: Model) -> DataFrame:
    """Compute payment, success and failure counts and the failure rate by period, channel and payment method."""
    payment_method = PAYMENT_METHODS.label("payment_method_key").alias("payment_method")
    monthly_df = (
        model.payments()
        .groupBy(
            date_key_to_month_key("order_date_key"), channel_code(), payment_method
        )
        .agg(
            *alias_columns(
                payments=count("*"),
                paid=count_if("is_paid"),
                failed=count_if("is_failed"),
            )
        )
    )
    cube_df = period_cube(
        monthly_df,
        sum_columns("payments", "paid", "failed"),
        totals("channel", "payment_method"),
    )
    return cube_df.withColumn("failed_share", share("failed", "payments"))


def _aggregate_orders(model: Model) -> DataFrame:
    return (
        model.with_province(model.orders())
        .groupBy(
            date_key_to_month_key("order_date_key"),
            channel_code(),
            "province",
            "order_status_key",
            "is_sale",
        )
        .agg(
            count("*").alias("orders"),
            *sum_columns("total_amount", "tax_amount", "shipping_fee"),
        )
    )
