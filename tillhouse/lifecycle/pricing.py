"""Recalculate order totals from list prices, promotions, tax and shipping tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse import staging
from tillhouse.codes import ONLINE
from tillhouse.functions.dates import as_date
from tillhouse.functions.numbers import cast_money_total
from tillhouse.functions.values import any_of
from tillhouse.lifecycle.campaigns import is_during_promotion
from tillhouse.operators.frames import join_copartitioned
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract


def reprice(extract: Extract) -> DataFrame:
    """Reprice each order that has a known product. ``difference`` is the booked total minus the recalculated total.

    Promotions apply to online orders only; if they overlap, the first sets the discount. Discounts are rounded per
    line item. There are only a few discount rates, so line items are pre-aggregated for every rate, which makes the
    join to orders one-to-one. The shipping fee and total are null if a fee applies but the destination has no tariff.
    """
    settings = extract.settings
    items = extract["sales_order_item"]
    rates = sorted({promotion.discount for promotion in settings.promotions})
    gross = col("quantity") * col("list_price")
    order_totals = (
        lookup(
            deduplicate(items),
            extract["product"].select("product_id", "list_price"),
            "product_id",
            "inner",
            like=items,
        )
        .groupBy("order_id")
        .agg(
            F.sum(gross).alias("gross"),
            *(
                F.sum(F.round(gross * rate, 2)).alias(f"discount_{index}")
                for index, rate in enumerate(rates)
            ),
        )
    )
    orders = staging.with_carry_out(
        extract,
        join_copartitioned(
            "order_id", deduplicate(extract["sales_order"]), order_totals
        ),
    )

    eligibility = {
        promotion: (col("channel_id") == ONLINE)
        & is_during_promotion(as_date("order_date"), promotion)
        for promotion in settings.promotions
    }
    discounts = [
        when(eligibility[promotion], col(f"discount_{rates.index(promotion.discount)}"))
        for promotion in eligibility
    ]
    has_free_shipping = (
        col("is_carry_out")
        | (col("subtotal") >= settings.free_shipping_from)
        | any_of(
            eligibility[promotion]
            for promotion in eligibility
            if promotion.free_shipping
        )
    )
    amounts = {
        "discount_amount": coalesce(*discounts, lit(0)),
        "subtotal": col("gross") - col("discount_amount"),
        "tax_amount": F.round(col("subtotal") * settings.tax_rate, 2),
        "shipping_fee": when(has_free_shipping, 0).otherwise(col("shipping_tariff")),
        "total_amount": col("subtotal") + col("tax_amount") + col("shipping_fee"),
        "difference": col("booked_total") - col("total_amount"),
    }
    priced = staging.with_destination(extract, orders).withColumnRenamed(
        "total_amount", "booked_total"
    )
    for name, amount in amounts.items():
        priced = priced.withColumn(name, cast_money_total(amount))
    return priced.select("order_id", *amounts)
