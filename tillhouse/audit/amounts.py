"""Audit rules for prices, totals and tax. All calculations use decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillhouse.audit.rule_set import RuleSet
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.values import alias_columns
from tillhouse.operators.constraints import Check, find_violations
from tillhouse.operators.frames import union_all, join_copartitioned
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import lookup_ignoring_duplicates
from tillhouse.sources.extract import Extract


def wrong_amounts(extract: Extract) -> DataFrame:
    """Find line and order amount mismatches, duplicate products within an order, and orders without lines."""
    lines = extract["sales_order_item"]
    settings = extract.settings

    def exceeds_tolerance(actual_col: str, expected: Column) -> Column:
        return F.abs(col(actual_col) - expected) > settings.amount_tolerance

    priced_lines = lookup_ignoring_duplicates(
        lines, extract["product"].select("product_id", "list_price"), "product_id"
    )
    line_violations = find_violations(
        priced_lines,
        Check(
            "line_total",
            exceeds_tolerance(
                "line_total",
                col("quantity") * col("unit_price") - col("discount_amount"),
            ),
        ),
        Check("list_price", col("unit_price") != col("list_price")),
    )

    order_products = lines.groupBy("order_id", "product_id").agg(
        *alias_columns(
            first_line=F.min("order_item_id"), last_line=F.max("order_item_id")
        )
    )
    product_violations = find_violations(
        order_products,
        Check(
            "one_line_per_product",
            col("first_line") < col("last_line"),
            offender_id="first_line",
        ),
    )

    line_sums = (
        deduplicate(lines)
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("line_sum"))
    )
    order_violations = find_violations(
        join_copartitioned(
            "order_id", deduplicate(extract["sales_order"]), line_sums, how="left"
        ),
        Check("order_has_items", isnull("line_sum")),
        Check("subtotal", exceeds_tolerance("subtotal", zero_if_null("line_sum"))),
        Check(
            "tax",
            exceeds_tolerance(
                "tax_amount", F.round(col("subtotal") * settings.tax_rate, 2)
            ),
        ),
        Check(
            "order_total",
            exceeds_tolerance(
                "total_amount",
                col("subtotal") + col("tax_amount") + col("shipping_fee"),
            ),
        ),
    )
    return union_all([line_violations.distinct(), product_violations, order_violations])


RULE_SETS = (
    RuleSet(
        "amounts",
        wrong_amounts,
        [
            "line_total",
            "list_price",
            "one_line_per_product",
            "order_has_items",
            "subtotal",
            "tax",
            "order_total",
        ],
    ),
)
