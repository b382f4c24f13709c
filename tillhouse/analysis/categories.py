"""Sales rollups over the product category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.numbers import zero_if_null, sum_columns, cast_money_total
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.hierarchy import build_closure_table
from tillhouse.sources.extract import Extract
from tillhouse.star.conformed import accepted_orders, join_order_lines


def category_sales_rollup(extract: Extract) -> DataFrame:
    """Return each category's subtree size, ancestor count, and subtree product count and sales.

    Order lines are pre-aggregated by product and then by category, so only the totals fan out to ancestors.
    """
    categories = extract["product_category"]
    product_sales = (
        join_order_lines(extract, accepted_orders(extract).filter("is_sale"))
        .groupBy("product_id")
        .agg(*sum_columns("quantity", "line_total"))
    )
    direct_totals = (
        extract["product"]
        .join(product_sales, "product_id", "left")
        .groupBy(col("category_id").alias("node"))
        .agg(count("*").alias("products"), *sum_columns("quantity", "line_total"))
    )
    closure = build_closure_table(categories, "category_id", "parent_id")
    subtree_totals = (
        closure.join(direct_totals, "node", "left")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            *alias_columns(
                categories=count("*"),
                products=zero_if_null(F.sum("products")),
                units=zero_if_null(F.sum("quantity")),
                sales_line_amount=cast_money_total(zero_if_null(F.sum("line_total"))),
            )
        )
    )
    ancestor_counts = closure.groupBy(col("node").alias("category_id")).agg(
        (count("*") - 1).alias("ancestors")
    )
    return full_outer_join_all(
        [categories.select("category_id", "name"), subtree_totals, ancestor_counts],
        ["category_id"],
    ).select(
        "category_id",
        "name",
        "categories",
        "ancestors",
        "products",
        "units",
        "sales_line_amount",
    )
