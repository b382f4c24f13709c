"""Monthly KPIs computed directly from the source tables, bypassing the load rules to cross-check the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, isnotnull, isnull, lit

from tillhouse import staging
from tillhouse.functions.dates import month_key, month_label
from tillhouse.functions.numbers import mean, to_millions, zero_if_null, sum_columns
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.repeats import count_distinct_ids, deduplicate
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract

NO_PRODUCT = "-"


def build_monthly_summary(extract: Extract) -> DataFrame:
    """Compute sales, visitors, NPS and the top product by revenue for each month with a sale or an NPS response."""
    raw_sales = extract["sales_order"].filter(staging.is_sale(extract.settings))
    sales = deduplicate(
        raw_sales.select(
            "order_id", "total_amount", month_key("order_date").alias("month")
        )
    )
    monthly_sales = sales.groupBy("month").agg(
        count("*").alias("orders"),
        to_millions(F.sum("total_amount"), 1).alias("sales_millions"),
        mean("total_amount", 1, unit=1_000).alias("ticket_thousands"),
    )

    sessions = extract["web_session"].withColumn("month", month_key("started_at"))
    visitors = sessions.filter(isnotnull("customer_id")).select("customer_id", "month")
    customer_counts = count_distinct_ids(visitors, ["month"], {"customers": lit(True)})
    anonymous_counts = count_distinct_ids(
        sessions.filter(isnull("customer_id")),
        ["month"],
        {"anonymous_sessions": lit(True)},
    )

    monthly_nps = (
        deduplicate(extract["nps_response"])
        .groupBy(month_key("responded_at").alias("month"))
        .agg(mean(staging.nps_points(), 1).alias("nps"))
    )

    summary = full_outer_join_all(
        [
            monthly_sales,
            customer_counts,
            anonymous_counts,
            monthly_nps,
            _get_top_products(extract, sales),
        ],
        ["month"],
    )
    metric_cols = [
        "orders",
        "sales_millions",
        "ticket_thousands",
        "customers",
        "anonymous_sessions",
        "nps",
    ]
    return summary.dropna(how="all", subset=["orders", "nps"]).select(
        month_label("month").alias("year_month"),
        *(zero_if_null(column).alias(column) for column in metric_cols),
        coalesce("top_product", lit(NO_PRODUCT)).alias("top_product"),
    )


def _get_top_products(extract: Extract, sales: DataFrame) -> DataFrame:
    lines = extract["sales_order_item"]
    revenue = (
        lookup(
            deduplicate(lines),
            sales.select("order_id", "month"),
            "order_id",
            "inner",
            like=lines,
        )
        .groupBy("month", "product_id")
        .agg(*sum_columns("line_total"))
        .join(extract["product"].select("product_id", "name"), "product_id")
        .groupBy("month", "name")
        .agg(*sum_columns("line_total"))
    )
    top_products = top_n_per_group(revenue, ["month"], [desc("line_total"), "name"], 1)
    return top_products.select("month", *alias_columns(top_product="name"))
