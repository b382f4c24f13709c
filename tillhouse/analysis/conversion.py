"""Attribution of online sales to the web sessions in which they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse import staging
from tillhouse.codes import ONLINE, TRAFFIC_SOURCES
from tillhouse.functions.numbers import (
    zero_if_null,
    share,
    sum_columns,
    cast_money_total,
)
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.repeats import count_distinct_ids, deduplicate
from tillhouse.operators.skew import filter_preserving_profile
from tillhouse.operators.timeline import join_latest_interval
from tillhouse.sources.extract import Extract
from tillhouse.star.conformed import session_rows


def attribute_sales_to_sessions(extract: Extract) -> DataFrame:
    """Join each online sale to the customer's most recently started session that contains the order time."""
    online_sales = filter_preserving_profile(
        extract["sales_order"],
        (col("channel_id") == ONLINE) & staging.is_sale(extract.settings),
    )
    logged_in_sessions = staging.logged_in_sessions(extract)
    sales = deduplicate(
        online_sales.select("order_id", "customer_id", "order_date", "total_amount")
    )
    sessions = logged_in_sessions.select(
        "session_id",
        "customer_id",
        "started_at",
        "ended_at",
        TRAFFIC_SOURCES.key("source").alias("traffic_source_key"),
    )
    return join_latest_interval(
        sales,
        sessions,
        "customer_id",
        "order_date",
        "started_at",
        "ended_at",
        like=[online_sales, logged_in_sessions],
    )


def conversion_by_source(extract: Extract) -> DataFrame:
    """Return total sessions, converting sessions and attributed sales per traffic source."""
    session_counts = count_distinct_ids(
        session_rows(extract), ["traffic_source_key"], {"sessions": lit(True)}
    )
    conversions = (
        attribute_sales_to_sessions(extract)
        .groupBy("traffic_source_key")
        .agg(
            *alias_columns(converting=count_distinct("session_id"), orders=count("*")),
            *sum_columns("total_amount"),
        )
    )
    return full_outer_join_all(
        [session_counts, conversions], ["traffic_source_key"]
    ).select(
        *alias_columns(
            source=TRAFFIC_SOURCES.code("traffic_source_key"),
            sessions="sessions",
            converting_sessions=zero_if_null("converting"),
            orders=zero_if_null("orders"),
            sales_amount=cast_money_total(zero_if_null("total_amount")),
            conversion_share=share(zero_if_null("converting"), "sessions"),
        )
    )
