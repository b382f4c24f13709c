"""Reports on delivery times and customer satisfaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.codes import DETRACTOR, ONLINE
from tillhouse.functions.dates import (
    month_label,
    date_key_to_month_key,
    month_date_range,
)
from tillhouse.functions.numbers import (
    decile_from_histogram,
    mean,
    percent,
    ratio,
    sum_where,
)
from tillhouse.functions.values import alias_columns
from tillhouse.marts.cells import channel_code
from tillhouse.operators.ranking import top_n_per_group, sum_within_group
from tillhouse.star.model import Model


def monthly_nps_by_channel(model: Model) -> DataFrame:
    """Return response count and Net Promoter Score by month and channel."""
    monthly_nps_df = (
        model.responses()
        .groupBy(date_key_to_month_key("date_key"), channel_code())
        .agg(*_nps_aggregates())
    )
    return monthly_nps_df.select(_year_month(), "channel", "responses", "nps")


def nps_distribution(model: Model) -> DataFrame:
    """Count responses by channel and NPS group. Groups without responses are omitted."""
    counts_df = (
        model.responses()
        .groupBy(channel_code(), "nps_group")
        .agg(F.count("*").alias("responses"))
    )
    return counts_df.withColumn(
        "channel_pct", percent("responses", sum_within_group("responses", "channel"))
    )


def top_detractor_comments(model: Model, count: int = 3) -> DataFrame:
    """Return the most frequent detractor comments per channel and month, grouped by exact text."""
    top_comments_df = _top_complaints(model.comments(), count, "channel", "month")
    return top_comments_df.select(
        "channel", _year_month(), "position", "comment", "responses"
    )


def top_detractor_comments_for_months(
    model: Model, months: Sequence[str], count: int = 3
) -> DataFrame:
    """Return the top detractor comments per channel across the given months (yyyy-MM), e.g. an incident period."""
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    comments_df = model.during(
        [
            month_date_range(start.year, start.month, start.month)
            for start in month_starts
        ]
    ).comments()
    return _top_complaints(comments_df, count, "channel").select(
        "channel", "position", "comment", "responses"
    )


def delivery_time_by_province(model: Model) -> DataFrame:
    """Return delivered shipments and the mean and exact 90th percentile of order-to-delivery days by province."""
    delivery_days = col("days_order_to_door")
    shipment_count = col("count")
    histogram_df = (
        model.with_province(model.deliveries())
        .groupBy("province", delivery_days)
        .count()
    )
    return histogram_df.groupBy("province").agg(
        *alias_columns(
            delivered_shipments=F.sum(shipment_count),
            avg_days_order_to_door=ratio(
                F.sum(delivery_days * shipment_count),
                sum_where(delivery_days.isNotNull(), shipment_count),
                1,
            ),
            p90_days_order_to_door=decile_from_histogram(
                delivery_days, 9, shipment_count
            ),
        )
    )


def nps_vs_delivery(model: Model) -> DataFrame:
    """Return monthly online NPS with the mean transit time of shipments delivered that month in both channels."""
    nps_df = (
        _online_responses(model)
        .groupBy(date_key_to_month_key("date_key"))
        .agg(*_nps_aggregates())
    )
    transit_times_df = (
        model.deliveries()
        .groupBy(date_key_to_month_key("delivered_date_key"))
        .agg(
            *alias_columns(
                delivered_shipments=F.count("*"),
                avg_days_to_deliver=mean("days_to_deliver", 1),
            )
        )
    )
    return nps_df.join(transit_times_df, "month", "left").select(
        _year_month(),
        "responses",
        col("nps").alias("online_nps"),
        "delivered_shipments",
        "avg_days_to_deliver",
    )


def nps_by_home_province(model: Model) -> DataFrame:
    """Return online NPS by customer home province with that province's mean order-to-delivery days."""
    customer_totals_df = (
        _online_responses(model)
        .groupBy(model.customer)
        .agg(*alias_columns(responses=F.count("*"), nps_points=F.sum("nps_points")))
    )
    nps_df = (
        customer_totals_df.join(model.home_provinces(), model.customer)
        .groupBy(col("province_name").alias("province"))
        .agg(
            *alias_columns(
                responses=F.sum("responses"),
                nps=ratio(F.sum("nps_points"), F.sum("responses"), 1),
            )
        )
    )
    delivery_times_df = delivery_time_by_province(model).select(
        "province", "avg_days_order_to_door"
    )
    return nps_df.join(delivery_times_df, "province", "left")


def _top_complaints(comments_df: DataFrame, count: int, *group: str) -> DataFrame:
    complaint_counts_df = (
        comments_df.filter(col("nps_group") == DETRACTOR)
        .select(channel_code(), date_key_to_month_key("date_key"), "comment")
        .groupBy(*group, "comment")
        .agg(F.count("*").alias("responses"))
    )
    return top_n_per_group(
        complaint_counts_df, group, [desc("responses"), "comment"], count
    )


def _online_responses(model: Model) -> DataFrame:
    return model.responses().filter(col("channel_key") == ONLINE)


def _nps_aggregates() -> list[Column]:
    return alias_columns(responses=F.count("*"), nps=mean("nps_points", 1))


def _year_month() -> Column:
    return month_label("month").alias("year_month")
