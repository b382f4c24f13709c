"""Queries for each dashboard panel. Metrics missing from a mart are returned as null, never 0."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, row_number, when

from tillhouse.codes import ALL_MEMBERS, ALL_PROVINCES, ALL_TIME, BY_DEVICE, BY_SOURCE
from tillhouse.config import Settings
from tillhouse.dashboard.filters import CELL, Filters, all_choices, slice_mart
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.values import ColumnOrName, alias_columns, translate
from tillhouse.marts.cells import filter_to_totals
from tillhouse.marts.filters import CHANNEL_CHOICES, as_one_list
from tillhouse.operators.frames import union_all

Marts = Mapping[str, DataFrame]

_FILTER_COLUMNS = (*CELL, "tax_included")


class Panel(NamedTuple):
    """A panel definition: the function that builds it for given filters, the marts it reads and its sort order."""

    serve: Callable[[Marts, Filters], DataFrame]
    marts: tuple[str, ...]
    order: tuple[str, ...] = ()


def scorecard(marts: Marts, filters: Filters | None = None) -> DataFrame:
    """Return the five headline KPIs for the given filters, or for every filter combination.

    Sessions have no channel or province and survey responses have no province, so their KPIs ignore those filters.
    """
    return _join_kpi_marts(marts, filters).select(
        *_FILTER_COLUMNS,
        _select_by_tax_mode("sales_amount", "sales_net_amount").alias("sales_value"),
        "sale_orders",
        _select_by_tax_mode("ticket_amount", "ticket_net_amount").alias("ticket_value"),
        "active_users",
        "nps",
    )


def card_details(marts: Marts, filters: Filters | None = None) -> DataFrame:
    """Return secondary KPIs for the given filters, or for every combination: sales in the opposite tax mode, total
    orders and the share that are sales, average ticket without shipping, and sessions and responses with shares.
    """
    return _join_kpi_marts(marts, filters).select(
        *_FILTER_COLUMNS,
        _select_by_tax_mode("sales_net_amount", "sales_amount").alias(
            "other_sales_value"
        ),
        "orders_total",
        "sale_order_share",
        "ticket_no_shipping",
        "sessions",
        "logged_share",
        "responses",
        "promoter_share",
    )


def scorecard_by_month(marts: Marts, filters: Filters) -> DataFrame:
    """Return the scorecard KPIs of the selected channel and province for every month with orders."""
    monthly_sales_df = _filter_monthly_rows(marts["mart_sales_kpi"])
    kpi_df = slice_mart(
        scorecard({**marts, "mart_sales_kpi": monthly_sales_df}),
        filters,
        across=["period"],
    )
    return kpi_df.filter(col("tax_included") == filters.tax_included).withColumn(
        "is_selected", _is_in_selected_period(filters)
    )


def channel_summary(sales_df: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return sales, valid orders and average tickets by channel and in total, for the given filters or every period."""
    sliced_df = (
        slice_mart(sales_df, filters, across=["channel"])
        if filters
        else filter_to_totals(sales_df, "province")
    )
    ticket_cols = ["ticket_amount", "ticket_net_amount", "ticket_no_shipping"]
    return sliced_df.select(
        "period",
        "channel",
        "sales_amount",
        "sales_net_amount",
        "sale_orders",
        *ticket_cols,
    )


def monthly_series(marts: Marts, filters: Filters) -> DataFrame:
    """Return monthly series of sales and NPS by channel, active users, and the selected channel's days in transit.

    All months with orders are included; ``is_selected`` flags those in the selected period.
    Without a province filter, there is one series per province plus the total.
    """
    sales_df = marts["mart_sales_kpi"]
    channel_sales_df = _pivot_by_channel(
        sales_df,
        filters.sales_measure,
        online_sales="ONLINE",
        offline_sales="OFFLINE",
        total_sales=ALL_MEMBERS,
    )
    nps_df = _pivot_by_channel(
        marts["mart_nps_kpi"], "nps", online_nps="ONLINE", offline_nps="OFFLINE"
    )
    users_df = marts["mart_customer_kpi"].select("period", "active_users")
    delivery_df = slice_mart(
        marts["mart_delivery_kpi"], filters, across=["period", "province"]
    )

    series_df = all_choices(
        _filter_monthly_rows(sales_df), "period", "province"
    ).withColumn("is_selected", _is_in_selected_period(filters))
    for kpi_df in (
        channel_sales_df,
        nps_df,
        users_df,
        delivery_df.select("period", "province", "avg_days_to_deliver"),
    ):
        series_df = series_df.join(
            kpi_df,
            [name for name in ("period", "province") if name in kpi_df.columns],
            "left",
        )
    return (
        slice_mart(series_df, filters, across=["period"])
        if filters.province
        else series_df
    )


def product_series(marts: Marts, filters: Filters) -> DataFrame:
    """Return sales for the selected channel and province, with a row for every product in every month with orders."""
    product_sales_df = marts["mart_sales_product"]
    months = (
        _filter_monthly_rows(marts["mart_sales_kpi"])
        .agg(collect_set("period"))
        .scalar()
    )
    product_months_df = (
        product_sales_df.select("product").distinct().withColumn("period", months)
    )
    return (
        product_months_df.select(explode("period").alias("period"), "product")
        .withColumn("is_selected", _is_in_selected_period(filters))
        .join(
            slice_mart(product_sales_df, filters, across=["period"]),
            ["period", "product"],
            "left",
        )
        .drop("period_type", "channel", "province")
    )


def ranked_breakdowns(marts: Marts, filters: Filters | None = None) -> DataFrame:
    """Return rankings for the given filters, or for every period and channel: provinces by sales, statuses by orders,
    payment methods by failure rate, and traffic sources and devices by sessions."""
    effective_filters = filters or Filters()
    sales_df = marts["mart_sales_kpi"]
    provinces_df = (
        all_choices(sales_df, *CELL)
        .filter(col("province") != ALL_PROVINCES)
        .join(sales_df, list(CELL), "left")
    )
    statuses_df = slice_mart(
        marts["mart_order_status"], effective_filters, across=["period", "channel"]
    )
    payment_methods_df = marts["mart_payment_kpi"].filter(
        col("payment_method") != ALL_MEMBERS
    )
    sessions_df = (
        marts["mart_session_mix"]
        .join(sales_df, "period", "left_semi")
        .withColumn("channel", explode(lit(list(CHANNEL_CHOICES))))
    )
    breakdowns_df = union_all(
        [
            _select_breakdown(
                provinces_df,
                lit("province"),
                "province",
                effective_filters.sales_measure,
            ),
            _select_breakdown(
                statuses_df, lit("status"), "status_description", "orders"
            ),
            _select_breakdown(
                payment_methods_df,
                lit("payment_method"),
                "payment_method",
                "failed_share",
            ),
            _select_breakdown(
                sessions_df,
                translate("breakdown", {BY_SOURCE: "source", BY_DEVICE: "device"}),
                "label",
                "sessions",
            ),
        ]
    )
    rank_window = Window.partitionBy("period", "channel", "breakdown").orderBy(
        zero_if_null("value").desc(), "member"
    )
    return (
        slice_mart(breakdowns_df, filters) if filters else breakdowns_df
    ).withColumn("position", row_number().over(rank_window))


def growth_trend(growth_df: DataFrame, stable_band: Decimal) -> DataFrame:
    """Classify each KPI's change as ``up``, ``down``, or ``stable`` if it is null or within ``stable_band``."""
    change = col("change")
    threshold = float(stable_band)
    trend = (
        when(change > threshold, "up")
        .when(change < -threshold, "down")
        .otherwise("stable")
    )
    return growth_df.select(
        "sort_order", "kpi", "change", "change_unit", trend.alias("trend")
    )


def _join_kpi_marts(marts: Marts, filters: Filters | None) -> DataFrame:
    """Left join each filter combination to the sales, customer and NPS marts."""
    sales_df = marts["mart_sales_kpi"]
    filters_df = (
        filters.as_table(sales_df.sparkSession)
        if filters
        else all_choices(sales_df, *_FILTER_COLUMNS)
    )
    return (
        filters_df.join(sales_df, list(CELL), "left")
        .join(marts["mart_customer_kpi"], "period", "left")
        .join(marts["mart_nps_kpi"], ["period", "channel"], "left")
    )


def _select_by_tax_mode(if_included: str, if_excluded: str) -> Column:
    return when(col("tax_included"), col(if_included)).otherwise(col(if_excluded))


def _filter_monthly_rows(mart_df: DataFrame) -> DataFrame:
    return mart_df.filter(col("period_type") == "month")


def _is_in_selected_period(filters: Filters) -> Column:
    period = filters.cell["period"]
    return lit(True) if period == ALL_TIME else col("period").startswith(period)


def _pivot_by_channel(mart_df: DataFrame, measure: str, **channels: str) -> DataFrame:
    """Pivot a measure by channel. Each keyword argument maps an output column name to a channel code."""
    group_cols = [name for name in ("period", "province") if name in mart_df.columns]
    return mart_df.groupBy(*group_cols).agg(
        *(
            F.max(when(col("channel") == code, col(measure))).alias(name)
            for name, code in channels.items()
        )
    )


def _select_breakdown(
    df: DataFrame, breakdown: Column, member: ColumnOrName, measure: str
) -> DataFrame:
    breakdown_cols = alias_columns(
        breakdown=breakdown, member=member, value=col(measure).cast("double")
    )
    return df.select("period", "channel", *breakdown_cols)


def _make_mart_panel(mart_name: str, *sort_cols: str) -> Panel:
    return Panel(
        lambda marts, filters: slice_mart(marts[mart_name], filters),
        (mart_name,),
        sort_cols,
    )


def _build_channels_panel(marts: Marts, filters: Filters) -> DataFrame:
    return channel_summary(marts["mart_sales_kpi"], filters)


def _build_filters_panel(marts: Marts, _: Filters) -> DataFrame:
    return as_one_list(*(marts[name] for name in _FILTER_MARTS))


def _build_growth_panel(marts: Marts, _: Filters) -> DataFrame:
    """Build the growth panel. Filters are ignored because it compares fixed periods."""
    return growth_trend(
        marts["mart_growth"],
        Settings.from_session(marts["mart_growth"].sparkSession).stable_band,
    )


_CARD_MARTS = ("mart_sales_kpi", "mart_customer_kpi", "mart_nps_kpi")
_FILTER_MARTS = ("mart_dim_period", "mart_dim_channel", "mart_dim_province")
_RANKED_MARTS = (
    "mart_sales_kpi",
    "mart_order_status",
    "mart_payment_kpi",
    "mart_session_mix",
)

PANELS = {
    "filters": Panel(_build_filters_panel, _FILTER_MARTS, ("list_name", "sort_order")),
    "scorecard": Panel(scorecard, _CARD_MARTS),
    "scorecard_details": Panel(card_details, _CARD_MARTS),
    "scorecard_months": Panel(scorecard_by_month, _CARD_MARTS, ("period",)),
    "channels": Panel(_build_channels_panel, ("mart_sales_kpi",), ("channel",)),
    "months": Panel(
        monthly_series, (*_CARD_MARTS, "mart_delivery_kpi"), ("province", "period")
    ),
    "product_months": Panel(
        product_series, ("mart_sales_product", "mart_sales_kpi"), ("product", "period")
    ),
    "rankings": Panel(ranked_breakdowns, _RANKED_MARTS, ("breakdown", "position")),
    "products": _make_mart_panel("mart_sales_product", "rank_in_period", "product"),
    "product_leaders": _make_mart_panel(
        "mart_product_leaders", "-months_top_sales", "-months_top_units", "product"
    ),
    "audience": _make_mart_panel("mart_customer_kpi"),
    "nps_groups": _make_mart_panel("mart_nps_group", "sort_order"),
    "deliveries": _make_mart_panel("mart_delivery_kpi"),
    "growth": Panel(_build_growth_panel, ("mart_growth",), ("sort_order",)),
}
