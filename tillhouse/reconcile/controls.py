"""Reconciliation checks: star schema against sources, measure columns against formulas, and marts against facts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from tillhouse import staging
from tillhouse.codes import BY_SOURCE, UNKNOWN_KEY
from tillhouse.functions.numbers import (
    mean,
    zero_if_null,
    sum_where,
    sum_columns,
    cast_money_total,
)
from tillhouse.functions.values import holds, alias_columns
from tillhouse.marts.cells import filter_to_totals, channel_code
from tillhouse.operators.frames import explode_rows, full_outer_join_all
from tillhouse.sources.extract import Extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.star.model import Model, StarModel

TICKET_TOLERANCE = 0.01
NPS_TOLERANCE = 0.0001

CONTROLS = ("star_against_sources", "measures_against_formulas", "marts_against_facts")
RECONCILED_MARTS = (
    "mart_sales_kpi",
    "mart_order_status",
    "mart_sales_product",
    "mart_customer_kpi",
    "mart_session_mix",
    "mart_nps_kpi",
    "mart_nps_group",
    "mart_delivery_kpi",
    "mart_payment_kpi",
)


def build_controls(
    extract: Extract, star: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]
) -> LazyTables:
    """Return the three reconciliation tables for a built warehouse, keyed by name."""
    model = StarModel(star, extract.settings)
    builders = {
        "star_against_sources": lambda: star_against_sources(extract, star),
        "measures_against_formulas": lambda: measures_against_formulas(model),
        "marts_against_facts": lambda: marts_against_facts(model, marts),
    }
    return LazyTables(CONTROLS, lambda name: builders[name]())


def star_against_sources(extract: Extract, star: Mapping[str, DataFrame]) -> DataFrame:
    """Compare row counts and sales between the facts and the sources. Also count references to unknown
    members and orders whose lines do not sum to their subtotal.

    Source counts are unfiltered, so differences show what the load dropped: duplicates and rejected orders.
    """
    row_count = count("*")
    unknown_customer_count = count_if(col("customer_key") == UNKNOWN_KEY)
    line_totals_df = (
        star["fact_sales_order_item"]
        .groupBy("order_id")
        .agg(row_count.alias("lines"), *sum_columns("line_total"))
        .join(
            star["fact_sales_order"].select("order_id", "subtotal"), "order_id", "left"
        )
    )
    star_totals = [
        _compute_control_totals(
            star["fact_sales_order"],
            sales_order=row_count,
            sales_amount=zero_if_null(F.sum("sales_amount")),
            orders_without_province=count_if(col("province_key") == UNKNOWN_KEY),
            orders_without_customer=unknown_customer_count,
        ),
        _compute_control_totals(
            line_totals_df,
            sales_order_item=zero_if_null(F.sum("lines")),
            unbalanced_orders=count_if(col("line_total") != col("subtotal")),
        ),
        _compute_control_totals(star["fact_payment"], payment=row_count),
        _compute_control_totals(star["fact_shipment"], shipment=row_count),
        _compute_control_totals(
            star["fact_web_session"],
            web_session=row_count,
            anonymous_sessions=unknown_customer_count,
        ),
        _compute_control_totals(
            star["fact_nps_response"],
            nps_response=row_count,
            anonymous_responses=unknown_customer_count,
        ),
    ]
    total_sales = zero_if_null(
        sum_where(staging.is_sale(extract.settings), "total_amount")
    )
    count_only_tables = [
        "sales_order_item",
        "payment",
        "shipment",
        "web_session",
        "nps_response",
    ]
    source_totals = [
        _compute_control_totals(
            extract["sales_order"], sales_order=row_count, sales_amount=total_sales
        ),
        *(
            _compute_control_totals(extract[name], **{name: row_count})
            for name in count_only_tables
        ),
    ]
    return _compare(star_value=star_totals, source_value=source_totals)


def measures_against_formulas(model: Model) -> DataFrame:
    """Compare the aggregated measure column with the KPI formula for four KPIs, per channel."""
    order_metrics_df = (
        model.orders()
        .groupBy(channel_code())
        .agg(
            *sum_columns("sale_count", "sales_amount", "sales_net_amount"),
            *alias_columns(
                sale_rows=count_if("is_sale"),
                sales_tax=sum_where("is_sale", "tax_amount"),
                mean_ticket=_safe_divide(
                    F.sum("ticket_amount"), count("ticket_amount")
                ),
            ),
        )
    )
    nps_df = (
        model.responses()
        .groupBy(channel_code())
        .agg(
            _safe_divide(F.sum("nps_points"), count("*")).alias("mean_points"),
            _safe_divide(
                (F.sum("is_promoter") - F.sum("is_detractor")) * 100, count("*")
            ).alias("net_promoters"),
        )
    )

    def build_check(
        name: str, measure_col: str, formula: Column, tolerance: float = 0
    ) -> dict[str, Column]:
        abs_diff = F.abs(col(measure_col) - formula)
        return {
            "check_name": lit(name),
            "measure_value": col(measure_col).cast("double"),
            "formula_value": formula.cast("double"),
            "passed": holds(abs_diff < tolerance if tolerance else abs_diff == 0),
        }

    checks = [
        build_check("orders", "sale_count", col("sale_rows")),
        build_check(
            "ticket",
            "mean_ticket",
            _safe_divide(col("sales_amount"), col("sale_count")),
            TICKET_TOLERANCE,
        ),
        build_check(
            "net_sales", "sales_net_amount", col("sales_amount") - col("sales_tax")
        ),
        build_check("nps", "mean_points", col("net_promoters"), NPS_TOLERANCE),
    ]
    return order_metrics_df.join(nps_df, "channel", "left").select(
        "channel", explode_rows(checks)
    )


def marts_against_facts(model: Model, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare eleven control totals between the marts and the facts. A missing value fails its check."""
    row_count = count("*")
    period_type = col("period_type")
    mart_totals = [
        _compute_control_totals(
            filter_to_totals(marts["mart_sales_kpi"], "channel", "province"),
            sales=sum_where(period_type == "total", "sales_amount"),
            sale_orders=sum_where(period_type == "total", "sale_orders"),
            months_sum=sum_where(period_type == "month", "sales_amount"),
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_order_status"]), statuses=F.sum("orders")
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_sales_product"]),
            products=F.sum("sales_line_amount"),
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_customer_kpi"]),
            active_users=F.sum("active_users"),
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_session_mix"]),
            sessions=sum_where(col("breakdown") == BY_SOURCE, "sessions"),
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_nps_kpi"]), nps=F.sum("nps")
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_nps_group"]), nps_groups=F.sum("responses")
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_delivery_kpi"]),
            deliveries=F.sum("delivered_shipments"),
        ),
        _compute_control_totals(
            filter_to_totals(marts["mart_payment_kpi"]), payments=F.sum("payments")
        ),
    ]
    total_sales = F.sum("sales_amount")
    fact_totals = [
        _compute_control_totals(
            model.orders(),
            sales=total_sales,
            months_sum=total_sales,
            sale_orders=count_if("is_sale"),
            statuses=row_count,
        ),
        _compute_control_totals(
            model.order_lines(), products=F.sum("sales_line_total")
        ),
        _compute_control_totals(model.visitors(), active_users=count_if("is_known")),
        _compute_control_totals(
            model.count_sessions({"sessions": lit(True)}), sessions=F.sum("sessions")
        ),
        _compute_control_totals(
            model.responses(), nps=mean("nps_points", 1), nps_groups=row_count
        ),
        _compute_control_totals(model.deliveries(), deliveries=row_count),
        _compute_control_totals(model.payments(), payments=row_count),
    ]
    comparison_df = _compare(mart_value=mart_totals, star_value=fact_totals)
    return comparison_df.withColumn(
        "passed", holds(col("mart_value") == col("star_value"))
    )


def _compute_control_totals(table: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the aggregates in one pass and unpivot them to ``check_name`` and ``value`` rows."""
    unpivot_expr = explode_rows(
        {"check_name": lit(name), "value": cast_money_total(name)}
        for name in aggregates
    )
    return table.agg(*alias_columns(**aggregates)).select(unpivot_expr)


def _compare(**totals_by_column: Iterable[DataFrame]) -> DataFrame:
    renamed_dfs = [
        df.withColumnRenamed("value", value_col)
        for value_col, dfs in totals_by_column.items()
        for df in dfs
    ]
    return full_outer_join_all(renamed_dfs, ["check_name"])


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator)
