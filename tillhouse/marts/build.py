"""Build all marts: nine from the star schema, one from constants, and four derived from other marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.marts import audience, experience, filters, growth, sales
from tillhouse.marts.cells import filter_to_totals
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.storage import write_tables
from tillhouse.star.model import Model


def _build_product_leaders(sales_product: DataFrame) -> DataFrame:
    return sales.product_leaders(
        filter_to_totals(sales_product, "channel", "province").filter(
            col("period_type") == "month"
        )
    )


_BASE_MART_BUILDERS: dict[str, Callable[[Model], DataFrame]] = {
    "mart_sales_product": sales.sales_product,
    "mart_growth": growth.growth,
    "mart_delivery_kpi": experience.delivery_kpi,
    "mart_customer_kpi": audience.customer_kpi,
    "mart_sales_kpi": sales.sales_kpi,
    "mart_order_status": sales.order_status,
    "mart_session_mix": audience.session_mix,
    "mart_nps_kpi": experience.nps_kpi,
    "mart_payment_kpi": sales.payment_kpi,
    "mart_dim_channel": lambda model: filters.channel_list(model.spark),
}

_DERIVED_MART_BUILDERS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "mart_product_leaders": (_build_product_leaders, "mart_sales_product"),
    "mart_nps_group": (experience.nps_group, "mart_nps_kpi"),
    "mart_dim_period": (filters.period_list, "mart_sales_kpi"),
    "mart_dim_province": (filters.province_list, "mart_sales_kpi"),
}


def build_lazy_marts(model: Model) -> Mapping[str, DataFrame]:
    """Return all fourteen marts as lazily built queries over the model."""

    def build_mart(name: str) -> DataFrame:
        return (
            _BASE_MART_BUILDERS[name](model)
            if name in _BASE_MART_BUILDERS
            else _build_derived_mart(name, marts)
        )

    marts = LazyTables([*_BASE_MART_BUILDERS, *_DERIVED_MART_BUILDERS], build_mart)
    return marts


def write_marts(model: Model, output_dir: str) -> dict[str, DataFrame]:
    """Write all fourteen marts. Derived marts read the persisted output of their upstream mart."""
    base_marts = write_tables(
        model.spark,
        LazyTables(_BASE_MART_BUILDERS, lambda name: _BASE_MART_BUILDERS[name](model)),
        output_dir,
    )
    return base_marts | write_tables(
        model.spark,
        LazyTables(
            _DERIVED_MART_BUILDERS, lambda name: _build_derived_mart(name, base_marts)
        ),
        output_dir,
    )


def _build_derived_mart(name: str, marts: Mapping[str, DataFrame]) -> DataFrame:
    builder, upstream_name = _DERIVED_MART_BUILDERS[name]
    return builder(marts[upstream_name])
