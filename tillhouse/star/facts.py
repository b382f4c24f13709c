"""Builders for the six fact tables, which replace the source ids in conformed rows with surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse import staging
from tillhouse.codes import UNKNOWN_KEY
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import join_copartitioned
from tillhouse.operators.keys import with_surrogate_key
from tillhouse.operators.repeats import deduplicate, deduplicate_within_key
from tillhouse.sources.extract import Extract
from tillhouse.star import conformed
from tillhouse.star.dimensions import build_key_lookups
from tillhouse.star.schemas import FACTS


class FactLoader:
    """Builds the fact tables from an extract.

    Args:
        dimensions: Dimension tables for surrogate key lookups. If omitted, keys are computed on demand.
        orders: Loaded orders with all surrogate keys, as materialized by ``staged``. If omitted, each order fact
            computes only the joins and keys it needs.
    """

    def __init__(
        self,
        extract: Extract,
        dimensions: Mapping[str, DataFrame] | None = None,
        orders: DataFrame | None = None,
    ):
        self._extract = extract
        self._dimensions = dimensions or build_key_lookups(extract)
        self._orders = orders

    def staged(self) -> FactLoader:
        """Return a loader with the keyed orders materialized for reuse by the four order facts."""
        unused_cols = [
            "customer_id",
            "store_id",
            "shipping_address_id",
            "province_id",
            "is_paid",
            "is_failed",
        ]
        return FactLoader(
            self._extract,
            self._dimensions,
            conformed.materialize_orders(self._keyed_orders().drop(*unused_cols)),
        )

    def fact(self, name: str) -> DataFrame:
        """Build a fact table by name."""
        return getattr(self, FACTS[name].name)()

    def fact_sales_order(self) -> DataFrame:
        """Return one row per loaded order."""
        return FACTS["fact_sales_order"].conform(self._orders or self._keyed_orders())

    def fact_sales_order_item(self) -> DataFrame:
        """Return one row per line item with a known product. Lines inherit the order's keys so the same filters apply."""
        orders = self._orders or self._with_order_keys(
            conformed.accepted_orders(self._extract)
        )
        lines = self._with_key(
            conformed.join_order_lines(self._extract, orders),
            "product",
            "sales_order_item",
            required=True,
        )
        return FACTS["fact_sales_order_item"].conform(lines)

    def fact_payment(self) -> DataFrame:
        """Return one row per payment of a loaded order."""
        orders = self._orders or conformed.loaded_orders(self._extract)
        return FACTS["fact_payment"].conform(
            conformed.get_order_payments(self._extract, orders)
        )

    def fact_shipment(self) -> DataFrame:
        """Return one row per shipment of a loaded order."""
        orders = self._orders or self._with_location_keys(
            conformed.loaded_orders(self._extract)
        )
        shipments = conformed.join_order_shipments(
            self._extract, orders, texts=["carrier", "shipment_status"]
        )
        return FACTS["fact_shipment"].conform(shipments)

    def fact_web_session(self) -> DataFrame:
        """Return one row per web session.

        ``active_customer_key`` is null for anonymous or unknown customers, so its distinct count gives active users.
        Most sessions are anonymous; they bypass the customer join and are therefore shuffled only once.
        """
        raw_sessions = conformed.session_rows(self._extract)
        logged_in = self._with_key(
            deduplicate(raw_sessions.filter("is_logged_in")), "customer", "web_session"
        )
        anonymous = deduplicate(raw_sessions.filter("NOT is_logged_in")).withColumn(
            "customer_key", lit(UNKNOWN_KEY)
        )
        sessions = logged_in.unionByName(anonymous)
        active_customer_key = when(
            col("customer_key") != UNKNOWN_KEY, col("customer_key")
        )
        return FACTS["fact_web_session"].conform(
            sessions.withColumn("active_customer_key", active_customer_key)
        )

    def fact_nps_response(self) -> DataFrame:
        """Return one row per NPS response from a valid channel."""
        responses = self._with_key(
            conformed.responses(self._extract, texts=["comment"]),
            "customer",
            "nps_response",
        )
        return FACTS["fact_nps_response"].conform(responses)

    def _keyed_orders(self) -> DataFrame:
        """Return loaded orders with their payment, line item totals and all surrogate keys."""
        line_totals = (
            deduplicate_within_key(self._extract["sales_order_item"], "order_id")
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    item_lines=count("*"),
                    units=F.sum("quantity"),
                    discount_amount=F.sum("discount_amount"),
                )
            )
        )
        return self._with_order_keys(
            join_copartitioned(
                "order_id", conformed.accepted_orders(self._extract), line_totals
            )
        )

    def _with_order_keys(self, orders: DataFrame) -> DataFrame:
        return self._with_key(
            self._with_location_keys(orders), "customer", "sales_order"
        )

    def _with_location_keys(self, orders: DataFrame) -> DataFrame:
        orders_with_province = self._with_key(
            staging.with_province_id(self._extract, orders), "province", "address"
        )
        return self._with_key(orders_with_province, "store", "sales_order")

    def _with_key(
        self, df: DataFrame, entity: str, source_table: str, required: bool = False
    ) -> DataFrame:
        """Add the surrogate key for a customer, store, province or product id that comes from ``source_table``."""
        dimension = self._dimensions[f"dim_{entity}"]
        source = self._extract[source_table]
        return with_surrogate_key(
            df,
            dimension,
            f"{entity}_id",
            f"{entity}_key",
            required=required,
            like=source,
        )
