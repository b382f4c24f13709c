"""Fact access layer for marts and reports, backed by either a persisted star schema or the source extract.

Each KPI is defined once, against ``Model``. A refresh computes it from the persisted star schema. An ad hoc query
computes it from the extract, avoiding the cost of building dimensions and surrogate keys it does not need.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tillhouse import staging
from tillhouse.codes import UNKNOWN_KEY
from tillhouse.config import Settings
from tillhouse.functions.dates import DateRange, date_key_to_month_key, in_date_ranges
from tillhouse.functions.values import any_of
from tillhouse.operators.repeats import count_distinct_ids, deduplicate
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract, read_extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.star import conformed, dimensions
from tillhouse.star.schemas import FACTS, first_date_key

# Timestamp column used to filter each source table by date. Lines, payments and shipments are filtered via their orders.
_DATE_COLUMN_BY_TABLE = {
    "sales_order": "order_date",
    "web_session": "started_at",
    "nps_response": "responded_at",
}


class Model(ABC):
    """Interface to the six facts (date keys, code keys and measures), with helpers that add dimension attributes."""

    spark: SparkSession
    settings: Settings
    customer: str
    """The column that identifies a customer in orders, sessions and responses."""

    @abstractmethod
    def during(self, date_ranges: Sequence[DateRange]) -> Model:
        """Return a model with orders, sessions and responses filtered to the date ranges, skipping files outside them."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return the loaded orders."""

    @abstractmethod
    def order_lines(self, located: bool = False) -> DataFrame:
        """Return order lines for known products, with the ``product`` name and, if ``located``, the ``province``."""

    @abstractmethod
    def payments(self) -> DataFrame:
        """Return order payments with order date, channel and payment method keys, ``is_paid`` and ``is_failed``."""

    @abstractmethod
    def shipments(self) -> DataFrame:
        """Return the shipments of loaded orders, with ``is_delivered``."""

    @abstractmethod
    def sessions(self) -> DataFrame:
        """Return deduplicated web sessions."""

    @abstractmethod
    def session_rows(self) -> DataFrame:
        """Return web sessions that may contain duplicates. Use for distinct counts only."""

    @abstractmethod
    def responses(self) -> DataFrame:
        """Return the NPS responses."""

    @abstractmethod
    def home_provinces(self) -> DataFrame:
        """Return the home ``province_name`` of each known customer that has one."""

    @abstractmethod
    def count_sessions(
        self, conditions: Mapping[str, Column], group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the sessions matching each named condition. ``group_by`` accepts session columns and ``month``."""

    @abstractmethod
    def with_province(self, df: DataFrame) -> DataFrame:
        """Add the destination ``province`` name to orders, lines or shipments."""

    @abstractmethod
    def with_known(self, df: DataFrame) -> DataFrame:
        """Add an ``is_known`` flag for customers with an account. ``df`` must already be aggregated by customer."""

    def deliveries(self) -> DataFrame:
        """Return delivered shipments, including those without a delivery date."""
        return self.shipments().filter("is_delivered")

    def visitors(self, *group_by: Column) -> DataFrame:
        """Return the distinct logged-in customers per group, with the ``is_known`` flag."""
        return self.with_known(
            self.session_rows()
            .filter("is_logged_in")
            .select(self.customer, *group_by)
            .distinct()
        )

    def sold_lines(self, located: bool = False) -> DataFrame:
        return self.order_lines(located).filter("is_sale")

    def comments(self) -> DataFrame:
        """Return the responses that have a ``comment``."""
        return self.responses().filter("has_comment")


class SourceModel(Model):
    """Model that computes facts from the source extract on each read."""

    customer = "customer_id"

    def __init__(self, extract: Extract, orders: DataFrame | None = None):
        self.spark = extract.spark
        self.settings = extract.settings
        self._extract = extract
        self._orders = orders

    def staged(self) -> SourceModel:
        """Return a model with orders and their provinces materialized for reuse across marts."""
        unused_cols = [
            "store_id",
            "shipping_address_id",
            "province_id",
            "shipping_tariff",
        ]
        payment_cols = ["payment_id", "payment_status_key", "amount", "paid_at"]
        orders = self.with_province(self.orders()).drop(*unused_cols, *payment_cols)
        return SourceModel(self._extract, conformed.materialize_orders(orders))

    def during(self, date_ranges: Sequence[DateRange]) -> SourceModel:
        def load_table(name: str) -> DataFrame:
            df = self._extract[name]
            return (
                df.filter(in_date_ranges(_DATE_COLUMN_BY_TABLE[name], date_ranges))
                if name in _DATE_COLUMN_BY_TABLE
                else df
            )

        orders = self._orders and self._orders.filter(
            in_date_ranges("order_date", date_ranges)
        )
        return SourceModel(Extract(self.spark, load_table, self.settings), orders)

    def orders(self) -> DataFrame:
        return self._orders or conformed.loaded_orders(self._extract)

    def order_lines(self, located: bool = False) -> DataFrame:
        lines = conformed.join_order_lines(
            self._extract, self._orders or conformed.accepted_orders(self._extract)
        )
        lines = self.with_province(lines) if located else lines
        products = self._extract["product"].select(
            "product_id", col("name").alias("product")
        )
        return lookup(
            lines,
            products,
            "product_id",
            "inner",
            like=self._extract["sales_order_item"],
        )

    def payments(self) -> DataFrame:
        return self.orders()

    def shipments(self) -> DataFrame:
        return conformed.join_order_shipments(self._extract, self.orders())

    def sessions(self) -> DataFrame:
        return deduplicate(self.session_rows())

    def session_rows(self) -> DataFrame:
        return conformed.session_rows(self._extract)

    def responses(self) -> DataFrame:
        return conformed.responses(self._extract)

    def comments(self) -> DataFrame:
        return conformed.responses(self._extract, texts=["comment"]).filter(
            "has_comment"
        )

    def home_provinces(self) -> DataFrame:
        return dimensions.home_provinces(self._extract).join(
            self._accounts(), "customer_id"
        )

    def count_sessions(
        self, conditions: Mapping[str, Column], group_by: Sequence[str] = ()
    ) -> DataFrame:
        return count_distinct_ids(
            self.session_rows().select("*", date_key_to_month_key("date_key")),
            group_by,
            conditions,
        )

    def with_province(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "province" in df.columns
            else staging.with_destination(self._extract, df)
        )

    def with_known(self, df: DataFrame) -> DataFrame:
        accounts = self._accounts().withColumn("is_known", lit(True))
        return df.join(accounts, "customer_id", "left").withColumn(
            "is_known", isnotnull("is_known")
        )

    def _accounts(self) -> DataFrame:
        return self._extract["customer_account"].select("customer_id")


class StarModel(Model):
    """Model that reads facts from a prebuilt star schema."""

    customer = "customer_key"

    def __init__(self, star: Mapping[str, DataFrame], settings: Settings):
        self.spark = star["dim_channel"].sparkSession
        self.settings = settings
        self._star = star

    def during(self, date_ranges: Sequence[DateRange]) -> StarModel:
        key_ranges = [
            [int(f"{day:%Y%m%d}") for day in date_range] for date_range in date_ranges
        ]

        def load_table(name: str) -> DataFrame:
            if name not in FACTS:
                return self._star[name]
            return self._star[name].filter(
                any_of(
                    col(first_date_key(name)).between(*bounds) for bounds in key_ranges
                )
            )

        return StarModel(LazyTables(self._star, load_table), self.settings)

    def orders(self) -> DataFrame:
        return self._star["fact_sales_order"]

    def order_lines(self, located: bool = False) -> DataFrame:
        lines = self._star["fact_sales_order_item"]
        return self._with_name(
            self.with_province(lines) if located else lines, "product"
        )

    def payments(self) -> DataFrame:
        status = col("payment_status")
        return self._star["fact_payment"].withColumns(
            {"is_paid": status == "PAID", "is_failed": status == "FAILED"}
        )

    def shipments(self) -> DataFrame:
        return self._star["fact_shipment"].withColumn(
            "is_delivered", col("shipment_status") == "DELIVERED"
        )

    def sessions(self) -> DataFrame:
        return self._star["fact_web_session"]

    def session_rows(self) -> DataFrame:
        return self.sessions()

    def responses(self) -> DataFrame:
        return self._star["fact_nps_response"]

    def home_provinces(self) -> DataFrame:
        return (
            self._star["dim_customer"]
            .select("customer_key", "province_name")
            .filter(isnotnull("province_name"))
        )

    def count_sessions(
        self, conditions: Mapping[str, Column], group_by: Sequence[str] = ()
    ) -> DataFrame:
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return (
            self.sessions()
            .select("*", date_key_to_month_key("date_key"))
            .groupBy(*group_by)
            .agg(*counts)
        )

    def with_province(self, df: DataFrame) -> DataFrame:
        return self._with_name(df, "province")

    def with_known(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_known", col("customer_key") != UNKNOWN_KEY)

    def _with_name(self, df: DataFrame, entity: str) -> DataFrame:
        names = self._star[f"dim_{entity}"].select(
            f"{entity}_key", col("name").alias(entity)
        )
        return lookup(df, names, f"{entity}_key", "inner")


def load_source_model(spark: SparkSession, source_dir: str) -> SourceModel:
    """Create a ``SourceModel`` from the extract in ``source_dir``."""
    return SourceModel(read_extract(spark, source_dir))
