"""Table specifications and the schemas of the twelve source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.constraints import ForeignKey


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and foreign keys.

    Args:
        ddl: Column definitions in DDL format, with the ID column first.
        parents: Maps each foreign key column to the table it references.
        omissible: Optional columns that some source systems do not record and that a CSV extract may omit.
    """

    name: str
    ddl: str
    parents: Mapping[str, str] = field(default_factory=dict)
    omissible: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def types(self) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in self.schema}

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.types.items()
            )
        )

    def differences(self, actual: Mapping[str, str]) -> list[str]:
        """Describe missing columns, unexpected columns and type mismatches, ignoring column order."""
        return [
            f"{self.name}.{name}: expected {self.types.get(name, 'no such column')}, found {actual.get(name, 'none')}"
            for name in {**self.types, **actual}
            if self.types.get(name) != actual.get(name)
        ]


def index_specs_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def foreign_keys(specs: Iterable[TableSpec]) -> list[ForeignKey]:
    return [
        ForeignKey(spec.name, column, parent)
        for spec in specs
        for column, parent in spec.parents.items()
    ]


# Channels are a static code list with no table in the extract.
CHANNEL_LIST = "channel"

SOURCES = index_specs_by_name(
    TableSpec(
        "province",
        """province_id BIGINT NOT NULL, name STRING NOT NULL, code STRING NOT NULL,
           shipping_tariff DECIMAL(12,2) NOT NULL""",
        omissible=("shipping_tariff",),
    ),
    TableSpec(
        "product_category",
        "category_id BIGINT NOT NULL, name STRING NOT NULL, parent_id BIGINT",
        {"parent_id": "product_category"},
    ),
    TableSpec(
        "product",
        """product_id BIGINT NOT NULL, sku STRING NOT NULL, name STRING NOT NULL, category_id BIGINT,
           list_price DECIMAL(12,2) NOT NULL, status STRING, created_at TIMESTAMP_NTZ NOT NULL""",
        {"category_id": "product_category"},
    ),
    TableSpec(
        "store",
        "store_id BIGINT NOT NULL, name STRING NOT NULL, address_id BIGINT NOT NULL",
        {"address_id": "address"},
    ),
    TableSpec(
        "customer_account",
        """customer_id BIGINT NOT NULL, email STRING, first_name STRING NOT NULL, last_name STRING NOT NULL,
           phone STRING, status STRING, created_at TIMESTAMP_NTZ NOT NULL""",
    ),
    TableSpec(
        "address",
        """address_id BIGINT NOT NULL, line1 STRING NOT NULL, line2 STRING, city STRING NOT NULL,
           province_id BIGINT, postal_code STRING NOT NULL, country_code STRING, created_at TIMESTAMP_NTZ NOT NULL""",
        {"province_id": "province"},
    ),
    TableSpec(
        "sales_order",
        """order_id BIGINT NOT NULL, customer_id BIGINT NOT NULL, channel_id INT NOT NULL, store_id BIGINT,
           order_date TIMESTAMP_NTZ NOT NULL, billing_address_id BIGINT, shipping_address_id BIGINT NOT NULL,
           status STRING, currency_code STRING, subtotal DECIMAL(12,2) NOT NULL, tax_amount DECIMAL(12,2) NOT NULL,
           shipping_fee DECIMAL(12,2) NOT NULL, total_amount DECIMAL(12,2) NOT NULL""",
        {
            "customer_id": "customer_account",
            "channel_id": CHANNEL_LIST,
            "store_id": "store",
            "billing_address_id": "address",
            "shipping_address_id": "address",
        },
    ),
    TableSpec(
        "sales_order_item",
        """order_item_id BIGINT NOT NULL, order_id BIGINT NOT NULL, product_id BIGINT NOT NULL, quantity INT NOT NULL,
           unit_price DECIMAL(12,2) NOT NULL, discount_amount DECIMAL(12,2) NOT NULL,
           line_total DECIMAL(12,2) NOT NULL""",
        {"order_id": "sales_order", "product_id": "product"},
    ),
    TableSpec(
        "payment",
        """payment_id BIGINT NOT NULL, order_id BIGINT NOT NULL, method STRING, status STRING,
           amount DECIMAL(12,2) NOT NULL, paid_at TIMESTAMP_NTZ, transaction_ref STRING, failed_at TIMESTAMP_NTZ,
           cancelled_at TIMESTAMP_NTZ, refunded_at TIMESTAMP_NTZ""",
        {"order_id": "sales_order"},
        omissible=("failed_at", "cancelled_at", "refunded_at"),
    ),
    TableSpec(
        "shipment",
        """shipment_id BIGINT NOT NULL, order_id BIGINT NOT NULL, carrier STRING, tracking_number STRING,
           status STRING, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ""",
        {"order_id": "sales_order"},
    ),
    TableSpec(
        "web_session",
        """session_id BIGINT NOT NULL, customer_id BIGINT, started_at TIMESTAMP_NTZ NOT NULL, ended_at TIMESTAMP_NTZ,
           source STRING, device STRING""",
        {"customer_id": "customer_account"},
    ),
    TableSpec(
        "nps_response",
        """nps_id BIGINT NOT NULL, customer_id BIGINT, channel_id INT NOT NULL, score SMALLINT NOT NULL,
           comment STRING, responded_at TIMESTAMP_NTZ NOT NULL""",
        {"customer_id": "customer_account", "channel_id": CHANNEL_LIST},
    ),
)

# Timestamp columns that become date keys in the star schema.
CALENDAR_COLUMNS = {
    "sales_order": ("order_date",),
    "payment": ("paid_at",),
    "shipment": ("shipped_at", "delivered_at"),
    "web_session": ("started_at",),
    "nps_response": ("responded_at",),
}
