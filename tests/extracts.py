"""Builders for source rows. The defaults pass every audit rule, so tests only override the relevant fields.

All people, addresses and payments here are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

Row = dict[str, Any]

_DEFAULTS: dict[str, Row] = {
    "province": {
        "province_id": 1,
        "name": "Norte",
        "code": "BA",
        "shipping_tariff": "10",
    },
    "product_category": {"category_id": 1, "name": "Cups", "parent_id": None},
    "product": {
        "product_id": 1,
        "sku": "CUP-1",
        "name": "Cup",
        "category_id": 1,
        "list_price": "100",
        "status": "A",
        "created_at": "2023-01-01",
    },
    "store": {"store_id": 1, "name": "Centro", "address_id": 1},
    "customer_account": {
        "customer_id": 1,
        "email": "ana@example.test",
        "first_name": "Ana",
        "last_name": "Prueba",
        "phone": None,
        "status": "A",
        "created_at": "2023-06-01",
    },
    "address": {
        "address_id": 1001,
        "line1": "Calle Falsa 1",
        "line2": None,
        "city": "Villa",
        "province_id": 1,
        "postal_code": "0042",
        "country_code": "AR",
        "created_at": "2023-06-01",
    },
    "sales_order": {
        "order_id": 1,
        "customer_id": 1,
        "channel_id": 1,
        "store_id": None,
        "order_date": "2024-03-04 12:00:00",
        "billing_address_id": None,
        "shipping_address_id": 1001,
        "status": "FULFILLED",
        "currency_code": "ARS",
        "subtotal": "100",
        "tax_amount": "21",
        "shipping_fee": "10",
        "total_amount": "131",
    },
    "sales_order_item": {
        "order_item_id": 1,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": "100",
        "discount_amount": "0",
        "line_total": "100",
    },
    "payment": {
        "payment_id": 1,
        "order_id": 1,
        "method": "CARD",
        "status": "PAID",
        "amount": "131",
        "paid_at": "2024-03-04 12:01:00",
        "transaction_ref": "T-1",
        "failed_at": None,
        "cancelled_at": None,
        "refunded_at": None,
    },
    "shipment": {
        "shipment_id": 1,
        "order_id": 1,
        "carrier": "Posta",
        "tracking_number": "P-1",
        "status": "DELIVERED",
        "shipped_at": "2024-03-05 12:00:00",
        "delivered_at": "2024-03-07 12:00:00",
    },
    "web_session": {
        "session_id": 1,
        "customer_id": 1,
        "started_at": "2024-03-04 11:50:00",
        "ended_at": "2024-03-04 12:10:00",
        "source": "ads",
        "device": "mobile",
    },
    "nps_response": {
        "nps_id": 1,
        "customer_id": 1,
        "channel_id": 1,
        "score": 9,
        "comment": None,
        "responded_at": "2024-03-14 10:00:00",
    },
}

_MONEY_COLUMNS = {
    "shipping_tariff",
    "list_price",
    "subtotal",
    "tax_amount",
    "shipping_fee",
    "total_amount",
    "unit_price",
    "discount_amount",
    "line_total",
    "amount",
}
_SMALL_INT_TYPES = {
    "channel_id": pa.int32(),
    "quantity": pa.int32(),
    "score": pa.int16(),
}


def _make_row_builder(table: str) -> Callable[..., Row]:
    """Return a row builder for ``table``. For lines, payments and shipments, ``order_id`` defaults to the row id."""
    defaults = _DEFAULTS[table]

    def build_row(row_id: int, **overrides: Any) -> Row:
        assert overrides.keys() <= defaults.keys()
        ids = {
            name: row_id
            for name in (next(iter(defaults)), "order_id")
            if name in defaults
        }
        return defaults | ids | overrides

    return build_row


(
    province,
    category,
    product,
    store,
    customer,
    address,
    order,
    line,
    payment,
    shipment,
    session,
    response,
) = map(_make_row_builder, _DEFAULTS)


def build_master_tables() -> dict[str, list[Row]]:
    """Build the master data referenced by the default rows."""
    return {
        "province": [province(1)],
        "product_category": [category(1)],
        "product": [product(1)],
        "store": [store(1)],
        "customer_account": [customer(1)],
        "address": [address(1), address(1001)],
    }


def build_order_tables(*orders: Row, **tables: list[Row]) -> dict[str, list[Row]]:
    """Build master data and order tables with one line and one payment per order, unless overridden by ``tables``."""
    ids = dict.fromkeys(row["order_id"] for row in orders)
    facts = {
        "sales_order": list(orders),
        "sales_order_item": list(map(line, ids)),
        "payment": list(map(payment, ids)),
    }
    return build_master_tables() | facts | tables


def build_valid_tables() -> dict[str, list[Row]]:
    """Build the tables for one valid online order, from web session to NPS response."""
    return build_order_tables(
        order(1),
        shipment=[shipment(1)],
        web_session=[session(1)],
        nps_response=[response(1)],
    )


def write_extract(source_dir: Path, **tables: list[Row]) -> str:
    for name in _DEFAULTS:
        write_rows(source_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(source_dir)


def write_rows(table_dir: Path, table: str, rows: list[Row]) -> None:
    """Add a Parquet file to a table using an atomic rename, since a stream may be reading the directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        name: _to_arrow_array(name, [row[name] for row in rows])
        for name in _DEFAULTS[table]
    }
    temp_path = table_dir / "_unfinished"
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet")


def _to_arrow_array(name: str, values: list[Any]) -> pa.Array:
    def parse_values(parse: Callable[[str], Any]) -> list[Any]:
        return [None if value is None else parse(str(value)) for value in values]

    if name in _MONEY_COLUMNS:
        return pa.array(parse_values(Decimal), pa.decimal128(12, 2))
    if name.endswith("_at") or name == "order_date":
        return pa.array(parse_values(datetime.fromisoformat), pa.timestamp("us"))
    return pa.array(
        values,
        _SMALL_INT_TYPES.get(name, pa.int64() if name.endswith("_id") else pa.string()),
    )
