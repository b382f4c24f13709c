"""Schemas of the dimension and fact tables. The first column of each table is its primary key."""

from __future__ import annotations

from tillhouse.sources.schemas import TableSpec, index_specs_by_name

DIMENSIONS = index_specs_by_name(
    TableSpec(
        "dim_date",
        """date_key INT NOT NULL, date DATE NOT NULL, year INT NOT NULL, quarter INT NOT NULL, month INT NOT NULL,
           month_name STRING NOT NULL, year_month STRING NOT NULL, month_start DATE NOT NULL, day INT NOT NULL,
           day_of_week INT NOT NULL, day_name STRING NOT NULL, is_weekend BOOLEAN NOT NULL""",
    ),
    TableSpec(
        "dim_customer",
        """customer_key BIGINT NOT NULL, customer_id BIGINT, full_name STRING NOT NULL, status STRING NOT NULL,
           created_date DATE, cohort_month STRING, province_name STRING""",
    ),
    TableSpec(
        "dim_product",
        """product_key INT NOT NULL, product_id BIGINT NOT NULL, sku STRING NOT NULL, name STRING NOT NULL,
           category STRING, family STRING, list_price DECIMAL(12,2)""",
    ),
    TableSpec(
        "dim_province",
        """province_key INT NOT NULL, province_id BIGINT NOT NULL, name STRING NOT NULL, code STRING,
           iso_code STRING, country_name STRING NOT NULL""",
    ),
    TableSpec(
        "dim_store",
        """store_key INT NOT NULL, store_id BIGINT, name STRING NOT NULL, city STRING, province_name STRING,
           is_physical BOOLEAN NOT NULL""",
    ),
    TableSpec(
        "dim_channel",
        "channel_key INT NOT NULL, channel_id INT NOT NULL, code STRING NOT NULL, name STRING NOT NULL",
    ),
    TableSpec(
        "dim_order_status",
        """order_status_key INT NOT NULL, status_code STRING NOT NULL, description STRING NOT NULL,
           is_sale BOOLEAN NOT NULL""",
    ),
    TableSpec(
        "dim_payment_method",
        "payment_method_key INT NOT NULL, method_code STRING NOT NULL, description STRING NOT NULL",
    ),
    TableSpec(
        "dim_traffic_source",
        """traffic_source_key INT NOT NULL, source_code STRING NOT NULL, description STRING NOT NULL,
           is_paid BOOLEAN NOT NULL""",
    ),
    TableSpec(
        "dim_device",
        "device_key INT NOT NULL, device_code STRING NOT NULL, description STRING NOT NULL",
    ),
)


def _map_keys_to_dimensions(*keys: str) -> dict[str, str]:
    """Map foreign keys to dimensions by naming convention. All date keys reference the role-playing ``dim_date``."""
    return {
        key: (
            "dim_date"
            if key.endswith("date_key")
            else f"dim_{key.removesuffix('_key')}"
        )
        for key in keys
    }


_ORDER_KEYS = (
    "order_date_key",
    "customer_key",
    "channel_key",
    "store_key",
    "province_key",
    "order_status_key",
)

FACTS = index_specs_by_name(
    TableSpec(
        "fact_sales_order",
        """order_id BIGINT NOT NULL, order_date_key INT NOT NULL, customer_key BIGINT NOT NULL,
           channel_key INT NOT NULL, store_key INT NOT NULL, province_key INT NOT NULL, order_status_key INT NOT NULL,
           payment_method_key INT NOT NULL, is_sale BOOLEAN NOT NULL, item_lines BIGINT NOT NULL,
           units BIGINT NOT NULL, subtotal DECIMAL(12,2) NOT NULL, discount_amount DECIMAL(12,2) NOT NULL,
           tax_amount DECIMAL(12,2) NOT NULL, shipping_fee DECIMAL(12,2) NOT NULL,
           total_amount DECIMAL(12,2) NOT NULL, sales_amount DECIMAL(12,2) NOT NULL, sale_count INT NOT NULL,
           sales_net_amount DECIMAL(12,2) NOT NULL, ticket_amount DECIMAL(12,2), ticket_net_amount DECIMAL(12,2)""",
        _map_keys_to_dimensions(*_ORDER_KEYS, "payment_method_key"),
    ),
    TableSpec(
        "fact_sales_order_item",
        """order_item_id BIGINT NOT NULL, order_id BIGINT NOT NULL, order_date_key INT NOT NULL,
           product_key INT NOT NULL, customer_key BIGINT NOT NULL, channel_key INT NOT NULL, store_key INT NOT NULL,
           province_key INT NOT NULL, order_status_key INT NOT NULL, is_sale BOOLEAN NOT NULL, quantity INT NOT NULL,
           unit_price DECIMAL(12,2) NOT NULL, discount_amount DECIMAL(12,2) NOT NULL,
           line_total DECIMAL(12,2) NOT NULL, sales_line_total DECIMAL(12,2) NOT NULL""",
        _map_keys_to_dimensions(*_ORDER_KEYS, "product_key"),
    ),
    TableSpec(
        "fact_payment",
        """payment_id BIGINT NOT NULL, order_id BIGINT NOT NULL, order_date_key INT NOT NULL, paid_date_key INT,
           channel_key INT NOT NULL, payment_method_key INT NOT NULL, payment_status STRING,
           amount DECIMAL(12,2) NOT NULL, minutes_to_pay BIGINT""",
        _map_keys_to_dimensions(
            "order_date_key", "paid_date_key", "channel_key", "payment_method_key"
        ),
    ),
    TableSpec(
        "fact_shipment",
        """shipment_id BIGINT NOT NULL, order_id BIGINT NOT NULL, order_date_key INT NOT NULL, shipped_date_key INT,
           delivered_date_key INT, channel_key INT NOT NULL, store_key INT NOT NULL, province_key INT NOT NULL,
           carrier STRING, shipment_status STRING, hours_to_ship DECIMAL(10,1), days_to_deliver DECIMAL(10,1),
           days_order_to_door DECIMAL(10,1)""",
        _map_keys_to_dimensions(
            "order_date_key",
            "shipped_date_key",
            "delivered_date_key",
            "channel_key",
            "store_key",
            "province_key",
        ),
    ),
    TableSpec(
        "fact_web_session",
        """session_id BIGINT NOT NULL, date_key INT NOT NULL, customer_key BIGINT NOT NULL,
           traffic_source_key INT NOT NULL, device_key INT NOT NULL, is_logged_in BOOLEAN NOT NULL,
           duration_seconds BIGINT, active_customer_key BIGINT""",
        _map_keys_to_dimensions(
            "date_key", "customer_key", "traffic_source_key", "device_key"
        ),
    ),
    TableSpec(
        "fact_nps_response",
        """nps_id BIGINT NOT NULL, date_key INT NOT NULL, customer_key BIGINT NOT NULL, channel_key INT NOT NULL,
           score SMALLINT NOT NULL, nps_group STRING NOT NULL, is_promoter INT NOT NULL, is_passive INT NOT NULL,
           is_detractor INT NOT NULL, has_comment BOOLEAN NOT NULL, comment STRING, nps_points INT NOT NULL""",
        _map_keys_to_dimensions("date_key", "customer_key", "channel_key"),
    ),
)

STAR = DIMENSIONS | FACTS


def first_date_key(fact_name: str) -> str:
    """Return the fact table's first date key column, which is used to filter it by date range."""
    return next(
        key for key, parent in FACTS[fact_name].parents.items() if parent == "dim_date"
    )
