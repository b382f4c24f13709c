"""Schema definitions for the marts."""

from __future__ import annotations

from tillhouse.config import Settings
from tillhouse.sources.schemas import TableSpec, index_specs_by_name

_PERIOD_DDL = "period_type STRING, period STRING"
_CELL_KEYS_DDL = f"{_PERIOD_DDL}, channel STRING, province STRING"


def growth_value_columns(settings: Settings) -> tuple[str, str]:
    """Return the growth mart's value column names for the base and target years."""
    return f"value_{settings.base_year}", f"value_{settings.target_year}"


def mart_specs(settings: Settings) -> dict[str, TableSpec]:
    base_col, target_col = growth_value_columns(settings)
    return index_specs_by_name(
        TableSpec(
            "mart_sales_kpi",
            f"""{_CELL_KEYS_DDL}, orders_total BIGINT, sale_orders BIGINT, non_sale_orders BIGINT, sale_order_share DOUBLE,
                sales_amount DECIMAL(22,2), sales_net_amount DECIMAL(22,2), sales_tax_amount DECIMAL(22,2),
                sales_shipping_amount DECIMAL(22,2), non_sale_amount DECIMAL(22,2), ticket_amount DOUBLE,
                ticket_net_amount DOUBLE, ticket_no_shipping DOUBLE""",
        ),
        TableSpec(
            "mart_order_status",
            f"""{_CELL_KEYS_DDL}, status_code STRING, status_description STRING, is_sale BOOLEAN, orders BIGINT,
                total_amount DECIMAL(22,2)""",
        ),
        TableSpec(
            "mart_sales_product",
            f"""{_CELL_KEYS_DDL}, product STRING, units BIGINT, sales_line_amount DECIMAL(22,2), rank_in_period INT,
                share_of_period DOUBLE""",
        ),
        TableSpec(
            "mart_product_leaders",
            "product STRING, months BIGINT, months_top_sales BIGINT, months_top_units BIGINT",
        ),
        TableSpec(
            "mart_customer_kpi",
            f"{_PERIOD_DDL}, active_users BIGINT, sessions BIGINT, logged_sessions BIGINT, logged_share DOUBLE",
        ),
        TableSpec(
            "mart_session_mix",
            f"{_PERIOD_DDL}, breakdown STRING, label STRING, sessions BIGINT, share DOUBLE",
        ),
        TableSpec(
            "mart_nps_kpi",
            f"""{_PERIOD_DDL}, channel STRING, responses BIGINT, promoters BIGINT, passives BIGINT, detractors BIGINT,
                promoter_share DOUBLE, detractor_share DOUBLE, nps DOUBLE""",
        ),
        TableSpec(
            "mart_nps_group",
            f"{_PERIOD_DDL}, channel STRING, nps_group STRING, sort_order INT, responses BIGINT, share DOUBLE",
        ),
        TableSpec(
            "mart_delivery_kpi",
            f"""{_CELL_KEYS_DDL}, delivered_shipments BIGINT, avg_hours_to_ship DOUBLE, avg_days_to_deliver DOUBLE,
                avg_days_order_to_door DOUBLE, p90_days_order_to_door DOUBLE, late_share DOUBLE""",
        ),
        TableSpec(
            "mart_payment_kpi",
            f"""{_PERIOD_DDL}, channel STRING, payment_method STRING, payments BIGINT, paid BIGINT, failed BIGINT,
                failed_share DOUBLE""",
        ),
        TableSpec(
            "mart_growth",
            f"""sort_order INT, kpi STRING, unit STRING, {base_col} DOUBLE, {target_col} DOUBLE, change DOUBLE,
                change_unit STRING""",
        ),
        TableSpec(
            "mart_dim_period",
            "period STRING, period_type STRING, period_label STRING, period_start DATE, sort_order INT",
        ),
        TableSpec(
            "mart_dim_channel", "channel STRING, channel_label STRING, sort_order INT"
        ),
        TableSpec("mart_dim_province", "province STRING, sort_order INT"),
    )
