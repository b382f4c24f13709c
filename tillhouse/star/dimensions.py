"""Builders for the ten dimensions. Surrogate keys follow source id order and are valid for a single extract only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    year,
)

from tillhouse import codes, staging
from tillhouse.functions.dates import (
    date_key,
    as_date,
    iso_weekday,
    month_key,
    month_label,
)
from tillhouse.functions.values import alias_columns, literal_at, translate
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.operators.hierarchy import flatten_hierarchy
from tillhouse.operators.keys import with_dense_key, with_unknown_member
from tillhouse.operators.ranking import mode_per_group
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import broadcast_if_tiny, is_broadcastable, lookup
from tillhouse.sources.extract import Extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.schemas import CALENDAR_COLUMNS
from tillhouse.sources.storage import materialize
from tillhouse.star.schemas import DIMENSIONS


def dim_date(extract: Extract) -> DataFrame:
    """Build one row per day of the configured range, extended to cover every timestamp used as a date key."""
    timestamps = union_all(
        extract[table].select(col(column).alias("moment"))
        for table, columns in CALENDAR_COLUMNS.items()
        for column in columns
    )
    date_range = timestamps.agg(
        least(as_date(F.min("moment")), lit(extract.settings.first_day)).alias(
            "first_day"
        ),
        greatest(
            as_date(F.max("moment")), lit(extract.settings.calendar_last_day)
        ).alias("last_day"),
    )
    return build_calendar(
        date_range.select(explode(sequence("first_day", "last_day")).alias("date"))
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes from the ``date`` column."""
    return dates.select(
        *alias_columns(
            date_key=date_key("date"),
            date="date",
            year=year("date"),
            quarter=quarter("date"),
            month=month("date"),
            month_name=literal_at(codes.MONTH_NAMES, month("date")),
            year_month=month_label(month_key("date")),
            month_start=trunc("date", "month"),
            day=dayofmonth("date"),
            day_of_week=iso_weekday("date"),
            day_name=literal_at(codes.DAY_NAMES, iso_weekday("date")),
            is_weekend=iso_weekday("date") > 5,
        )
    )


def dim_customer(extract: Extract) -> DataFrame:
    """Build the customer dimension with sign-up cohort and home province. Email and phone are never loaded."""
    accounts = extract["customer_account"].select(
        "customer_id",
        *alias_columns(
            full_name=concat("first_name", lit(" "), "last_name"),
            status=translate("status", codes.ACTIVITY_STATUSES, codes.UNKNOWN_LABEL),
            created_date=as_date("created_at"),
        ),
    )
    customers = (
        with_dense_key(accounts, "customer_id", "customer_key")
        .join(home_provinces(extract), "customer_id", "left")
        .withColumn("cohort_month", month_label(month_key("created_date")))
    )
    return with_unknown_member(
        DIMENSIONS["dim_customer"].conform(customers),
        "customer_key",
        full_name=codes.ANONYMOUS_CUSTOMER,
        status=codes.UNKNOWN_LABEL,
    )


def home_provinces(extract: Extract) -> DataFrame:
    """Return the most frequent shipping ``province_name`` per ``customer_id``, excluding store addresses."""
    source = extract["sales_order"]
    orders = source.select(
        "order_id", "customer_id", "shipping_address_id", "order_date"
    )
    home_orders = deduplicate(
        lookup(
            orders,
            staging.store_addresses(extract),
            "shipping_address_id",
            "left_anti",
            like=source,
        )
    )
    orders_with_province = lookup(
        home_orders,
        staging.shipping_provinces(extract),
        "shipping_address_id",
        "inner",
        like=source,
    )
    top_provinces = mode_per_group(
        orders_with_province,
        by="customer_id",
        value="province_id",
        seen_at="order_date",
    )
    return lookup(
        top_provinces,
        _province_names(extract),
        "province_id",
        "inner",
        like=extract["address"],
    ).drop("province_id")


def dim_product(extract: Extract) -> DataFrame:
    """Build the product dimension with category and family (the parent category). Includes inactive products."""
    products = flatten_hierarchy(
        _assign_product_keys(extract),
        "category_id",
        extract["product_category"],
        levels=["category", "family"],
    )
    return DIMENSIONS["dim_product"].conform(products)


def dim_province(extract: Extract) -> DataFrame:
    """Build the province dimension with ISO codes for map visualizations."""
    provinces = _assign_surrogate_keys(
        extract["province"], "province", extract
    ).withColumns(
        {
            "iso_code": translate("code", codes.PROVINCE_ISO_CODES),
            "country_name": lit(codes.COUNTRY_NAME),
        }
    )
    return with_unknown_member(
        DIMENSIONS["dim_province"].conform(provinces),
        "province_key",
        province_id=codes.UNKNOWN_KEY,
        name=codes.UNKNOWN_PROVINCE,
        country_name=codes.COUNTRY_NAME,
    )


def dim_store(extract: Extract) -> DataFrame:
    """Build the store dimension from stores with a known province. The unknown member represents the online store."""
    physical_stores = (
        broadcast_if_tiny(extract["store"])
        .join(
            extract["address"].select("address_id", "city", "province_id"), "address_id"
        )
        .join(_province_names(extract), "province_id")
        .withColumn("is_physical", lit(True))
    )
    stores = DIMENSIONS["dim_store"].conform(
        _assign_surrogate_keys(physical_stores, "store", extract)
    )
    return with_unknown_member(
        stores, "store_key", name=codes.ONLINE_STORE, is_physical=False
    )


def dim_channel(extract: Extract) -> DataFrame:
    return _build_code_dimension(
        extract,
        "dim_channel",
        [(member.key, *member) for member in codes.CHANNELS.members],
    )


def dim_order_status(extract: Extract) -> DataFrame:
    rows = [
        (*member, member.code in extract.settings.sale_statuses)
        for member in codes.ORDER_STATUSES.members
    ]
    return _build_code_dimension(extract, "dim_order_status", rows)


def dim_payment_method(extract: Extract) -> DataFrame:
    return _build_code_dimension(
        extract, "dim_payment_method", codes.PAYMENT_METHODS.members
    )


def dim_traffic_source(extract: Extract) -> DataFrame:
    rows = [
        (*member, member.code in codes.PAID_TRAFFIC_SOURCES)
        for member in codes.TRAFFIC_SOURCES.members
    ]
    return _build_code_dimension(extract, "dim_traffic_source", rows)


def dim_device(extract: Extract) -> DataFrame:
    return _build_code_dimension(extract, "dim_device", codes.DEVICES.members)


BUILDERS: dict[str, Callable[[Extract], DataFrame]] = {
    "dim_date": dim_date,
    "dim_customer": dim_customer,
    "dim_product": dim_product,
    "dim_province": dim_province,
    "dim_store": dim_store,
    "dim_channel": dim_channel,
    "dim_order_status": dim_order_status,
    "dim_payment_method": dim_payment_method,
    "dim_traffic_source": dim_traffic_source,
    "dim_device": dim_device,
}


def build_key_lookups(extract: Extract) -> Mapping[str, DataFrame]:
    """Build the four surrogate key lookups used by the facts, skipping home provinces and product categories.

    The store dimension is materialized because it results from a join with the full address table, so the
    optimizer cannot tell how small it is until it has been written.
    """
    builders = {
        "dim_customer": _assign_customer_keys,
        "dim_product": _assign_product_keys,
        "dim_province": dim_province,
        "dim_store": lambda extract: materialize(dim_store(extract)),
    }
    return LazyTables(builders, lambda name: builders[name](extract))


def _assign_customer_keys(extract: Extract) -> DataFrame:
    return with_dense_key(
        extract["customer_account"].select("customer_id"), "customer_id", "customer_key"
    )


def _assign_product_keys(extract: Extract) -> DataFrame:
    return _assign_surrogate_keys(extract["product"], "product", extract)


def _assign_surrogate_keys(df: DataFrame, entity: str, extract: Extract) -> DataFrame:
    """Assign dense surrogate keys, using a single partition if the source table is small enough to broadcast."""
    return with_dense_key(
        df,
        f"{entity}_id",
        f"{entity}_key",
        1 if is_broadcastable(extract[entity]) else None,
    )


def _province_names(extract: Extract) -> DataFrame:
    return extract["province"].select("province_id", col("name").alias("province_name"))


def _build_code_dimension(
    extract: Extract, name: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    return literal_table(extract.spark, rows, DIMENSIONS[name].schema)
