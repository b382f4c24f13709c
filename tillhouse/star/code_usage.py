"""Usage counts for each member of the static code dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.codes import (
    CHANNELS,
    DEVICES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    TRAFFIC_SOURCES,
)
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import explode_rows, union_all
from tillhouse.operators.repeats import count_distinct_ids
from tillhouse.sources.extract import Extract
from tillhouse.star import dimensions

_CODE_LISTS = {
    "dim_channel": CHANNELS,
    "dim_order_status": ORDER_STATUSES,
    "dim_payment_method": PAYMENT_METHODS,
    "dim_traffic_source": TRAFFIC_SOURCES,
    "dim_device": DEVICES,
}


def code_usage(extract: Extract) -> DataFrame:
    """Return the members of all five code dimensions, each with the number of source rows that map to it."""
    keys_by_source = {
        "sales_order": {
            "dim_channel": col("channel_id"),
            "dim_order_status": ORDER_STATUSES.key("status"),
        },
        "payment": {"dim_payment_method": PAYMENT_METHODS.key("method")},
        "web_session": {
            "dim_traffic_source": TRAFFIC_SOURCES.key("source"),
            "dim_device": DEVICES.key("device"),
        },
    }
    usage_counts = union_all(
        _count_rows_per_member(extract[source], keys)
        for source, keys in keys_by_source.items()
    )
    members = union_all(_members(extract, name) for name in _CODE_LISTS)
    return members.join(usage_counts, ["list_name", "member_key"])


def _members(extract: Extract, name: str) -> DataFrame:
    dimension = dimensions.BUILDERS[name](extract).drop("channel_id")
    key, code, description, *flags = dimension.columns
    return dimension.select(
        *alias_columns(
            list_name=lit(name), member_key=key, code=code, description=description
        ),
        *flags,
    )


def _count_rows_per_member(
    source_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    members = {
        f"{name}_{code}": (name, key)
        for name in keys
        for key, code, _ in _CODE_LISTS[name].members
    }
    keyed_df = source_df.select(source_df.columns[0], *alias_columns(**keys))
    counts = count_distinct_ids(
        keyed_df,
        [],
        {count_col: col(name) == key for count_col, (name, key) in members.items()},
    )
    return counts.select(
        explode_rows(
            {"list_name": lit(name), "member_key": lit(key), "source_rows": count_col}
            for count_col, (name, key) in members.items()
        )
    )
