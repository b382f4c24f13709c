"""Incremental refresh of monthly sales aggregates (cells) that overwrites only the changed partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    translate,
    when,
)

from tillhouse.functions.dates import (
    month_key,
    month_label,
    date_key_to_month_key,
    month_date_range,
    timestamp_ntz_lit,
    in_date_ranges,
)
from tillhouse.functions.numbers import zero_if_null, sum_where
from tillhouse.functions.values import any_of, alias_columns
from tillhouse.marts.cells import channel_code
from tillhouse.operators.frames import literal_table, full_outer_join_all
from tillhouse.operators.skew import lookup_ignoring_duplicates, prefilter_for_join
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.storage import exists, materialize, read_table, table_path
from tillhouse.star.model import SourceModel

_PAYMENT_EVENT_COLUMNS = ("paid_at", "failed_at", "cancelled_at", "refunded_at")
_CELL_KEYS = ("period", "channel", "province")
_MEASURES = ("orders_total", "sale_orders", "sales_amount")

SALES_CELLS = TableSpec(
    "sales_cells",
    """period STRING, channel STRING, province STRING, orders_total BIGINT, sale_orders BIGINT,
       sales_amount DECIMAL(22,2), previous_sales_amount DECIMAL(22,2), change STRING, as_of DATE""",
)


def refresh_from_extract(
    extract: Extract, output_dir: str, changed_since: date | None = None
) -> DataFrame:
    """Refresh the cells from an extract: all months, or only those with order changes on or after ``changed_since``.

    An incremental refresh can miss late-arriving rows, so run a full refresh periodically.
    """
    months = (
        None if changed_since is None else find_changed_months(extract, changed_since)
    )
    if months is not None:
        extract = filter_extract_to_months(extract, months)
    model = SourceModel(extract)
    orders = model.with_province(model.orders())
    return refresh_sales_cells(
        orders, output_dir, extract.settings.snapshot.date(), months
    )


def find_changed_months(extract: Extract, since: date) -> list[int]:
    """Return the months (yyyyMM) of orders placed, paid, declined, cancelled or refunded on or after ``since``."""
    orders = extract["sales_order"].select("order_id", "order_date")
    cutoff = timestamp_ntz_lit(since)
    payment_events = extract["payment"].filter(
        any_of(col(name) >= cutoff for name in _PAYMENT_EVENT_COLUMNS)
    )
    updated_order_ids = materialize(payment_events.select("order_id").distinct())
    older_orders = prefilter_for_join(
        orders.filter(col("order_date") < cutoff), updated_order_ids, "order_id"
    )
    new_orders = orders.filter(col("order_date") >= cutoff)
    changed_orders = new_orders.union(
        lookup_ignoring_duplicates(older_orders, updated_order_ids, "order_id", "inner")
    )
    return sorted(
        month
        for (month,) in changed_orders.select(month_key("order_date"))
        .distinct()
        .collect()
    )


def filter_extract_to_months(extract: Extract, months: Sequence[int]) -> Extract:
    """Filter the extract to orders in ``months``. Line items and payments are only prefiltered, so extras may remain."""
    date_ranges = [
        month_date_range(month // 100, month % 100, month % 100) for month in months
    ]
    orders = extract["sales_order"].filter(in_date_ranges("order_date", date_ranges))
    order_ids = materialize(orders.select("order_id"))
    child_tables = {
        name: prefilter_for_join(extract[name], order_ids, "order_id")
        for name in ("sales_order_item", "payment")
    }
    return extract.replacing(sales_order=orders, **child_tables)


def refresh_sales_cells(
    orders: DataFrame, output_dir: str, as_of: date, months: Sequence[int] | None = None
) -> DataFrame:
    """Refresh the stored cells, which are partitioned by month, and return the full table.

    The cells are recomputed and compared with the stored ones, and only partitions that differ are overwritten,
    each in full. A rerun, including after an interruption, writes only the partitions that are still stale.

    Args:
        orders: The loaded orders with their ``province``, as returned by a ``Model``.
        as_of: The extract date. ``change`` and ``previous_sales_amount`` describe the effect of that date's refresh.
        months: Restrict the refresh to these months, if the others are known to be unchanged.
    """
    spark = orders.sparkSession
    stored = _read_stored_cells(spark, output_dir)
    if months is not None:
        orders = orders.filter(
            date_key_to_month_key("order_date_key").isin(list(months))
        )
        stored = stored.filter(
            translate("period", "-", "").cast("int").isin(list(months))
        )
    stored = stored.select(
        *_CELL_KEYS, *(col(name).alias(f"previous_{name}") for name in _MEASURES)
    )
    has_changed = any_of(col(name) != col(f"previous_{name}") for name in _MEASURES)
    change_type = (
        when(isnull("previous_orders_total"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )

    # Cells with no remaining orders are written with zeros, so that a month that becomes empty is still overwritten.
    changed_partitions = (
        full_outer_join_all([aggregate_monthly_cells(orders), stored], _CELL_KEYS)
        .withColumns({name: zero_if_null(name) for name in _MEASURES})
        .withColumns({"change": change_type, "as_of": lit(as_of)})
        .withColumn(
            "month_changed",
            bool_or(col("change") != "unchanged").over(Window.partitionBy("period")),
        )
        .filter("month_changed")
    )
    (
        materialize(SALES_CELLS.conform(changed_partitions))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
        .partitionBy("period")
        .parquet(table_path(output_dir, SALES_CELLS.name))
    )
    return read_sales_cells(spark, output_dir, as_of)


def read_sales_cells(spark: SparkSession, output_dir: str, as_of: date) -> DataFrame:
    """Read the stored cells. Those in months not rewritten by the ``as_of`` refresh are reported as unchanged."""
    is_rewritten = col("as_of") == as_of
    previous_amount = when(is_rewritten, col("previous_sales_amount")).otherwise(
        col("sales_amount")
    )
    change_type = when(is_rewritten, col("change")).otherwise("unchanged")
    cells = _read_stored_cells(spark, output_dir)
    return cells.select(
        *_CELL_KEYS,
        *_MEASURES,
        *alias_columns(previous_sales_amount=previous_amount, change=change_type),
    )


def aggregate_monthly_cells(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, valid order counts and sales by month, channel and province, without rollup totals."""
    cells = orders.groupBy(
        date_key_to_month_key("order_date_key"), channel_code(), "province"
    ).agg(
        count("*").alias("orders_total"),
        count_if("is_sale").alias("sale_orders"),
        zero_if_null(sum_where("is_sale", "total_amount")).alias("sales_amount"),
    )
    return cells.select(
        month_label("month").alias("period"), "channel", "province", *_MEASURES
    )


def _read_stored_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    if not exists(spark, table_path(output_dir, SALES_CELLS.name)):
        return literal_table(spark, [], SALES_CELLS.schema)
    return read_table(spark, output_dir, SALES_CELLS.name, SALES_CELLS.schema).filter(
        col("orders_total") > 0
    )
