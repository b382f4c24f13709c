"""Data quality checks for the warehouse: a strict gate for whole extracts and a quarantine for rejected orders."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.codes import ACTIVITY_STATUSES
from tillhouse.functions.dates import as_date
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.values import any_of, is_one_of, alias_columns
from tillhouse.operators.constraints import find_duplicate_ids
from tillhouse.operators.frames import literal_table, full_outer_join_all, union_all
from tillhouse.plans.raw_layer import copy_sources
from tillhouse.sources.csv_files import read_header
from tillhouse.sources.extract import Extract, read_extract, resolve_source_path
from tillhouse.sources.schemas import CALENDAR_COLUMNS, SOURCES, SchemaMismatch
from tillhouse.sources.storage import materialize, create_scratch_dir, store
from tillhouse.star.conformed import rejected_orders

log = logging.getLogger(__name__)

GATED_TABLES = (
    "customer_account",
    "sales_order",
    "sales_order_item",
    "payment",
    "shipment",
    "web_session",
    "nps_response",
)
_REPORT_SCHEMA = "table_name string, duplicate_keys bigint, missing_required bigint, outside_calendar bigint, accepted boolean"


def publish_if_valid(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Copy the gated tables to ``output_dir/published`` only if all pass validation, and return the stored report.

    CSV tables are first fully parsed into a typed staging copy, which is then validated and published, so a type
    mismatch raises an error before anything is published. The stored report is empty until the job completes.
    """
    store(literal_table(spark, [], _REPORT_SCHEMA), output_dir, "gate_report")
    validate_schemas(spark, source_dir)
    if any(
        resolve_source_path(spark, source_dir, name).endswith(".csv")
        for name in GATED_TABLES
    ):
        original_dir, source_dir = source_dir, create_scratch_dir(spark, "parsed")
        copy_sources(spark, original_dir, source_dir, GATED_TABLES)

    report = materialize(gate_report(read_extract(spark, source_dir)))
    if rejected_tables := sorted(
        row.table_name for row in report.collect() if not row.accepted
    ):
        log.warning("Nothing was published. Refused: %s", ", ".join(rejected_tables))
    else:
        copy_sources(spark, source_dir, f"{output_dir}/published", GATED_TABLES)
    return store(report, output_dir, "gate_report")


def validate_schemas(spark: SparkSession, source_dir: str) -> None:
    """Raise ``SchemaMismatch`` unless each gated table has exactly its declared columns and types.

    CSV is untyped, so only its header is checked here. Its values are validated on read.
    """
    differences = []
    for name in GATED_TABLES:
        spec, path = SOURCES[name], resolve_source_path(spark, source_dir, name)
        if path.endswith(".csv"):
            header = [*read_header(spark, path), *spec.omissible]
            actual_types = {
                column: spec.types.get(column, "string") for column in header
            }
        else:
            actual_types = dict(spark.read.parquet(path).dtypes)
        differences += spec.differences(actual_types)
    if differences:
        raise SchemaMismatch("; ".join(differences))


def gate_report(extract: Extract) -> DataFrame:
    """Report, per table, the violations that would break the star schema if loaded as is, and whether it passes."""
    non_order_duplicates = find_duplicate_ids(
        {name: extract[name] for name in GATED_TABLES if name != "sales_order"}
    )
    duplicates = union_all([non_order_duplicates, _find_duplicate_orders(extract)])
    duplicate_counts = duplicates.groupBy("table_name").agg(
        count("*").alias("duplicate_keys")
    )

    report = full_outer_join_all(
        [
            duplicate_counts,
            *(_count_invalid_rows(extract, name) for name in GATED_TABLES),
        ],
        ["table_name"],
    )
    violation_count = (
        zero_if_null("duplicate_keys")
        + col("missing_required")
        + col("outside_calendar")
    )
    return report.withColumns(
        {
            "duplicate_keys": zero_if_null("duplicate_keys"),
            "accepted": violation_count == 0,
        }
    )


def quarantine_orders(extract: Extract, output_dir: str) -> DataFrame:
    """Write the orders rejected by the load, with their rejection reasons, so that none is silently dropped."""
    return store(rejected_orders(extract), output_dir, "rejected_orders")


def _find_duplicate_orders(extract: Extract) -> DataFrame:
    """Find orders that would be duplicated in the fact table because they have multiple order or payment rows."""
    order_refs = union_all(
        extract[name].select("order_id", lit(name == "sales_order").alias("is_order"))
        for name in ("sales_order", "payment")
    )
    order_count = count_if("is_order")
    payment_count = count_if(~col("is_order"))
    is_duplicate = (
        (order_count > 1) | ((order_count == 1) & (payment_count > 1))
    ).alias("repeated")
    return (
        order_refs.groupBy("order_id")
        .agg(is_duplicate)
        .filter("repeated")
        .select(lit("sales_order").alias("table_name"))
    )


def _count_invalid_rows(extract: Extract, table_name: str) -> DataFrame:
    first_day = extract.settings.first_day
    last_day = extract.settings.calendar_last_day
    is_outside_calendar = any_of(
        ~as_date(column).between(first_day, last_day)
        for column in CALENDAR_COLUMNS.get(table_name, ())
    )
    return extract[table_name].agg(
        *alias_columns(
            table_name=lit(table_name),
            missing_required=count_if(_is_status_missing(table_name)),
            outside_calendar=count_if(is_outside_calendar),
        )
    )


def _is_status_missing(table_name: str) -> Column:
    if table_name == "customer_account":
        return ~is_one_of("status", ACTIVITY_STATUSES)
    return isnull("status") if table_name in ("payment", "shipment") else lit(False)
