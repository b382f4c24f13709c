"""Query plan tests for scans, sampling and shuffles when no table is small enough to broadcast."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import catalog
from tillhouse.audit.integrity import missing_parents
from tillhouse.audit.report import RULE_SETS
from tillhouse.audit.timing import timeline_conflicts
from tillhouse.operators import skew
from tillhouse.plans.console import run_sql
from tillhouse.plans.sales_cells import filter_extract_to_months
from tillhouse.sources.extract import read_extract
from tillhouse.sources.keyed_table import KeyedTable

QUERIES_WITH_TEXT_COLUMNS = (
    "fact_payment",
    "fact_shipment",
    "fact_nps_response",
    "top_detractor_comments",
    "audit_fulfilment",
    "audit_order_states",
)


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_query_plan(spark: SparkSession, source_dir: str, name: str) -> str:
    return get_formatted_plan(catalog.queries()[name](spark, source_dir))


def get_pushed_upper_bound_columns(plan: str) -> set[str]:
    return set(
        re.findall(
            r"LessThan(?:OrEqual)?\((\w+),",
            " ".join(re.findall("PushedFilters: .*", plan)),
        )
    )


@pytest.mark.parametrize("name", QUERIES_WITH_TEXT_COLUMNS)
def test_deduplication_avoids_sort_aggregate(spark_at_scale, sample_dir, name):
    assert "SortAggregate" not in get_query_plan(spark_at_scale, sample_dir, name)


@pytest.mark.parametrize("name", ["mart_sales_product", "fact_sales_order"])
def test_lines_and_shipments_are_not_shuffled_by_primary_key(
    spark_at_scale, sample_dir, name
):
    assert not re.search(
        r"hashpartitioning\((order_item_id|shipment_id)",
        get_query_plan(spark_at_scale, sample_dir, name),
    )


def test_month_filter_is_pushed_down_to_orders_lines_and_payments(spark, sample_dir):
    filtered = filter_extract_to_months(
        read_extract(spark, sample_dir), [202_402, 202_412]
    )
    assert get_pushed_upper_bound_columns(
        get_formatted_plan(filtered["sales_order"])
    ) == {"order_date"}
    for name in ("sales_order_item", "payment"):
        assert get_pushed_upper_bound_columns(get_formatted_plan(filtered[name])) == {
            "order_id"
        }
        assert (
            filtered[name]
            .join(filtered["sales_order"], "order_id", "left_anti")
            .isEmpty()
        )


def test_audit_samples_each_source_once_and_materializes_timeline(
    spark_at_scale, sample_dir, monkeypatch
):
    original_sampler = skew._sample_hot_keys
    sample_counts = Counter()

    def sample_and_count(df, keys):
        sample_counts.update(df.inputFiles())
        return original_sampler(df, keys)

    monkeypatch.setattr(skew, "_sample_hot_keys", sample_and_count)
    extract = read_extract(spark_at_scale, sample_dir)
    violations = {
        rule_set.find_violations.__name__: rule_set.find_violations(extract)
        for rule_set in RULE_SETS
    }
    assert set(sample_counts.values()) == {1} and any(
        "web_session" in path for path in sample_counts
    )
    assert "web_session" not in get_formatted_plan(
        violations["orders_outside_sessions"]
    )


def test_foreign_key_and_signup_date_checks_share_session_account_join(
    spark_at_scale, sample_dir
):
    extract = read_extract(spark_at_scale, sample_dir)
    fk_files, timeline_files = (
        set(check(extract).inputFiles())
        for check in (missing_parents, timeline_conflicts)
    )
    assert not any(
        "web_session" in path or "customer_account" in path
        for path in fk_files | timeline_files
    )
    assert any(sample_dir not in path for path in fk_files & timeline_files)


def test_run_sql_registers_only_referenced_tables(spark_at_scale, sample_dir):
    session = spark_at_scale.newSession()
    sc = spark_at_scale.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "a statement without tables")
    try:
        run_sql(session, sample_dir, "SELECT 1")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []
    assert run_sql(session, sample_dir, "SELECT * FROM `Dim_Channel`").count() == 2
    assert [table.name for table in session.catalog.listTables()] == ["dim_channel"]


def test_keyed_table_read_filters_keys_before_ranking_versions(
    spark_at_scale, tmp_path
):
    df = spark_at_scale.range(100).withColumn("value", lit(1))
    table = KeyedTable(spark_at_scale, str(tmp_path), df.schema, ["id"])
    table.upsert("a", df)
    table.upsert("b", df)
    stored = table.read(among=spark_at_scale.range(0, 100, 50))
    assert stored.count() == 2
    assert re.search(
        r"(?s)Window.*LeftSemi", get_formatted_plan(stored).partition("\n\n")[0]
    )
