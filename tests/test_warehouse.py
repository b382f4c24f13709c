"""Tests for the full refresh and for consumers of a stored warehouse."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import build_valid_tables, customer
from tillhouse import catalog, cli
from tillhouse.marts.exports import read_marts
from tillhouse.marts.schemas import mart_specs
from tillhouse.operators.frames import literal_table
from tillhouse.plans import queries as plans
from tillhouse.plans.console import SALES_BY_LAYER_SQL, register_layers
from tillhouse.plans.warehouse import (
    UnfinishedWarehouse,
    mart_export_dir,
    open_warehouse,
)
from tillhouse.reports import audience, experience, sales
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.extract import read_extract
from tillhouse.sources.schemas import TableSpec, index_specs_by_name, foreign_keys
from tillhouse.sources.storage import run_concurrently
from tillhouse.star.build import write_star
from tillhouse.star.constraints import find_violated_constraints
from tillhouse.star.schemas import FACTS, STAR

REPORTS = [
    getattr(module, name)
    for module in (sales, audience, experience)
    for name in catalog.queries()
    if hasattr(module, name) and name != "store_fulfilment_split"
]


@pytest.fixture(scope="module")
def output_dir(spark, messy_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    plans.warehouse_full_refresh(spark, messy_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def warehouse(spark, output_dir):
    return open_warehouse(spark, output_dir)


@pytest.fixture(scope="module")
def exported_marts(spark, output_dir):
    return read_marts(spark, mart_export_dir(output_dir))


def list_exported_files(warehouse_dir) -> set[Path]:
    return set(Path(warehouse_dir, "export").rglob("part-*"))


def test_manifest_matches_stored_tables_and_exports(spark, warehouse, output_dir):
    specs = STAR | mart_specs(warehouse.settings)
    manifest = {row.table_name: row for row in warehouse.manifest.collect()}
    assert manifest.keys() == specs.keys() and len(manifest) == 30

    def check_table(name):
        layer = manifest[name].layer
        stored = spark.read.parquet(f"{output_dir}/{layer}/{name}.parquet")
        exported = read_csv(
            spark.read,
            f"{output_dir}/export/{layer}/{name}.csv",
            stored.schema,
            keep_empty_text=True,
        )
        assert stored.dtypes == list(specs[name].types.items())
        assert len(rows := collect_sorted_rows(stored)) == manifest[name].row_count
        assert_same_rows(collect_sorted_rows(exported), rows)

    run_concurrently(spark, check_table, manifest)


def test_failed_refresh_preserves_exports_and_retry_removes_stale_files(
    spark, source, output_dir, tmp_path, monkeypatch
):
    warehouse_dir = shutil.copytree(output_dir, str(tmp_path / "warehouse"))
    original_files = list_exported_files(warehouse_dir)

    assert cli.main(["refresh", str(tmp_path / "nowhere"), warehouse_dir], spark) == 1
    assert open_warehouse(spark, warehouse_dir).manifest.count() == 30

    duplicate_key_tables = build_valid_tables() | {
        "customer_account": [customer(1), customer(1, first_name="Eva")]
    }
    assert (
        cli.main(["refresh", source(**duplicate_key_tables), warehouse_dir], spark) == 1
    )
    assert list_exported_files(warehouse_dir) == original_files
    with pytest.raises(UnfinishedWarehouse):
        open_warehouse(spark, warehouse_dir)

    def fail_on_nps_export(df, path, mode, original_write=csv_files.write_csv):
        if path.endswith("mart_nps_kpi.csv"):
            raise InterruptedError
        return original_write(df, path, mode)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(csv_files, "write_csv", fail_on_nps_export)
        cli.main(["refresh", source(), warehouse_dir], spark)
    assert list_exported_files(warehouse_dir) == original_files

    assert cli.main(["refresh", source(), warehouse_dir], spark) == 0
    row_counts = dict(
        open_warehouse(spark, warehouse_dir)
        .manifest.select("table_name", "row_count")
        .collect()
    )
    assert {name: count for name, count in row_counts.items() if count} == {
        "dim_date": 670,
        "dim_customer": 1,
        "dim_province": 1,
        "dim_store": 1,
        "dim_channel": 2,
        "dim_order_status": 5,
        "dim_payment_method": 4,
        "dim_traffic_source": 5,
        "dim_device": 4,
        "mart_dim_period": 1,
        "mart_dim_channel": 3,
    }
    assert not list_exported_files(warehouse_dir) & original_files
    assert {
        path.parent.stem for path in list_exported_files(warehouse_dir)
    } == row_counts.keys()
    assert read_marts(spark, mart_export_dir(warehouse_dir))["mart_sales_kpi"].isEmpty()


@pytest.mark.parametrize(
    ("parents", "children", "broken"),
    [
        ([(0,)], [(0, 0, "a"), (1, 0, "b"), (2, None, "c")], []),
        ([(0,), (0,)], [(0, 0, "a")], [("parent", "primary_key")]),
        ([(0,)], [(1, 1, "a")], [("child", "foreign_key:parent_id")]),
        (
            [(0,), (None,)],
            [(0, 0, None)],
            [("child", "required:name"), ("parent", "required:id")],
        ),
        (
            [],
            [(1, 7, "a"), (1, None, "b")],
            [("child", "foreign_key:parent_id"), ("child", "primary_key")],
        ),
    ],
)
def test_detects_violations_of_each_constraint_type(spark, parents, children, broken):
    specs = index_specs_by_name(
        TableSpec("parent", "id INT NOT NULL"),
        TableSpec(
            "child",
            "id INT NOT NULL, parent_id INT, name STRING NOT NULL",
            {"parent_id": "parent"},
        ),
    )
    tables = {
        name: literal_table(spark, rows, specs[name].schema)
        for name, rows in zip(specs, [parents, children])
    }
    assert find_violated_constraints(tables, specs) == broken


def test_star_schema_declares_all_foreign_keys(spark):
    key_columns = [
        (name, column)
        for name in FACTS
        for column in FACTS[name].types
        if column.endswith("_key")
    ]
    declared_keys = [
        key[:2] for key in foreign_keys(STAR.values()) if key.parent in STAR
    ]
    assert len(declared_keys) == 31
    assert set(key_columns) - set(declared_keys) == {
        ("fact_web_session", "active_customer_key")
    }


def test_dashboard_command_requires_complete_mart_exports(
    spark, output_dir, tmp_path, capsys
):
    assert (
        cli.main(
            ["dashboard", output_dir, "--year", "2024", "--month", "2025-05"], spark
        )
        == 0
    )
    assert "2025-05" in capsys.readouterr().out
    assert cli.main(["dashboard", str(tmp_path)], spark) == 1

    ignore_output_files = shutil.ignore_patterns("_SUCCESS", "part-*")
    shutil.copytree(
        mart_export_dir(output_dir),
        mart_export_dir(str(tmp_path)),
        ignore=ignore_output_files,
    )
    assert cli.main(["dashboard", str(tmp_path)], spark) == 1


def test_sql_results_match_for_stored_and_computed_layers(spark, messy_dir, output_dir):
    computed = collect_sorted_rows(plans.adhoc_sql_views(spark.newSession(), messy_dir))
    assert computed and all(
        star_sales == mart_sales for *_, star_sales, mart_sales in computed
    )

    session = spark.newSession()
    assert (
        len(register_layers(session, messy_dir, open_warehouse(session, output_dir)))
        == 42
    )
    assert collect_sorted_rows(session.sql(SALES_BY_LAYER_SQL)) == computed


@pytest.mark.parametrize("name", ["precious", "precious.csv"])
def test_query_save_does_not_overwrite_existing_directory(
    spark, empty_dir, tmp_path, name
):
    (tmp_path / name).mkdir()
    (tmp_path / name / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(
            ["query", empty_dir, "dim_province", "--save", str(tmp_path / name)], spark
        )
    assert (tmp_path / name / "notes.txt").read_text() == "keep"


def test_partitioning_facts_by_month_preserves_rows(
    spark, warehouse, messy_dir, tmp_path
):
    star = write_star(
        read_extract(spark, messy_dir), str(tmp_path), partition_facts=True
    )
    for name in FACTS:
        assert star[name].dtypes == warehouse.star[name].dtypes
        assert_same_rows(
            collect_sorted_rows(star[name]), collect_sorted_rows(warehouse.star[name])
        )
    may_partition = spark.read.parquet(
        str(tmp_path / "fact_shipment.parquet" / "partition_key=202505")
    )
    assert {row.order_date_key // 100 for row in may_partition.collect()} == {202505}
