"""Tests for the raw layer load, the data quality gate, and incremental updates to milestones and sales cells."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, raise_error, spark_partition_id

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import (
    build_valid_tables,
    build_order_tables,
    order,
    payment,
    response,
    write_rows,
)
from tillhouse import cli
from tillhouse.config import Settings
from tillhouse.operators.frames import literal_table
from tillhouse.plans import milestones
from tillhouse.plans.gate import GATED_TABLES, publish_if_valid
from tillhouse.plans.raw_layer import load_raw_layer
from tillhouse.plans.sales_cells import read_sales_cells, refresh_sales_cells
from tillhouse.sources.csv_files import export_tables, write_csv
from tillhouse.sources.extract import read_extract, discover_undeclared_tables
from tillhouse.sources.schemas import SchemaMismatch
from tillhouse.sources.storage import write_tables
from tillhouse.star.model import load_source_model


def convert_to_csv(spark, source_dir, output_dir) -> str:
    export_tables(spark, read_extract(spark, source_dir), str(output_dir))
    return str(output_dir)


def test_csv_load_stores_every_row_and_makes_it_available_to_sql(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    profile_df = load_raw_layer(
        session,
        convert_to_csv(spark, messy_dir, tmp_path / "csv"),
        str(tmp_path / "raw"),
    )
    expected = []
    for name, df in read_extract(spark, messy_dir).items():
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in df.collect()
        ]
        assert_same_rows(
            collect_sorted_rows(session.sql(f"SELECT * FROM {name}")), rows
        )
        for (column, dtype), values in zip(df.dtypes, zip(*rows)):
            total_length = (
                sum(len(text or "") for text in values) if dtype == "string" else None
            )
            expected.append(
                (name, column, len(values), values.count(None), total_length)
            )
    assert_same_rows(collect_sorted_rows(profile_df), expected)


@pytest.mark.parametrize(
    "comment",
    ['say "hi", twice', 'two "lines"\n\n"here"', "a lone\rreturn", '1,"\r\n' * 1_500],
)
def test_large_csv_among_small_files_is_split_despite_quotes_and_newlines(
    spark, source, tmp_path, comment
):
    responses = [
        response(key, comment=comment if key % 100 == 7 else ' a, "b" ')
        for key in range(500)
    ]
    input_dfs = [
        read_extract(spark, source(nps_response=rows))["nps_response"]
        for rows in (responses, [response(-1)])
    ]
    path = tmp_path / "with space" / "nps_response.csv"
    for df in input_dfs:
        write_csv(df, str(path), "append")
    for i in range(100):
        (path / f"empty-{i}.csv").write_text(",".join(input_dfs[0].columns) + "\n")

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    loaded_df = read_extract(session, str(path.parent))["nps_response"]
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        input_dfs[0].union(input_dfs[1])
    )
    partition_counts_df = (
        loaded_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 250


def test_split_csv_is_parsed_and_validated_like_unsplit_csv(spark, tmp_path):
    header = "nps_id,customer_id,channel_id,score,comment,responded_at\r\n"
    row = '1,,1,9,"a\r\nb",2024-03-10 23:59:59\r\n'
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")

    def write_and_read(spark_session, subdir, text):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "nps_response.csv").write_bytes(text.encode("utf-8-sig"))
        return collect_sorted_rows(
            read_extract(spark_session, str(tmp_path / subdir))["nps_response"]
        )

    text = header + row * 60 + "\r\n" + row.replace("a\r\nb", "")
    assert write_and_read(session, "large", text) == write_and_read(
        spark, "small", text
    )
    # These files are corrupted on purpose.
    with pytest.raises(SchemaMismatch):
        write_and_read(session, "header", text.replace("score", "grade"))
    with pytest.raises(Exception, match="MALFORMED"):
        write_and_read(session, "value", text + row.replace(",9,", ",x,"))


@pytest.mark.parametrize("change", [{"status": None}, {"total_amount": "string"}])
def test_parquet_schema_mismatch_fails_refresh_before_writing(
    spark, source, tmp_path, change
):
    tables = dict(read_extract(spark, source(**build_valid_tables())))
    dtypes = dict(tables["sales_order"].dtypes) | change
    columns = [col(name).cast(dtype) for name, dtype in dtypes.items() if dtype]
    tables["sales_order"] = tables["sales_order"].select(*columns)
    write_tables(spark, tables, str(tmp_path))
    assert cli.main(["refresh", str(tmp_path), str(tmp_path / "out")], spark) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("damage", ["renamed", "missing", "retyped"])
def test_schema_mismatch_in_middle_parquet_file_is_rejected(spark, tmp_path, damage):
    table_dir = tmp_path / "sales_order.parquet"
    for rows in ([order(1)], [order(2, status=None)], [order(3)], [], [order(4)]):
        write_rows(table_dir, "sales_order", rows)
    assert read_extract(spark, str(tmp_path))["sales_order"].count() == 4

    # This file is corrupted on purpose.
    valid_table = pq.read_table(table_dir / "part-002.parquet")
    invalid_tables = {
        "renamed": valid_table.rename_columns({"status": "state"}),
        "missing": valid_table.drop_columns("status"),
        "retyped": valid_table.drop_columns("status").append_column("status", [[1]]),
    }
    pq.write_table(invalid_tables[damage], table_dir / "part-002.parquet")
    with pytest.raises(SchemaMismatch, match="sales_order.status"):
        read_extract(spark, str(tmp_path))["sales_order"]


def test_missing_source_table_fails_load_before_writing(spark, tmp_path):
    (tmp_path / "province.csv").write_text("province_id,name,code,shipping_tariff\n")
    assert cli.main(["load", str(tmp_path), str(tmp_path / "raw")], spark) == 1
    assert not (tmp_path / "raw").exists()


def test_load_rejects_overwriting_source_directory(spark, source):
    source_dir = source(**build_valid_tables())
    with pytest.raises(ValueError, match="would overwrite"):
        load_raw_layer(spark, source_dir, f"file://{source_dir}/")
    assert read_extract(spark, source_dir)["sales_order"].count() == 1


def test_csv_extract_allows_missing_optional_columns_and_undeclared_tables(
    spark, source, tmp_path
):
    original = read_extract(spark, source(**build_valid_tables()))
    tables = {
        "province": original["province"].drop("shipping_tariff"),
        "payment": original["payment"].drop("failed_at", "cancelled_at", "refunded_at"),
        "customer": original["customer_account"],
        "channel": literal_table(spark, [(1, "ONLINE")], "channel_id int, code string"),
    }
    export_tables(spark, tables, str(tmp_path))
    extract = read_extract(spark, str(tmp_path))
    assert collect_sorted_rows(extract["province"]) == [(1, "Norte", "BA", 1200)]
    for name in ("payment", "customer_account"):
        assert (extract[name].dtypes, collect_sorted_rows(extract[name])) == (
            original[name].dtypes,
            collect_sorted_rows(original[name]),
        )
    assert collect_sorted_rows(
        discover_undeclared_tables(spark, str(tmp_path))["channel"]
    ) == [(1, "ONLINE")]


def test_province_without_source_or_configured_tariff_is_rejected(spark, tmp_path):
    (tmp_path / "province.csv").write_text("province_id,name,code\n70,Sur,S\n")
    with pytest.raises(SchemaMismatch, match="province 70"):
        read_extract(spark, str(tmp_path))["province"]
    settings = Settings.from_json('{"tariffs": [{"province_id": 70, "fee": 9.5}]}')
    assert collect_sorted_rows(
        read_extract(spark, str(tmp_path), settings)["province"]
    ) == [(70, "Sur", "S", 9.5)]


def test_malformed_csv_value_blocks_publishing_and_leaves_gate_report_empty(
    spark, source, tmp_path
):
    tables = dict(read_extract(spark, source(**build_valid_tables())))
    tables["payment"] = tables["payment"].withColumn("amount", lit("abc"))
    export_tables(spark, tables, str(tmp_path / "csv"))
    with pytest.raises(Exception, match="amount does not fit"):
        publish_if_valid(spark, str(tmp_path / "csv"), str(tmp_path))
    assert not (tmp_path / "published").exists()
    assert spark.read.parquet(str(tmp_path / "gate_report.parquet")).isEmpty()


@pytest.mark.parametrize("csv", [False, True])
def test_quality_gate_publishes_valid_extract(spark, source, tmp_path, csv):
    source_dir = source(**build_valid_tables())
    assert (
        cli.main(
            [
                "gate",
                (
                    convert_to_csv(spark, source_dir, tmp_path / "csv")
                    if csv
                    else source_dir
                ),
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    original = read_extract(spark, source_dir)
    published = read_extract(spark, str(tmp_path / "published"))
    assert all(
        collect_sorted_rows(published[name]) == collect_sorted_rows(original[name])
        for name in GATED_TABLES
    )


def test_quality_gate_publishes_nothing_if_any_table_is_rejected(
    spark, source, tmp_path
):
    payments = [payment(1), payment(2, order_id=1), payment(8), payment(9, order_id=8)]
    report_df = publish_if_valid(
        spark, source(**build_valid_tables() | {"payment": payments}), str(tmp_path)
    )
    assert collect_sorted_rows(report_df.filter("NOT accepted")) == [
        ("sales_order", 1, 0, 0, False)
    ]
    assert report_df.count() == 7
    assert not (tmp_path / "published").exists()


def test_quality_gate_reports_every_schema_mismatch(spark, source, tmp_path):
    tables = dict(read_extract(spark, source(**build_valid_tables())))
    tables["payment"] = (
        tables["payment"]
        .withColumn("amount", lit(1.0))
        .withColumnRenamed("method", "means")
    )
    write_tables(spark, tables, str(tmp_path))
    with pytest.raises(
        SchemaMismatch,
        match="payment.method.*payment.amount.*found double.*payment.means",
    ):
        publish_if_valid(spark, str(tmp_path), str(tmp_path / "out"))


def test_audit_command_applies_settings_and_fails_on_rule_violation(
    spark, source, tmp_path, capsys
):
    source_dir = source(**build_valid_tables())
    assert cli.main(["audit", source_dir], spark) == 0
    stdout = capsys.readouterr().out
    assert stdout.index("store_hours") < stdout.index("top_product")

    (tmp_path / "settings.json").write_text('{"tax_rate": 0.1}')
    args = [
        "--settings",
        str(tmp_path / "settings.json"),
        "audit",
        source_dir,
        "--findings",
        str(tmp_path),
    ]
    assert cli.main(args, spark.newSession()) == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "wrong_amounts.parquet"))
    ) == [("tax", 1)]


def test_milestone_merge_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    events = [
        ("2024-Q1", 1, "ordered_at", "2024-03-30 12:00:00"),
        ("2024-Q1", 2, "paid_at", "2024-03-31 00:00:00"),
        ("2024-Q2", 1, "delivered_at", "2024-04-02 00:00:00"),
        ("2024-Q2", 1, "delivered_at", "2024-04-02 00:00:00"),
        ("2024-Q3", 1, "delivered_at", "2024-07-01 00:00:00"),
        ("2024-Q3", 2, "ordered_at", "2024-07-01 00:00:00"),
    ]
    feed_df = literal_table(spark, events, milestones.FEED_SCHEMA)
    merge_batch, attempts = milestones.merge_batch, []

    def merge_with_one_failure(table, batch_id, batch_df):
        attempts.append(batch_id)
        if attempts == ["2024-Q1", "2024-Q2"]:
            batch_df = batch_df.filter(isnull(raise_error(col("milestone"))))
        merge_batch(table, batch_id, batch_df)

    monkeypatch.setattr(milestones, "merge_batch", merge_with_one_failure)
    with pytest.raises(Exception, match="delivered_at"):
        milestones.merge_change_feed(feed_df, str(tmp_path))
    after_failure_df = milestones.milestone_table(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(after_failure_df.select("updated_batch"))
        == [("2024-Q1",)] * 2
    )

    for _ in range(2):
        assert collect_sorted_rows(
            milestones.merge_change_feed(feed_df, str(tmp_path))
        ) == [
            (
                1,
                datetime(2024, 3, 30, 12),
                None,
                None,
                datetime(2024, 4, 2),
                Decimal("2.5"),
                "2024-Q1",
                "2024-Q2",
            ),
            (
                2,
                datetime(2024, 7, 1),
                datetime(2024, 3, 31),
                None,
                None,
                None,
                "2024-Q1",
                "2024-Q3",
            ),
        ]
    assert attempts == ["2024-Q1", "2024-Q2", "2024-Q2", "2024-Q3"]


def test_sales_cells_refresh_rewrites_only_changed_partitions(spark, source, tmp_path):
    path = tmp_path / "cells"

    def refresh(day, *orders):
        model = load_source_model(spark, source(**build_order_tables(*orders)))
        cells_df = refresh_sales_cells(
            model.with_province(model.orders()), str(path), date(2024, 6, day)
        )
        return collect_sorted_rows(
            cells_df.select("period", "sales_amount", "previous_sales_amount", "change")
        )

    def list_part_files() -> set[Path]:
        return set(path.rglob("part-*"))

    january, february, march, april = (
        order(month, order_date=date(2024, month, 1)) for month in range(1, 5)
    )
    refunded = february | {"status": "REFUNDED"}
    refresh(1, january, february, march)
    initial_files = list_part_files()

    expected = [
        ("2024-01", 131, 131, "unchanged"),
        ("2024-02", 0, 131, "updated"),
        ("2024-04", 131, None, "inserted"),
    ]
    assert refresh(2, january, refunded, april) == expected
    refreshed_files = list_part_files()
    assert {file.parent.name for file in initial_files & refreshed_files} == {
        "period=2024-01"
    }

    assert refresh(2, january, refunded, april) == expected
    assert [change for *_, change in refresh(3, january, refunded, april)] == [
        "unchanged"
    ] * 3
    assert list_part_files() == refreshed_files


def test_incremental_refresh_processes_only_months_with_new_or_reversed_orders(
    spark, source, tmp_path
):
    january, february, june = (
        order(month, order_date=date(2024, month, 1)) for month in (1, 2, 6)
    )
    assert (
        cli.main(
            ["cells", source(**build_order_tables(january, february)), str(tmp_path)],
            spark,
        )
        == 0
    )

    payments = [payment(1), payment(2, refunded_at="2024-06-01"), payment(6)]
    updated_dir = source(
        **build_order_tables(
            january | {"total_amount": 7},
            february | {"status": "REFUNDED"},
            june,
            payment=payments,
        )
    )

    def refresh_and_read_sales(*options):
        assert cli.main(["cells", updated_dir, str(tmp_path), *options], spark) == 0
        return dict(
            read_sales_cells(spark, str(tmp_path), date.max)
            .select("period", "sales_amount")
            .collect()
        )

    assert refresh_and_read_sales("--changed-since", "2030-01-01") == {
        "2024-01": 131,
        "2024-02": 131,
    }
    assert refresh_and_read_sales("--changed-since", "2024-06-01") == {
        "2024-01": 131,
        "2024-02": 0,
        "2024-06": 131,
    }
    assert refresh_and_read_sales() == {"2024-01": 7, "2024-02": 0, "2024-06": 131}


@pytest.mark.parametrize(
    ("before", "after", "event", "sales"),
    [("CREATED", "PAID", "paid_at", 131), ("PAID", "CANCELLED", "failed_at", 0)],
)
def test_incremental_refresh_detects_payment_event_on_older_order(
    spark, source, tmp_path, before, after, event, sales
):
    def write_extract(status, **timestamps):
        return source(
            **build_order_tables(
                order(1, order_date="2025-06-30", status=status),
                payment=[payment(1, **timestamps)],
            )
        )

    assert cli.main(["cells", write_extract(before), str(tmp_path)], spark) == 0
    updated_dir = write_extract(after, **{event: "2025-07-01"})
    assert (
        cli.main(
            ["cells", updated_dir, str(tmp_path), "--changed-since", "2025-07-01"],
            spark,
        )
        == 0
    )
    assert (
        read_sales_cells(spark, str(tmp_path), date.max).first().sales_amount == sales
    )


def test_milestones_command_merges_parquet_change_feed(spark, tmp_path):
    feed_df = literal_table(
        spark,
        [("2024-03-04", 7, "paid_at", "2024-03-04 12:00:00")],
        milestones.FEED_SCHEMA,
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    assert cli.main(["milestones", str(tmp_path / "feed"), str(tmp_path)], spark) == 0
    merged_df = milestones.milestone_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(merged_df.select("paid_at", "updated_batch")) == [
        (datetime(2024, 3, 4, 12), "2024-03-04")
    ]
