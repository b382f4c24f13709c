"""Tests that live tables produce the same results regardless of arrival order, batch size and restarts."""

from __future__ import annotations

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.extracts import order, payment, session, write_extract, write_rows
from tests.messy import generate_dirty_tables
from tillhouse import catalog, cli
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming import live_table
from tillhouse.streaming.queries import stream_unpaid_orders
from tillhouse.streaming.tables import LIVE_TABLES

STREAMING_TABLES = ("sales_order", "payment", "web_session", "nps_response")


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_exactly_once_results_with_late_files_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    table = LIVE_TABLES[name]
    rows_by_source = generate_dirty_tables(seed=2)
    static_tables = {
        source: rows
        for source, rows in rows_by_source.items()
        if source not in STREAMING_TABLES
    }
    source_dir = write_extract(tmp_path / "source", **static_tables)
    output_dir = str(tmp_path / "output")
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(live_table, "KeyedTable", partial(KeyedTable, merge_at=2))

    def write_batch(batch_index):
        for source in STREAMING_TABLES:
            write_rows(
                tmp_path / "source" / f"{source}.parquet",
                source,
                rows_by_source[source][batch_index::3],
            )

    def fail_before_upsert(*_):
        raise InterruptedError

    def fail_after_upsert(*args):
        original_upsert(*args)
        raise InterruptedError

    write_batch(0)
    table.catch_up(spark, source_dir, output_dir)
    write_batch(1)
    for failing_upsert in (fail_before_upsert, fail_after_upsert):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patched.setattr(KeyedTable, "upsert", failing_upsert)
            table.catch_up(spark, source_dir, output_dir)
    write_batch(2)
    write_batch(0)
    result = table.catch_up(spark, source_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result, catalog.get_sql_definition(f"stream_{name}"), source_dir)


def test_late_arriving_payment_clears_unpaid_order_regardless_of_file_age(
    spark, tmp_path
):
    early_payment = payment(3, paid_at="2024-03-04 12:00:00")
    source_dir = write_extract(tmp_path / "source", payment=[early_payment])
    output_dir = str(tmp_path / "output")

    def ingest_and_get_unpaid_ids(table, *rows, days_old=0):
        write_rows(tmp_path / "source" / f"{table}.parquet", table, list(rows))
        mtime = time.time() - days_old * 86_400
        os.utime(
            max((tmp_path / "source" / f"{table}.parquet").iterdir()), (mtime, mtime)
        )
        return sorted(
            row.order_id
            for row in stream_unpaid_orders(spark, source_dir, output_dir).collect()
        )

    assert (
        ingest_and_get_unpaid_ids("payment", payment(2, paid_at="2024-03-04 11:59:59"))
        == []
    )
    assert ingest_and_get_unpaid_ids("sales_order", order(1), order(2), order(3)) == [
        1,
        2,
    ]
    payment_at_deadline = payment(1, paid_at="2024-03-07 12:00:00")
    payment_after_deadline = payment(9, order_id=2, paid_at="2024-03-07 12:00:01")
    assert ingest_and_get_unpaid_ids(
        "payment", payment_at_deadline, payment_after_deadline, days_old=400
    ) == [2]


def test_running_stream_updates_live_table(spark, tmp_path):
    table = LIVE_TABLES["daily_active_users"]
    source_dir = write_extract(tmp_path)
    output_dir = str(tmp_path / "output")
    query = table.start(spark, source_dir, output_dir, every="1 second")
    try:
        for count in (1, 2):
            write_rows(
                tmp_path / "web_session.parquet",
                "web_session",
                [session(1), session(count)],
            )
            query.processAllAvailable()
            assert table.read(spark, output_dir).first()[1:] == (count, count, 0)
    finally:
        query.stop()


def test_stream_command_reads_csv_and_preserves_session_conf(spark, tmp_path):
    (tmp_path / "nps_response.csv").write_text(
        "nps_id,customer_id,channel_id,score,comment,responded_at\n1,,1,9,,2024-03-10 23:59:59\n"
    )
    original_conf = spark.conf.getAll
    assert (
        cli.main(
            ["stream", str(tmp_path), str(tmp_path / "output"), "rolling_nps"], spark
        )
        == 0
    )
    windows = collect_sorted_rows(
        LIVE_TABLES["rolling_nps"].read(spark, str(tmp_path / "output"))
    )
    assert [str(start) for start, *_ in windows] == [
        "2024-02-12",
        "2024-02-19",
        "2024-02-26",
        "2024-03-04",
    ]
    assert spark.conf.getAll == original_conf
