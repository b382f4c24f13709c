"""Tests for CSV round trips, upserts, scratch storage and views."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.operators.frames import literal_table
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import (
    CHECKPOINT_CONF,
    delete_materialized,
    exists,
    materialize,
    publishing,
    run_concurrently,
    store,
)
from tillhouse.sources.views import register_views

JOB_EXCEPTIONS = (Py4JJavaError, PySparkException)

edge_case_text = st.none() | st.text(
    alphabet=st.sampled_from(list("a,\"\\\n\r\t #'ñ\0\N{PACKAGE}\N{BYTE ORDER MARK}"))
)


def read_csv_text(csv_dir) -> str:
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(csv_dir.glob("part-*"))
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=40, max_size=80))
@example(
    [
        ("", None),
        (None, None),
        ("a\r\nb", "\r"),
        (" a ", '""'),
        ("#a", "\\"),
        ("\n", "007"),
        ("x" * 70_000, " "),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "texts.csv")
    df = spark.createDataFrame(rows, "first string, last string").coalesce(2)
    assert write_csv(df, path) == len(rows)
    assert_same_rows(
        collect_sorted_rows(
            read_csv(spark.read, path, df.schema, keep_empty_text=True)
        ),
        rows,
    )
    empty_as_null = [(first or None, last or None) for first, last in rows]
    assert_same_rows(
        collect_sorted_rows(read_csv(spark.read, path, df.schema)), empty_as_null
    )


def test_write_csv_uses_portable_format(spark, tmp_path):
    row = (
        'Río "Alto", sur',
        None,
        146308315.5,
        0.0001,
        Decimal("5.00"),
        "2024-03-10 02:30:00",
    )
    df = literal_table(
        spark,
        [row],
        "a string, b int, c double, d double, e decimal(12,2), f timestamp_ntz",
    )
    write_csv(df, str(tmp_path / "out"))
    assert read_csv_text(tmp_path / "out").splitlines() == [
        "a,b,c,d,e,f",
        '"Río ""Alto"", sur",,146308315.5,0.0001,5.00,2024-03-10 02:30:00',
    ]
    assert collect_sorted_rows(
        read_csv(spark.read, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


TYPED_SCHEMA = "id bigint, amount decimal(12,2), at timestamp_ntz, note string"


def test_read_csv_accepts_bom_and_normalizes_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        'id,amount,at,note\r\n1,7.5,2024-01-02 03:04:05,"a\r\nb"\r\n'.encode(
            "utf-8-sig"
        )
    )
    df = read_csv(
        spark.read, str(tmp_path / "in.csv"), StructType.fromDDL(TYPED_SCHEMA)
    )
    assert collect_sorted_rows(df) == [
        (1, Decimal("7.50"), datetime(2024, 1, 2, 3, 4, 5), "a\nb")
    ]


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "id,amount,at,note\nx,1.00,2024-01-01 00:00:00,a\n",
        "id,amount,at,note\n1,1.005,2024-01-01 00:00:00,a\n",
        'id,amount,at,note\n1,"1,5",2024-01-01 00:00:00,a\n',
        "id,amount,at,note\n1,10000000000.00,2024-01-01 00:00:00,a\n",
        "id,amount,at,note\n1,1.00,2024-02-30 00:00:00,a\n",
        "id,amount,at,note\n1,1.00\n",
        "amount,id,at,note\n1,1,2024-01-01 00:00:00,a\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(JOB_EXCEPTIONS):
        read_csv(
            spark.read, str(tmp_path / "in.csv"), StructType.fromDDL(TYPED_SCHEMA)
        ).collect()


def test_keyed_table_keeps_latest_row_across_compactions_and_replays(spark, tmp_path):
    schema = StructType.fromDDL("key int, value int")
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"], merge_at=2)
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (None, [])

    expected = {}
    for batch_number, changes in enumerate(
        [{1: 1, 2: 1}, {2: None}, {}, {1: 4, 3: 4}, {3: 5}, {4: 6}]
    ):
        assert table.upsert(
            f"b{batch_number}", literal_table(spark, list(changes.items()), schema)
        )
        assert not table.upsert("b0", literal_table(spark, [(9, 9)], schema))
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {"b3", "b5"}
    assert [path.split("/")[-1] for path in table.superseded()] == [
        "b0",
        "b1",
        "b2",
        "b4",
    ]


def test_small_upserts_skip_other_partitions_and_do_not_rewrite_base_data(
    spark, tmp_path
):
    def build_batch(day, num_keys, value):
        return spark.range(num_keys).select(
            lit(day).alias("day"), "id", lit(value).alias("value")
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        build_batch(0, 0, 0).schema,
        ["day", "id"],
        partition_by="day",
    )
    table.upsert("00", build_batch(1, 5_000, 0).union(build_batch(2, 5_000, 0)))
    for batch_number in range(1, 26):
        table.upsert(f"{batch_number:02d}", build_batch(2, 1, batch_number))

    assert [path.parent.name for path in tmp_path.rglob("part=1")] == ["00"]
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / "batches"))
        .count()
        == 10_025
    )
    updated_partition = table.read(table.touched_by("25"))
    assert (
        all("/part=2/" in path for path in updated_partition.inputFiles())
        and len(updated_partition.inputFiles()) < 8
    )
    assert updated_partition.agg(count("*"), F.sum("value")).first() == (5_000, 25)


def test_publishing_recovers_from_crash_between_renames(spark, tmp_path):
    def publish(text):
        with publishing(spark, str(tmp_path / "live")) as staging_dir:
            write_csv(
                spark.range(1).select(lit(text).alias("text")).coalesce(1),
                staging_dir,
                "overwrite",
            )

    publish("first")
    publish("second")
    for dir_name in ("live", "live.standby"):
        (tmp_path / dir_name).rename(tmp_path / "live.parked")
        publish(dir_name)
        assert read_csv_text(tmp_path / "live") == f"text\n{dir_name}\n"


def test_delete_materialized_only_deletes_intermediate_tables(spark, tmp_path):
    materialized = materialize(spark.range(3))
    stored = store(spark.range(3), str(tmp_path), "numbers")
    delete_materialized(materialized)
    assert not any(exists(spark, path) for path in materialized.inputFiles())
    with pytest.raises(KeyError):
        delete_materialized(stored)
    assert stored.count() == 3


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    df = spark.range(4).withColumn("value", lit(1))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.upsert("a", df)
    with pytest.raises(JOB_EXCEPTIONS):
        table.upsert(
            "b",
            df.withColumn(
                "value", when(col("id") < 3, 2).otherwise(raise_error("stopped"))
            ),
        )
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (
        "a",
        collect_sorted_rows(df),
    )
    assert table.upsert("b", df.withColumn("value", lit(2)))
    assert collect_sorted_rows(table.read().select("value")) == [(2,)] * 4


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    if session.conf.get(CHECKPOINT_CONF, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = session.conf.get(CHECKPOINT_CONF, None) or str(tmp_path)
    assert all(
        checkpoint_dir in path for path in materialize(session.range(3)).inputFiles()
    )


def test_run_concurrently_raises_first_failure(spark):
    assert run_concurrently(spark, len, ["a", "bb"]) == {"a": 1, "bb": 2}
    with pytest.raises(ValueError, match="two"):
        run_concurrently(spark, int, ["1", "two", "3"])


def test_registered_views_are_read_only(spark, tmp_path):
    session = spark.newSession()
    register_views(
        {"numbers": store(session.range(3), str(tmp_path), "numbers")}, prefix="raw_"
    )
    with pytest.raises(AnalysisException):
        session.sql("INSERT OVERWRITE raw_numbers VALUES (9)")
    assert collect_sorted_rows(session.table("raw_numbers")) == [(0,), (1,), (2,)]
