"""Tests for the digest index: agreement with its SQL definition, incremental batches, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    Doc,
    as_docs,
    make_docs,
    get_executed_plan,
    read_docs,
)
from tillhouse.catalog import get_sql_definition
from tillhouse.llm.exact_dedup import DigestIndex, text_digest
from tillhouse.llm.queries import exact_duplicates

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\nb",
    "a\x0bb",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a b",
    "ab",
    " ",
]


def test_exact_duplicates_match_sql_definition(either_spark, corpus_dir, sample_dir):
    docs = [
        *read_docs(sample_dir),
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
        *make_docs([*WHITESPACE_VARIANTS, *["flood"] * 600], start=2_000),
    ]
    source_dir = corpus_dir(docs)
    table = duckdb.read_parquet(f"{source_dir}/documents.parquet/*")
    expected = table.query("documents", get_sql_definition("exact_duplicates"))
    assert_same_rows(
        collect_sorted_rows(exact_duplicates(either_spark, source_dir)),
        expected.fetchall(),
    )


def test_batches_are_append_only_and_replays_are_idempotent(spark, corpus, tmp_path):
    index_dir = str(tmp_path / "it's an index")

    def add_batch(batch_id, *docs):
        session = spark.newSession()
        reopened_index = DigestIndex(session, index_dir, buckets=len(docs))
        return collect_sorted_rows(
            reopened_index.add(corpus(docs, session), batch_id).drop("text_sha256")
        )

    def list_part_files() -> set[Path]:
        return set(tmp_path.rglob("part-*"))

    assert add_batch("monday", Doc(5, "old"), Doc(6, "old")) == [
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]
    initial_files = list_part_files()
    second_batch = [Doc(1, "old"), Doc(5, "old"), Doc(8, "new"), Doc(8, "new")]
    expected = [(1, 5, 2, False), (5, 5, 2, False), (8, 8, 2, False), (8, 8, 2, True)]
    assert (
        add_batch("tuesday", *second_batch)
        == add_batch("tuesday", *second_batch)
        == expected
    )

    index = DigestIndex(spark, index_dir)
    assert index.buckets == 2 and initial_files < list_part_files()
    with index.table() as table_name:
        assert collect_sorted_rows(spark.table(table_name).drop("digest")) == [
            (5, "monday"),
            (8, "tuesday"),
        ]
    assert not spark.catalog.tableExists(table_name)


def test_index_is_sorted_within_buckets_and_joins_without_shuffle(
    spark, corpus, tmp_path
):
    docs = corpus(make_docs(map(str, range(300))))
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(docs, "first")
    file_digests = [
        duckdb.read_parquet(str(path)).select("digest").fetchall()
        for path in tmp_path.rglob("part-*")
    ]
    assert len(file_digests) == 4 and all(
        digests == sorted(digests) for digests in file_digests
    )

    with index.table() as table_name:
        probe_df = docs.select(text_digest("text").alias("digest")).repartition(
            index.buckets, "digest"
        )
        plan = get_executed_plan(
            probe_df.join(spark.table(table_name).hint("merge"), "digest", "left_anti")
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, corpus, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start_id in (0, 50):
        index.add(
            corpus(make_docs(map(str, range(start_id, start_id + 50)), start_id)),
            str(start_id),
        )
    compacted = index.compacted(str(tmp_path / "new"), buckets=3)
    assert len(list((tmp_path / "new").rglob("part-*"))) == 3
    result_df = compacted.add(corpus(make_docs(["7", "77", "777"], 200)), "later")
    assert collect_sorted_rows(result_df.select("keep_id", "kept")) == [
        (7, False),
        (77, False),
        (202, True),
    ]
    with pytest.raises(FileExistsError):
        index.compacted(str(tmp_path / "new"))


def test_deduplicate_preserves_all_columns_of_retained_rows(spark, corpus, tmp_path):
    docs = corpus(EDGE_CASE_ID_DOCS)
    deduplicated_df = DigestIndex(spark, str(tmp_path)).deduplicate(docs, "first")
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        as_docs(deduplicated_df.collect()),
        [EDGE_CASE_ID_DOCS[i] for i in (0, 3, 4, 6, 7)],
    )
