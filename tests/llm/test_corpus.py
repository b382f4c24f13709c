"""Tests for row keys, cumulative offsets, flat text arrays and invariants shared by all built-in queries."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, when

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    Doc,
    as_docs,
    by_id,
)
from tillhouse.llm import text_arrays
from tillhouse.llm.__main__ import QUERIES, main
from tillhouse.llm.corpus import with_unique_key, read_documents, with_offsets
from tillhouse.sources.storage import run_concurrently


def test_unique_non_null_ids_are_used_as_keys(corpus):
    assert all(
        key == doc_id
        for key, doc_id in with_unique_key(corpus(EDGE_CASE_TEXT_DOCS))
        .select("key", "row.doc_id")
        .collect()
    )


def test_surrogate_keys_follow_id_order_regardless_of_input_order(corpus):
    docs = [*EDGE_CASE_ID_DOCS, *EDGE_CASE_TEXT_DOCS]
    first, second = (
        with_unique_key(corpus(rows)).orderBy("key").collect()
        for rows in (docs, docs[::-1])
    )
    assert first == second
    assert [key for key, _ in first] == list(range(len(docs)))
    assert [row.doc_id for _, row in first] == [
        doc.doc_id for doc in sorted(docs, key=by_id)
    ]
    assert_same_rows(as_docs(row for _, row in first), docs)


def test_key_assignment_spreads_duplicate_rows_across_tasks(static_spark):
    doc_id = when(col("id") % 3 == 0, col("id")).otherwise(4_000)
    keyed_df = with_unique_key(
        static_spark.range(9_000, numPartitions=12).select(
            doc_id.alias("doc_id"), lit("").alias("text")
        )
    )
    ids = sorted(i if i % 3 == 0 else 4_000 for i in range(9_000))
    assert collect_sorted_rows(keyed_df.select("key", "row.doc_id")) == list(
        enumerate(ids)
    )
    assert (
        keyed_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        <= 2_000
    )


def test_offsets_are_computed_across_tasks_for_skewed_groups(static_spark):
    skewed_df = static_spark.range(9_000).select(
        "id", (col("id") % 10 == 0).alias("rare")
    )
    offsets_df = with_offsets(skewed_df, col("id"), "rare", "id")
    sorted_ids = sorted(range(9_000), key=lambda value: (value % 10 == 0, value))
    assert collect_sorted_rows(offsets_df.select("id", "offset")) == sorted(
        zip(sorted_ids, accumulate(sorted_ids, initial=0))
    )
    assert (
        offsets_df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        < 2_000
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab \n\0é", max_size=40), min_size=2, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    flat = text_arrays.flatten(pa.array(texts)[1:])
    starts, ends = text_arrays.word_spans(flat)
    words = [word for text in texts[1:] for word in WORD.findall(text)]
    assert [
        flat.data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ] == words
    hashes = text_arrays.hash_spans(flat.data, starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_all_queries_return_one_row_per_document_with_stable_schema(spark, corpus_dir):
    tables = {
        "empty": [],
        "blank": EDGE_CASE_TEXT_DOCS[:3],
        "odd": [*EDGE_CASE_TEXT_DOCS, *EDGE_CASE_ID_DOCS],
    }
    source_dirs = {name: corpus_dir(docs) for name, docs in tables.items()}

    # Append a row whose text is deliberately invalid UTF-8.
    corrupt_df = read_documents(spark, source_dirs["odd"]).filter("doc_id = -5")
    corrupt_df = corrupt_df.withColumn("text", expr("string(X'61FF20C3')"))
    corrupt_df.write.mode("append").parquet(f"{source_dirs['odd']}/documents.parquet")
    tables["odd"].append(Doc(-5, None))

    def check_query(name):
        results = {
            table: QUERIES[name](spark, source_dir)
            for table, source_dir in source_dirs.items()
        }
        for table, result_df in results.items():
            assert result_df.dtypes == results["odd"].dtypes
            assert_same_rows(
                [(row.doc_id,) for row in result_df.collect()],
                [(doc.doc_id,) for doc in tables[table]],
            )

    assert len(run_concurrently(spark, check_query, QUERIES)) >= 9


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(
        [
            "exact_duplicates",
            corpus_dir(EDGE_CASE_TEXT_DOCS),
            str(tmp_path / "verdicts"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        EDGE_CASE_TEXT_DOCS
    )
