"""Test the output of each corpus pipeline stage on clean, edge-case and empty input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    Doc,
    as_docs,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.sources.storage import materialize, run_concurrently

FOOTER = "Subscribe to our newsletter today"


def test_each_stage_processes_previous_stage_output(spark, corpus):
    clean_docs = [
        Doc(i, generate_text(i, 80), source=f"source {i % 3}") for i in range(30)
    ]
    dirty_docs = [
        Doc(40, "12 34"),
        Doc(41, "Съешь ещё этих мягких булок", None),
        Doc(42, FOOTER),
        Doc(43, clean_docs[3].text),
        Doc(44, replace_random_words(clean_docs[4].text, 0, 1)),
        Doc(45, clean_docs[5].text.replace(" ", "\n", 1)),
        Doc(46, replace_random_words(clean_docs[6].text, 0, 1).replace(" ", "\n", 1)),
    ]
    docs_df = corpus(
        [
            *(doc._replace(text=f"{doc.text}\n{FOOTER}") for doc in clean_docs),
            *dirty_docs,
        ]
    )
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in results[stage_name])

    assert get_doc_ids("language_id") == [*range(30), 42, 43, 44, 45, 46]
    assert get_doc_ids("line_dedup") == [*range(30), 45, 46]
    expected_texts = [
        f"{clean_docs[0].text}\n{FOOTER}",
        *(doc.text for doc in clean_docs[1:]),
    ]
    assert sorted(as_docs(results["near_duplicates"])) == [
        doc._replace(text=text, n_chars=len(text))
        for doc, text in zip(clean_docs, expected_texts)
    ]
    mixed_word_count = sum(
        len(WORD.findall(row.text)) for row in results["source_mixing"]
    )
    assert mixed_word_count == pytest.approx(1.5 * (30 * 80 + 5), abs=2)
    assert get_doc_ids("bpe_encoding") == get_doc_ids("source_mixing")
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in results["bpe_encoding"]
    )


def test_stages_handle_edge_cases_and_return_document_schema(spark, corpus):
    docs_df = with_conflicting_columns(
        corpus([*EDGE_CASE_TEXT_DOCS, *EDGE_CASE_ID_DOCS])
    )
    stages = dict(corpus_pipeline.PIPELINE_STAGES)
    results = run_concurrently(
        spark, lambda name: materialize(stages[name](spark, docs_df, "")), stages
    )
    assert results.pop("bpe_encoding").filter("round_trips").count() == docs_df.count()
    assert all(
        result_df.dtypes == docs_df.select(*Doc._fields).dtypes
        for result_df in results.values()
    )
    assert [
        results[name].count()
        for name in ("language_id", "line_dedup", "near_duplicates")
    ] == [12, 13, 13]


def test_empty_corpus_returns_empty_result(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).collect() == []
