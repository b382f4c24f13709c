"""Test fingerprints against a reference winnowing implementation and verify the algorithm's guarantees."""

from __future__ import annotations

import random
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    replace_random_words,
    make_docs,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm.winnowing import (
    find_duplicate_passages,
    fingerprint,
    jaccard_similarity,
)


def reference_winnow(text: str | None, k: int, window: int) -> list[tuple[int, int]]:
    """Compute winnowing fingerprints by hashing each k-gram independently, without a rolling hash."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42)
        for word in WORD.findall((text or "").lower())
    ]

    def hash_kgram(kgram: list[int]) -> int:
        rotated = (
            (word_hash << shift | word_hash >> 64 - shift) % 2**64
            for shift, word_hash in enumerate(reversed(kgram))
        )
        return (reduce(xor, rotated) + 2**63) % 2**64 - 2**63

    def get_sliding_windows(values: list, length: int) -> list[list]:
        return [
            values[i : i + length]
            for i in range(max(len(values) - length + 1, bool(values)))
        ]

    indexed_hashes = list(
        enumerate(map(hash_kgram, get_sliding_windows(word_hashes, k)))
    )
    return sorted(
        {
            min(window_hashes, key=lambda entry: (entry[1], -entry[0]))
            for window_hashes in get_sliding_windows(indexed_hashes, window)
        }
    )


@pytest.mark.parametrize(("k", "window"), [(4, 8), (1, 1), (2, 5), (40, 3)])
def test_rolling_hashes_and_rightmost_minima_match_reference(corpus, k, window):
    rng = random.Random(k)
    texts_with_ties = [" ".join(rng.choices("aAb", k=length)) for length in range(70)]
    docs = [
        *make_docs([*texts_with_ties, "same " * 50]),
        *EDGE_CASE_TEXT_DOCS[:5],
        *EDGE_CASE_TEXT_DOCS[6:],
    ]
    result_df = corpus(docs).select("doc_id", fingerprint("text", k, window))
    assert dict(result_df.collect()) == {
        doc.doc_id: reference_winnow(doc.text, k, window) for doc in docs
    }
    assert not any(
        node in get_executed_plan(result_df) for node in ("Exchange", "Python")
    )


def test_similarity_decreases_with_edits_and_ignores_case_and_whitespace(spark):
    text = generate_text("text", 400)
    cjk_text = "".join(random.Random(0).choices("日本語文字漢", k=600))
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (None, " "),
        (text, replace_random_words(text, 0, 3)),
        (cjk_text, "新" + cjk_text),
        (text, replace_random_words(text, 0, 40)),
        (text, generate_text("other", 400)),
        (text, ""),
    ]
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        jaccard_similarity(fingerprint("a"), fingerprint("b"))
    )
    reformatted, blank, few_edits, shifted, many_edits, unrelated, empty = (
        value for (value,) in similarity_df.collect()
    )
    assert (reformatted, blank, unrelated, empty) == (1, 1, 0, 0)
    assert 0.2 < many_edits < 0.8 < few_edits < 1 and shifted > 0.95


def test_locates_all_eleven_word_passages_and_ignores_three_word_passages(corpus):
    origin_words = generate_text("origin", 200).split(" ")

    def make_text_with_passage(start: int, length: int) -> str:
        prefix = generate_text((start, length), 20, "qrstu")
        suffix = generate_text((length, start), 9, "vwxyz")
        return " ".join([prefix, *origin_words[start : start + length], suffix])

    long_passage_texts, short_passage_texts = (
        [make_text_with_passage(start, length) for start in range(1, 150)]
        for length in (11, 3)
    )
    matches = collect_sorted_rows(
        find_duplicate_passages(
            corpus(
                make_docs(
                    [" ".join(origin_words), *long_passage_texts, *short_passage_texts]
                )
            )
        )
    )
    assert {doc_id for doc_id, _, origin_id, _ in matches if origin_id == 0} == set(
        range(1, 150)
    )
    assert all(
        origin_position == doc_id + position - 20
        for doc_id, position, origin_id, origin_position in matches
        if origin_id == 0
    )
    assert max(doc_id for doc_id, *_ in matches) < 150


def test_duplicates_reference_single_origin_document(corpus, spark_at_scale):
    docs_df = corpus(
        [
            *make_docs(["four words in all"] * 300),
            *EDGE_CASE_TEXT_DOCS,
            *EDGE_CASE_ID_DOCS,
        ],
        spark_at_scale,
    )
    matches_df = find_duplicate_passages(docs_df)
    assert matches_df.filter(col("origin_id") == 0).count() == 299
    assert collect_sorted_rows(matches_df.select("origin_id").distinct()) == [
        (-5,),
        (0,),
        (9_001,),
    ]
    assert find_duplicate_passages(corpus([])).isEmpty()
