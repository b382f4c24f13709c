"""Tests for byte-level BPE: agreement with a reference implementation and encode/decode round trips."""

from __future__ import annotations

from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    make_docs,
    get_executed_plan,
    read_docs,
)
from tillhouse.llm.bpe import BytePairCodec, read_ranks, split_safely
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.queries import RANK_FILE, bpe_round_trip

REFERENCE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, get_tokenizer_path(RANK_FILE))


def reference_bpe_encode(text: str, ranks: dict[bytes, int]) -> list[int]:
    ids = []
    for match in regex.findall(REFERENCE_PATTERN, text):
        parts = [bytes([byte]) for byte in match.encode()]
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        ids += [ranks[part] for part in parts]
    return ids


def test_encode_matches_reference_bpe(corpus, codec, ranks):
    docs = [
        *EDGE_CASE_TEXT_DOCS[:7],
        *make_docs(
            ["It's they'll  go\n\n now ", "x=1,000.5;'re", "trailing \n\n", "ünï çödé"]
        ),
    ]
    encoded_df = corpus(docs).select("doc_id", codec.encode("text"))
    assert dict(encoded_df.collect()) == {
        doc.doc_id: reference_bpe_encode(doc.text or "", ranks) for doc in docs
    }


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("  \n\t'srel1.。日\x1c\x85 ́_", max_size=40), st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_chars):
    chunks = list(split_safely(text, chunk_chars))
    matches = [
        match for chunk in chunks for match in regex.findall(REFERENCE_PATTERN, chunk)
    ]
    assert matches == regex.findall(REFERENCE_PATTERN, text)


@pytest.mark.parametrize("unit", ["word ", "日本語の文。"])
def test_long_texts_are_chunked_with_or_without_spaces(unit):
    assert max(map(len, split_safely(unit * 5_000, 100))) < 110


def test_query_digests_match_unchunked_encoding(spark, corpus_dir, sample_dir, ranks):
    docs = [*read_docs(sample_dir), *EDGE_CASE_TEXT_DOCS, *EDGE_CASE_ID_DOCS]
    encoder = tiktoken.Encoding(
        "whole", pat_str=REFERENCE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text):
        ids = encoder.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    result_df = bpe_round_trip(spark, corpus_dir(docs))
    assert_same_rows(
        collect_sorted_rows(result_df),
        [build_expected_row(doc.doc_id, doc.text or "") for doc in docs],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("convert_batches") == 1


def test_round_trip_matches_encode_then_decode(corpus, codec):
    ids = codec.encode("text")
    rows = (
        corpus(EDGE_CASE_TEXT_DOCS)
        .select(codec.round_trip("text"), struct(ids, codec.decode(ids)))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXT_DOCS) and all(
        actual == expected for actual, expected in rows
    )


def test_round_trip_preserves_long_whitespace_runs(corpus, codec):
    docs = corpus(make_docs(["a" + " " * 1_100_000 + "b", "\n" * 1_100_000]))
    assert (
        docs.filter(
            codec.decode(codec.encode("text")) == col("text").cast("binary")
        ).count()
        == 2
    )


def test_decode_returns_raw_bytes_for_partial_character(corpus, codec):
    first_id = F.slice(codec.encode("text"), 1, 1)
    docs = corpus(make_docs(["\N{PACKAGE}"]))
    prefix, decoded_null = docs.select(
        codec.decode(first_id), codec.decode(lit(None).cast("array<int>"))
    ).first()
    assert "\N{PACKAGE}".encode().startswith(prefix) and 0 < len(prefix) < 4
    assert decoded_null is None


def test_read_ranks_rejects_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(str(tmp_path / "short.tiktoken"))
