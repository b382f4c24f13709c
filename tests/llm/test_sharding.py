"""Test document sharding against a reference implementation of hash bucket splitting."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    Doc,
    as_docs,
    make_docs,
    generate_text,
)
from tillhouse.llm.sharding import Shards, shard_documents

DOCS = make_docs(generate_text(i, i % 40, "abcé") for i in range(400))


def size_of(doc: Doc) -> int:
    return len((doc.text or "").encode())


def reference_split_shards(
    docs: list[Doc], max_bytes: int, prefix: str = ""
) -> dict[str, list[Doc]]:
    def get_hash_bits(doc: Doc) -> str:
        return f"{xxhash.xxh64_intdigest(doc.doc_id.to_bytes(8, 'little', signed=True), seed=42):064b}"

    if len(docs) <= 1 or sum(map(size_of, docs)) <= max_bytes:
        return {prefix: docs} if docs else {}
    child_buckets = {
        child_prefix: [
            doc for doc in docs if get_hash_bits(doc).startswith(child_prefix)
        ]
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    }
    left_shards, right_shards = (
        reference_split_shards(child_docs, max_bytes, child_prefix)
        for child_prefix, child_docs in child_buckets.items()
    )
    return left_shards | right_shards


@pytest.mark.parametrize("max_bytes", [150, 20_000, 10**9])
def test_only_oversized_buckets_are_split(corpus, max_bytes):
    docs = [*DOCS, *EDGE_CASE_TEXT_DOCS]
    expected = reference_split_shards(docs, max_bytes)
    shards = shard_documents(corpus(docs), max_bytes)
    shard_sizes = {
        prefix: sum(map(size_of, shard_docs)) for prefix, shard_docs in expected.items()
    }
    assert_same_rows(
        collect_sorted_rows(shards.directory),
        [
            (
                int(f"1{prefix}", 2),
                prefix,
                len(prefix),
                len(expected[prefix]),
                size,
                size > max_bytes,
            )
            for prefix, size in shard_sizes.items()
        ],
    )
    expected_assignments = {
        doc.doc_id: int(f"1{prefix}", 2)
        for prefix, shard_docs in expected.items()
        for doc in shard_docs
    }
    assert (
        dict(shards.documents.select("doc_id", "shard").collect())
        == expected_assignments
    )


def test_skewed_doc_id_is_split_across_shards(corpus, spark_at_scale):
    docs = [*DOCS, *EDGE_CASE_ID_DOCS, *[Doc(7, "x" * 100)] * 300]
    shards = shard_documents(corpus(docs, spark_at_scale), 4_000)
    rows = shards.documents.collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += size_of(row)
    assert_same_rows(as_docs(rows), docs)
    assert shard_sizes == dict(
        shards.directory.select("shard", "shard_bytes").collect()
    )
    assert max(shard_sizes.values()) <= 4_000


def test_adding_data_only_moves_documents_to_child_shards(corpus):
    before, after = (
        dict(
            shard_documents(corpus(docs), 3_000)
            .documents.select("doc_id", "shard")
            .collect()
        )
        for docs in (DOCS[:340], DOCS)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )

    def get_size_after_append(shard):
        return sum(
            size_of(doc)
            for doc in DOCS
            if bin(after[doc.doc_id]).startswith(bin(shard))
        )

    split_shards = {shard for doc_id, shard in before.items() if after[doc_id] != shard}
    assert (
        set()
        < split_shards
        == {shard for shard in before.values() if get_size_after_append(shard) > 3_000}
        < set(before.values())
    )


def test_written_shards_support_id_lookup_and_reject_overwrite(spark, corpus, tmp_path):
    shards = shard_documents(corpus([*DOCS, *EDGE_CASE_ID_DOCS]), 10_000)
    shards.write(str(tmp_path))
    reloaded_shards = Shards.read(spark, str(tmp_path))
    assert_same_rows(
        as_docs(reloaded_shards.documents.collect()), [*DOCS, *EDGE_CASE_ID_DOCS]
    )
    assert (
        len(list(Path(tmp_path, "shards.parquet").glob("shard=*")))
        == reloaded_shards.directory.count()
        > 4
    )
    assert as_docs(reloaded_shards.find(123).collect()) == [DOCS[123]]
    assert (reloaded_shards.find(9_001).count(), reloaded_shards.find(-1).count()) == (
        3,
        0,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        shards.write(str(tmp_path))
