"""Test source targets against a reference allocation, and the schedule against the van der Corput sequence."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    Doc,
    generate_text,
    read_docs,
)
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.queries import source_mix

WEIGHTS = {None: 1, "books": 5, "news": 2.5, "web": 1.5, "absent": 9}
SOURCES = ["web", "web", "web", "news", "news", "web", None, "books", "unweighted"]
DOCS = [
    Doc(i, generate_text(i, i % 70), source=source)
    for i, source in zip(range(500), cycle(SOURCES))
]
BLOCK_WORDS = 32


def count_words(doc: Doc) -> int:
    return len(WORD.findall(doc.text or ""))


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def reference_source_targets(sizes: dict, weights: dict, volume: float) -> dict:
    targets, remaining_budget = {}, volume * sum(sizes.values())
    while pending_sources := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in pending_sources
            if allocations[source] > 2 * sizes[source]
        }
        targets, remaining_budget = targets | (
            capped_targets or allocations
        ), remaining_budget - sum(capped_targets.values())
    return dict.fromkeys(sizes, 0) | targets


def assert_meets_targets(usage_df, docs, weights, volume):
    sizes = sum_by_key((doc.source, count_words(doc)) for doc in docs)
    targets = reference_source_targets(sizes, weights, volume)
    rows = usage_df.collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc.doc_id, count_words(doc), sizes[doc.source]) for doc in docs],
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in rows) == pytest.approx(
        targets, abs=0.5001
    )
    for row in rows:
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus(DOCS), WEIGHTS, volume=0.9, block_words=BLOCK_WORDS)


def test_query_meets_targets_with_round_robin_weights(spark, corpus_dir, sample_dir):
    docs = [
        *read_docs(sample_dir),
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
        Doc(-20, "", source="Zero"),
        Doc(-21, "a b", source="é"),
    ]
    sources = sorted(
        {doc.source for doc in docs}, key=lambda source: (source is None, source)
    )
    assert_meets_targets(
        source_mix(spark, corpus_dir(docs)),
        docs,
        dict(zip(sources, cycle([3, 1, 2]))),
        1.5,
    )


def test_excludes_unweighted_sources_and_redistributes_excess_from_capped_sources(mix):
    assert_meets_targets(mix.usage(), DOCS, WEIGHTS, 0.9)


def test_excess_volume_is_capped_at_two_epochs(corpus):
    docs = DOCS[:20]
    assert_meets_targets(
        mix_sources(corpus(docs), WEIGHTS, volume=5).usage(), docs, WEIGHTS, 5
    )


def test_slot_assignment_follows_van_der_corput_sequence_over_cumulative_weights(mix):
    source_by_slot = dict(mix.pieces.select("slot", "source").distinct().collect())
    sources = [None, "books", "news", "web"]
    block_counts = Counter(source_by_slot.values())
    bounds = [
        Fraction(total, len(source_by_slot))
        for total in accumulate(map(block_counts.get, sources))
    ]
    expected, assigned_counts = {}, Counter()
    for slot in range(2 * len(source_by_slot)):
        source = sources[
            bisect_right(bounds, Fraction(int(f"{slot:032b}"[::-1], 2), 2**32))
        ]
        if assigned_counts[source] < block_counts[source]:
            expected[slot] = source
            assigned_counts[source] += 1
            assert all(
                abs(
                    assigned_counts[name]
                    - len(expected) * block_counts[name] / len(source_by_slot)
                )
                < 4
                for name in sources
            )
    assert source_by_slot == expected


def test_pieces_fill_fixed_size_blocks_without_gaps_or_overlaps(mix):
    block_offsets, doc_offsets = Counter(), Counter()
    for piece in mix.pieces.orderBy("slot", "place").collect():
        assert (piece.place, piece.first_word) == (
            block_offsets[piece.slot],
            doc_offsets[piece.doc_id, piece.epoch],
        )
        block_offsets[piece.slot] += piece.n_words
        doc_offsets[piece.doc_id, piece.epoch] += piece.n_words
    assert max(block_offsets.values()) == BLOCK_WORDS
    assert sum(word_count < BLOCK_WORDS for word_count in block_offsets.values()) <= 4


def test_documents_match_mix_order_and_sampled_word_counts(mix):
    rows = mix.documents().collect()
    original_texts = {doc.doc_id: doc.text for doc in DOCS}
    first_pieces = (
        mix.pieces.filter("first_word = 0").orderBy("slot", "place").collect()
    )
    assert [row.doc_id for row in rows] == [piece.doc_id for piece in first_pieces]
    assert all(
        original_texts[row.doc_id].startswith(row.text) and row.slot == "theirs"
        for row in rows
    )
    sampled_word_counts = sum_by_key(mix.usage().select("doc_id", "taken").collect())
    assert (
        sum_by_key((row.doc_id, count_words(row)) for row in rows)
        == sampled_word_counts
    )

    epoch_doc_ids = defaultdict(list)
    for piece in first_pieces:
        epoch_doc_ids[piece.source, piece.epoch].append(piece.doc_id)
    assert (
        sorted(epoch_doc_ids["books", 0])
        == sorted(epoch_doc_ids["books", 1])
        != epoch_doc_ids["books", 0]
        != epoch_doc_ids["books", 1]
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    mix, corpus, static_spark
):
    reordered_mix = mix_sources(
        corpus(DOCS[::-1], static_spark), WEIGHTS, volume=0.9, block_words=BLOCK_WORDS
    )
    reseeded_mix = mix_sources(
        corpus(DOCS), WEIGHTS, volume=0.9, block_words=BLOCK_WORDS, seed=1
    )
    assert (
        collect_sorted_rows(reordered_mix.pieces)
        == collect_sorted_rows(mix.pieces)
        != collect_sorted_rows(reseeded_mix.pieces)
    )


def test_rejects_negative_weight(corpus):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus(DOCS), {"web": -1})
