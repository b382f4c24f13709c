"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import count_distinct, lit, struct

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    Doc,
    as_docs,
    by_id,
    replace_random_words,
    make_docs,
    generate_text,
    read_docs,
)
from tillhouse.llm import shingles
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.queries import near_duplicate_groups


def shingle_set(text: str | None, n: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], Fraction]:
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in candidates
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def reference_components(
    docs: list[Doc], n: int = 5, threshold: str = "0.75"
) -> list[tuple[Doc, int, int]]:
    """Return (document, shingle count, index of its connected component's first document), with documents in id order."""
    docs = sorted(docs, key=by_id)
    sets, roots = [shingle_set(doc.text, n) for doc in docs], list(range(len(docs)))
    for a, b in find_similar_pairs(sets, threshold):
        if roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return list(zip(docs, map(len, sets), roots))


def expected_rows(docs: list[Doc], *settings) -> list[tuple]:
    components = reference_components(docs, *settings)
    return [
        (doc.doc_id, n_shingles, components[root][0].doc_id)
        for doc, n_shingles, root in components
    ]


def expected_groups(docs: list[Doc]) -> list[tuple]:
    sets = [shingle_set(doc.text, 5) for doc in sorted(docs, key=by_id)]
    degrees = Counter(
        node for pair in find_similar_pairs(sets, "0.75") for node in pair
    )
    return [(*row, degrees[i]) for i, row in enumerate(expected_rows(docs))]


def families() -> list[Doc]:
    """Build near duplicates around the threshold, a chain with dissimilar endpoints, and texts that share a passage."""
    base = generate_text("base", 120)
    passage = generate_text("passage", 80)
    chain_words = generate_text("story", 400).split(" ")
    texts = [
        *(replace_random_words(base, seed, seed % 8) for seed in range(90)),
        *(" ".join(chain_words[start : start + 84]) for start in range(0, 300, 10)),
        *(f"{generate_text(seed, 3 + seed)} {passage}" for seed in range(40)),
        *(" ".join(base.split(" ")[:length]) for length in (3, 4, 5, 7, 8, 90, 91, 92)),
        base.upper().replace(" ", "\n"),
    ]
    return make_docs(random.Random(0).sample(texts, len(texts)))


def test_sample_corpus_components_match_reference(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, sample_dir)),
        expected_groups(read_docs(sample_dir)),
    )


def test_groups_include_exact_link_counts(spark, corpus_dir):
    docs = [
        *families(),
        *EDGE_CASE_ID_DOCS,
        *make_docs([generate_text("flood", 20)] * 9, start=1_000),
    ]
    groups_df = near_duplicate_groups(spark, corpus_dir(docs))
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(collect_sorted_rows(groups_df), expected_groups(docs))


def test_components_and_deduplication_with_hot_shingles_and_edge_cases(
    corpus, spark_at_scale, monkeypatch
):
    monkeypatch.setattr(shingles, "_SAMPLING", 8)
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 250)
    docs = [
        *families(),
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
        *make_docs([generate_text("flood", 20)] * 100, start=1_000),
    ]
    join = JaccardJoin(corpus(docs, spark_at_scale))
    assert_same_rows(collect_sorted_rows(join.components()), expected_rows(docs))
    representatives = [
        doc for i, (doc, _, root) in enumerate(reference_components(docs)) if i == root
    ]
    assert_same_rows(as_docs(join.survivors().collect()), representatives)


@pytest.mark.parametrize(("n", "threshold"), [(1, "0.75"), (2, "0.4"), (3, "1")])
def test_finds_all_similar_pairs_with_small_vocabulary(corpus, n, threshold):
    rng = random.Random(n)
    docs = make_docs(
        " ".join(rng.choices("abcdefghijklmn"[: 14 // n], k=rng.randrange(16)))
        for _ in range(250)
    )
    sets = [shingle_set(doc.text, n) for doc in docs]
    representatives = [
        sets.index(doc_shingles) if doc_shingles else i
        for i, doc_shingles in enumerate(sets)
    ]
    links = find_similar_pairs(sets, threshold)

    join = JaccardJoin(corpus(docs), n, float(threshold))
    assert collect_sorted_rows(join.copies()) == list(enumerate(representatives))
    expected_links = [
        (*pair, float(value))
        for pair, value in links.items()
        if set(pair) <= set(representatives)
    ]
    assert_same_rows(collect_sorted_rows(join.links()), expected_links)
    degrees = Counter(node for pair in links for node in pair)
    assert collect_sorted_rows(join.link_counts()) == [
        (doc.doc_id, degrees[doc.doc_id]) for doc in docs
    ]
    assert_same_rows(
        collect_sorted_rows(join.components()), expected_rows(docs, n, threshold)
    )


def test_large_cluster_and_shared_passage_require_few_comparisons(corpus, monkeypatch):
    base = generate_text("base", 150)
    passage = generate_text("passage", 100)
    near_duplicates = [
        replace_random_words(base, seed, seed % 4) for seed in range(800)
    ]
    non_duplicates = [f"{generate_text(seed, 25)} {passage}" for seed in range(800)]
    original_verify = JaccardJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = JaccardJoin(
        corpus(make_docs([*near_duplicates, *non_duplicates]))
    ).components()
    assert components_df.agg(count_distinct("component_id")).first()[0] == 801
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_large_cluster_links_are_counted_without_enumerating_pairs(
    spark, corpus_dir, monkeypatch
):
    base = generate_text("base", 150)
    docs = make_docs(replace_random_words(base, seed, seed % 5) for seed in range(400))
    original_verify = JaccardJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, corpus_dir(docs))),
        expected_groups(docs),
    )
    assert sum(pair_counts) < 10 * len(docs)


def test_link_counts_across_blocks_clusters_and_duplicates(
    corpus, spark_at_scale, monkeypatch
):
    for name, value in {
        "_LINKS_OF_A_HUB": 2,
        "_SETS_PER_BLOCK": 16,
        "_CHANGES_PER_STEP": 7,
    }.items():
        monkeypatch.setattr(f"tillhouse.llm.families.{name}", value)
    variants = [
        replace_random_words(generate_text("root", 150), seed, 3) for seed in range(4)
    ]
    derived_texts = [
        replace_random_words(variants[seed % 4], (seed, "again"), seed % 3)
        for seed in range(90)
    ]
    near_duplicates = [f"{generate_text('close', 100)} {seed}" for seed in range(20)]
    docs = [
        *families(),
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
        *make_docs(
            [
                *derived_texts,
                *derived_texts[::4],
                *near_duplicates,
                *near_duplicates[:3],
            ],
            1_000,
        ),
    ]
    groups_df = JaccardJoin(corpus(docs, spark_at_scale)).components_with_link_counts()
    assert_same_rows(collect_sorted_rows(groups_df), expected_groups(docs))


def test_prefix_filters_prune_pairs_before_set_comparison(corpus, spark):
    join = JaccardJoin(corpus([]))

    def check_prefixes(left, right):
        sets = (
            struct(lit(len(side)).alias("size"), lit(side).alias("shingles"))
            for side in (left, right)
        )
        pair = spark.range(1).select(*sets).toDF("left", "right")
        return tuple(
            pair.select(
                *(
                    join._prefixes_agree(pair.left, pair.right, direction)
                    for direction in (True, False)
                )
            ).first()
        )

    hashes = list(range(100, 140))
    assert check_prefixes(hashes, [*hashes[2:], 140, 141]) == (True, True)
    assert check_prefixes(hashes, [*range(8), *hashes[8:]]) == (False, True)
    assert check_prefixes(hashes, [*hashes[:-8], *range(200, 208)]) == (True, False)
