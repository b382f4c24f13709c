"""Test code lengths against a reference PPM implementation, and accuracy on held-out documents."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    Doc,
    as_docs,
    make_docs,
    generate_text,
    read_docs,
)
from tillhouse.llm.language import (
    LanguageModel,
    compute_code_lengths,
    build_context_tree,
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from tillhouse.llm.queries import language_predictions

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgß", "cc": "uvwxyz"}
TRAINING = [
    Doc(i, generate_text(i, 60, letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(4)
]


def extract_context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    normalized = b" " * order + b"".join(
        word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    return [
        (normalized[i - order : i], normalized[i])
        for i in range(order, len(normalized))
    ]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for sample in training_texts
        for pair in extract_context_byte_pairs(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def compute_byte_code_length(context: bytes, byte: int) -> float:
        bits, excluded = 0.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return bits + math.log2(total / counts[byte])
            bits, excluded = bits + math.log2(total / len(counts)), excluded | set(
                counts
            )
        return bits + math.log2(256 - len(excluded))

    return sum(
        compute_byte_code_length(*pair)
        for pair in extract_context_byte_pairs(text, order)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus(TRAINING))


@pytest.mark.parametrize("order", [0, 4])
def test_scores_match_reference_code_lengths(corpus, order):
    texts = [
        "c",
        "  Cde, DEC!",
        "é ß 42 日本",
        *(generate_text(lang, 9, letters) for lang, letters in ALPHABETS.items()),
    ]
    invalid_docs = [Doc(1, None, "dd"), Doc(2, "123", "ee"), Doc(3, "abc", None)]
    model = train_language_model(
        corpus([*TRAINING, *TRAINING[:3], *invalid_docs]), order=order
    )
    assert model.languages == list(ALPHABETS)
    for row in identify_languages(corpus(make_docs(texts)), model).collect():
        texts_by_lang = {
            lang: [doc.text for doc in TRAINING if doc.lang == lang]
            for lang in ALPHABETS
        }
        bits = {
            lang: reference_code_length(texts_by_lang[lang], row.text, order)
            for lang in ALPHABETS
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte == pytest.approx(
            bits[row.lang_pred] / len(extract_context_byte_pairs(row.text, order))
        )
        assert row.score == pytest.approx(
            2 ** -bits[row.lang_pred]
            / sum(2**-code_length for code_length in bits.values())
        )


@pytest.mark.parametrize("context", [b"ab", b"zb", b"zz"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = np.array(
        [
            int.from_bytes(ngram, "big")
            for ngram in (b"abc", b"abd", b"cbe", b"cbc", b"xyz")
        ]
    )
    tree = build_context_tree(ngrams, np.array([5, 1, 2, 2, 9]), order=2)
    continuations = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(-compute_code_lengths(tree, continuations)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(corpus, model):
    result_df = identify_languages(
        corpus([*EDGE_CASE_TEXT_DOCS, *EDGE_CASE_ID_DOCS]), model
    )
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred != "und",
            row.score > 0,
            row.bits_per_byte is not None,
        ) == (has_letter,) * 3


def test_model_reloaded_from_counts_gives_same_predictions(
    spark, corpus, model, tmp_path
):
    model.counts.write.parquet(str(tmp_path / "model"))
    docs_df = corpus(EDGE_CASE_TEXT_DOCS)
    reloaded_model = LanguageModel(spark.read.parquet(str(tmp_path / "model")))
    assert collect_sorted_rows(
        identify_languages(docs_df, reloaded_model)
    ) == collect_sorted_rows(identify_languages(docs_df, model))


def test_ties_are_broken_alphabetically_by_language(corpus):
    docs_df = corpus([Doc(1, "same text", "zz"), Doc(2, "same text", "aa")])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert (
        collect_sorted_rows(predictions_df.select("lang_pred", "score"))
        == [("aa", 0.5)] * 2
    )


def test_filters_out_unknown_scripts_and_texts_without_letters(corpus, model):
    valid_docs = [
        Doc(7, generate_text("new", 20, letters), None)
        for letters in ALPHABETS.values()
    ]
    cyrillic_doc = Doc(8, "Съешь ещё этих мягких булок")
    docs_df = corpus([*valid_docs, cyrillic_doc, *EDGE_CASE_TEXT_DOCS[:3]])
    assert_same_rows(
        as_docs(keep_known_languages(docs_df, model).collect()), valid_docs
    )
    untrained_model = train_language_model(corpus([]))
    assert_same_rows(
        as_docs(keep_known_languages(docs_df, untrained_model).collect()),
        [*valid_docs, cyrillic_doc],
    )


def test_small_training_sample_is_stratified_by_language(corpus):
    majority_docs = [
        Doc(i, generate_text(i % 200, 20, ALPHABETS["aa"]), "aa") for i in range(600)
    ]
    model = train_language_model(
        corpus([*majority_docs, Doc(-1, generate_text(0, 500, ALPHABETS["cc"]), "cc")]),
        sample_bytes=2_000,
    )
    assert model.languages == ["aa", "cc"]
    memorized_df = identify_languages(corpus(majority_docs[:200]), model).filter(
        "bits_per_byte < 2"
    )
    assert (
        1_000 <= sum(len(row.text.encode()) for row in memorized_df.collect()) < 1_200
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, corpus_dir, sample_dir
):
    docs = read_docs(sample_dir)
    held_out_labels = {
        doc.doc_id: doc.lang
        for doc in docs
        if zlib.crc32(str(doc.doc_id).encode()) % 3 == 1
    }
    mislabeled_docs = [
        doc._replace(lang="leak") if doc.doc_id in held_out_labels else doc
        for doc in docs
    ]
    rows = language_predictions(spark, corpus_dir(mislabeled_docs)).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_labels.keys()
    assert "leak" not in {row.lang_pred for row in rows}
    assert sum(
        row.lang_pred == held_out_labels.get(row.doc_id) for row in rows
    ) > 0.98 * len(held_out_labels)
