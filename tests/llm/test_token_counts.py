"""Test the WordPiece automaton against a greedy reference implementation and the Hugging Face tokenizer."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    make_docs,
    get_executed_plan,
    read_docs,
)
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.queries import WORD_PIECE_FILE, word_piece_counts
from tillhouse.llm.token_counts import (
    COUNT_COLUMNS,
    WordPieceAutomaton,
    count_tokens,
    read_word_pieces,
)


def count_tokens_greedy(word: str, pieces: set[str]) -> int:
    start = count = 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * (start > 0) + word[start:end] in pieces
        ]
        if not match_ends:
            return 0
        start, count = max(match_ends), count + 1
    return count


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5), max_size=10),
    st.sets(st.text("ab", min_size=1, max_size=4), max_size=12),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert WordPieceAutomaton.of(pieces).count(word) == count_tokens_greedy(
        word, pieces
    )


def test_counts_match_hugging_face_tokenizer(spark, corpus_dir, sample_dir):
    pieces = ["[UNK]", *read_word_pieces(get_tokenizer_path(WORD_PIECE_FILE))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_expected_counts(doc):
        encoded = tokenizer.encode(doc.text or "")
        return (
            doc.doc_id,
            len(set(encoded.word_ids)),
            len(encoded.ids),
            encoded.ids.count(0),
        )

    docs = [
        *read_docs(sample_dir),
        *EDGE_CASE_TEXT_DOCS[:7],
        EDGE_CASE_TEXT_DOCS[-1],
        *EDGE_CASE_ID_DOCS,
    ]
    result_df = word_piece_counts(spark, corpus_dir(docs))
    assert_same_rows(
        collect_sorted_rows(result_df), list(map(get_expected_counts, docs))
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_counts_tokens_in_long_words_with_plain_text_vocabulary(corpus, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaab\n,\n")
    docs_df = corpus(make_docs(["a" * 300_000, "aaaab,az", None]))
    counts_df = count_tokens(docs_df, read_word_pieces(str(tmp_path / "vocab.txt")))
    assert collect_sorted_rows(counts_df.select("doc_id", *COUNT_COLUMNS, "row")) == [
        (0, 1, 300_000, 0, "theirs"),
        (1, 3, 4, 1, "theirs"),
        (2, 0, 0, 0, "theirs"),
    ]
