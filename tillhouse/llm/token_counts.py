"""Count greedy WordPiece tokens in a single pass over each word, without materializing the tokens.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in which
every node has a failure link. The paper stores the tokens that each link pops; this version stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tillhouse.functions.values import alias_columns
from tillhouse.llm import text_arrays
from tillhouse.llm.corpus import sanitize_text

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Split on whitespace, and treat each punctuation mark or ASCII symbol as a separate word.
_WORD_PATTERN = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ROOT, _CONTINUATION_ROOT, _NO_LINK = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class WordPieceAutomaton(NamedTuple):
    """A vocabulary trie storing each node's children by character, failure link and failure pop count."""

    children: list[dict[str, int]]
    links: list[int]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> WordPieceAutomaton:
        """Build the automaton from a vocabulary whose continuation pieces start with ``##``."""
        children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in pieces:
            node = (
                _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _ROOT
            )
            for character in piece.removeprefix(CONTINUATION_PREFIX):
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(children)
        pops = [0] * len(children)
        queue = deque([_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback, pop_count = links[parent], pops[parent]
                while fallback != _NO_LINK and character not in children[fallback]:
                    fallback, pop_count = links[fallback], pop_count + pops[fallback]
                if fallback != _NO_LINK:
                    links[node], pops[node] = children[fallback][character], pop_count
        return cls(children, links, pops)

    def count(self, word: str) -> int:
        """Count the longest-match-first tokens in a non-empty word, or return 0 if it cannot be tokenized."""
        children, links, pops = self
        node, token_count = _ROOT, 0
        for character in word:
            while character not in children[node]:
                node, token_count = links[node], token_count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = children[node][character]
        while node not in (_CONTINUATION_ROOT, _NO_LINK):
            node, token_count = links[node], token_count + pops[node]
        return 0 if node == _NO_LINK else token_count


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece entries with the word-start marker become word-initial pieces, and the rest become continuation
    pieces. Single characters are added in both forms.
    """
    if not path.endswith(".model"):
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix(_WORD_START_MARKER)
        if len(subword) == 1:
            pieces |= {subword, CONTINUATION_PREFIX + subword}
        elif subword and not subword.startswith(CONTINUATION_PREFIX):
            pieces.add(CONTINUATION_PREFIX + piece if subword == piece else subword)
    return sorted(pieces)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns to the documents without a shuffle.

    Text is not normalized, so lowercase it first for an uncased vocabulary. A word that cannot be tokenized counts
    as one unknown token, and there is no maximum word length. All counts are zero for null or empty text.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(WordPieceAutomaton.of(pieces))
    )

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = WordPieceAutomaton(*broadcast_automaton.value).count

        @lru_cache(_WORD_CACHE_SIZE)
        def count_segment(segment: str) -> tuple[int, int, int]:
            token_counts = [
                count_word_tokens(word)
                for word in (
                    [segment] if segment.isalnum() else _WORD_PATTERN.findall(segment)
                )
            ]
            return (
                len(token_counts),
                sum(token_counts) + token_counts.count(0),
                token_counts.count(0),
            )

        def count_chunk(texts: pa.Array) -> pa.StructArray:
            segments = pc.ascii_split_whitespace(texts)
            encoded = segments.flatten().dictionary_encode()
            segment_counts = np.array(
                [count_segment(segment) for segment in encoded.dictionary.to_pylist()],
                np.int64,
            ).reshape(-1, 3)
            indices = encoded.indices.to_numpy()
            offsets = segments.offsets.to_numpy()
            totals = [
                np.diff(text_arrays.lengths_to_offsets(counts[indices])[offsets])
                for counts in segment_counts.T
            ]
            return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

        for texts in batches:
            yield pa.concat_arrays(
                [
                    count_chunk(texts[chunk])
                    for chunk in text_arrays.iter_chunk_slices(texts, megabytes=4)
                ]
            )

    counts = arrow_udf(
        count_batches, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(sanitize_text("text"))
    return (
        docs.drop(*COUNT_COLUMNS)
        .select(*alias_columns(row=struct("*"), counts=counts))
        .select("row.*", "counts.*")
    )
