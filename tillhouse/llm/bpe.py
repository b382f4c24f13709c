"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.functions.values import ColumnOrName, column
from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.text_arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)

# GPT-2 style pre-tokenization pattern. The ``\s++$`` alternative does not change the matches: it consumes a chunk's
# trailing whitespace without backtracking, which would overflow the regex engine's stack on a very long run.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Regardless of context, SPLIT_PATTERN splits before the last whitespace character preceding a word, and between a
# letter or digit and punctuation. The second case handles scripts that are written without spaces.
_SAFE_BOUNDARY = regex.compile(r"(?=\s\S)|(?<=[\p{L}\p{N}])(?=\p{P})")
_CHUNK_CHARS = _CHUNK_IDS = 1 << 15

_Conversion = Callable[[tiktoken.Encoding, pa.Array], pa.Array]


class BytePairCodec:
    """Column functions for BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

    The file is read once and broadcast, so executors do not need access to it. Encoding and decoding run on Arrow
    batches without a shuffle. Special token strings are treated as ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        ranks = read_ranks(rank_file)
        encoding = tiktoken.Encoding(
            rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length as token ids. Null or empty text yields an empty array."""
        return self._applied(_encode_batch, sanitize_text(text), "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. A null array yields null, and an out-of-vocabulary id raises an error.

        The result is binary because a slice of token ids can start or end inside a multi-byte character.
        """
        return self._applied(_decode_batch, column(ids), "binary")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode text in one UDF, returning a struct of token ``ids`` and ``decoded`` bytes.

        Separate calls would need two Python workers per task, each with its own copy of the vocabulary.
        """
        return self._applied(
            _round_trip_batch, sanitize_text(text), "ids array<int>, decoded binary"
        )

    def _applied(
        self, convert: _Conversion, values: Column, result_type: str
    ) -> Column:
        encoding = self._encoding

        def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                convert(encoding.value, batch[chunk])
                for batch in batches
                for chunk in iter_chunk_slices(batch)
            )

        return arrow_udf(convert_batches, result_type)(values)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read BPE ranks from a file with one Base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{rank_file} does not rank every single byte, so it cannot encode every text"
        )
    return ranks


def split_safely(text: str, chunk_chars: int = _CHUNK_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_batch(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.ListArray:
    ids = [_encode(encoding, text.as_py()) for text in texts]
    return to_list_array(
        np.concatenate(ids), lengths_to_offsets([len(token_ids) for token_ids in ids])
    )


def _decode_batch(encoding: tiktoken.Encoding, lists: pa.Array) -> pa.Array:
    decoded = [
        _decode(encoding, ids.values.to_numpy()) if ids.is_valid else None
        for ids in lists
    ]
    return pa.array(decoded, pa.binary())


def _round_trip_batch(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.StructArray:
    ids = _encode_batch(encoding, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_batch(encoding, ids)], ["ids", "decoded"]
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.concatenate(
        [
            np.array(encoding.encode_ordinary(chunk), np.int32)
            for chunk in split_safely(text)
        ]
    )


def _decode(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    chunks = (
        ids[start : start + _CHUNK_IDS] for start in range(0, len(ids), _CHUNK_IDS)
    )
    return b"".join(encoding.decode_bytes(chunk.tolist()) for chunk in chunks)
