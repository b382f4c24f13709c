"""Vectorized word splitting and hashing over batches of text stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def iter_chunk_slices(values: pa.Array, megabytes: int = 1) -> Iterator[slice]:
    """Return slices that split a batch of texts or id lists into chunks of about ``megabytes`` to bound memory use."""
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(changes(ends // (megabytes << 20))).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def flatten(texts: pa.Array) -> TextBuffer:
    """Return a zero-copy view of the bytes of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_spans(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
    is_word_byte = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span, reading eight bytes at a time."""
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * segment_positions(chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    values = (
        uint64_windows(data)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        splitmix64(splitmix64(values) + remaining_bytes.view(np.uint64)),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
