"""Build word shingle sets from documents and prune them for a similarity join.

Most shingles occur in only one document and cannot contribute to an overlap. A single pass counts every shingle in
the corpus, then keeps only the shared shingles and the sets with enough of them to reach the threshold.

A corpus has about as many shingles as words, so they are shuffled as arrays, one row per batch and bucket, instead of
one row each. Shingles are stored as 64-bit hashes: two million-word documents have a 1 in 10 ** 7 collision chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc, explode

from tillhouse.llm import text_arrays
from tillhouse.llm.text_arrays import (
    to_list_array,
    changes,
    lengths_to_offsets,
    segment_positions,
    splitmix64,
)
from tillhouse.operators.skew import shuffle_partitions

# Each task processes one bucket at a time, in memory.
_SHINGLES_PER_BUCKET = 2_000_000
# Sampling rate (1 in N occurrences), minimum sample count for a hot shingle, and maximum hot shingles to broadcast.
_SAMPLING = 256
_HOT_SAMPLES = 8
_MOST_HOT_SHINGLES = 1 << 18


def profile_shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    """Compute each ``text``'s shingle set ``size``, ``digest`` and ``sample``, and its ``key`` hash (``spread``)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingles, offsets in _iter_shingle_sets(batches, n):
            sizes = np.diff(offsets)
            sampling_hashes = splitmix64(
                (shingles ^ np.repeat(_bucket_hash(keys), sizes)).view(np.uint64)
            )
            sample_indices = np.flatnonzero(sampling_hashes % _SAMPLING == 0)
            digests = [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            sample = to_list_array(
                shingles[sample_indices], np.searchsorted(sample_indices, offsets)
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "size": sizes,
                    "digest": digests,
                    "spread": _bucket_hash(keys),
                    "sample": sample,
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "key bigint, size bigint, digest binary, spread bigint, sample array<bigint>",
    )


def find_candidate_sets(
    texts: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    total_shingles: int,
    n: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets in ``distinct_sets`` that share enough shingles with the corpus to reach the threshold.

    Args:
        profiles: The result of ``profile_shingle_sets``, whose sizes sum to ``total_shingles``.
        distinct_sets: The ``key``, ``size`` and ``spread`` of one document per set.

    Returns:
        ``key``, ``size``, the number of ``shared`` shingles, those ``shingles`` in ascending order, and the ``prefix``
        for prefix filtering: enough of the rarest ones to guarantee an overlap with every similar set's prefix.
    """
    spark = texts.sparkSession
    num_partitions = shuffle_partitions(spark)
    num_buckets = num_partitions * max(
        1, round(total_shingles / _SHINGLES_PER_BUCKET / num_partitions)
    )
    hot_shingles = spark.sparkContext.broadcast(
        _estimate_hot_shingles(profiles, total_shingles)
    )

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, shingles, offsets in _iter_shingle_sets(batches, n):
            keys = np.repeat(keys, np.diff(offsets))
            # Hot shingle frequencies are broadcast, so their occurrences can be bucketed by document to avoid skew.
            bucket_keys = shingles.copy()
            is_hot = _lookup_frequencies(shingles, hot_shingles.value) > 0
            bucket_keys[is_hot] = _bucket_hash(keys[is_hot])
            yield _pack_by_bucket(bucket_keys % num_buckets, key=keys, shingle=shingles)

    def count_and_bucket_by_document(packed: pa.Table) -> pa.Table:
        keys, shingles = _unpack_columns(packed, "key", "shingle")
        frequency = _lookup_frequencies(
            shingles, hot_shingles.value, _count_duplicate_shingles(shingles)
        )
        keys, shingles, frequency = (
            values[frequency > 0] for values in (keys, shingles, frequency)
        )
        return pa.table(
            _pack_by_bucket(
                _bucket_hash(keys) % num_buckets,
                key=keys,
                shingle=shingles,
                frequency=frequency,
            )
        )

    def build_candidates(packed: pa.Table, set_sizes: pa.Table) -> pa.Table:
        return _build_candidate_table(packed, set_sizes.sort_by("key"), threshold)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    packed_schema = "bucket int, key array<bigint>, shingle array<bigint>"
    bucketed = texts.mapInArrow(bucket_by_shingle, packed_schema)
    shared = group_by_bucket(bucketed).applyInArrow(
        count_and_bucket_by_document, f"{packed_schema}, frequency array<bigint>"
    )
    set_sizes = distinct_sets.select(
        (col("spread") % num_buckets).cast("int").alias("bucket"), "key", "size"
    )
    schema = "key bigint, size bigint, shared bigint, shingles array<bigint>, prefix array<bigint>"
    return (
        group_by_bucket(shared)
        .cogroup(group_by_bucket(set_sizes))
        .applyInArrow(build_candidates, schema)
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the keys, concatenated sorted shingle sets and set offsets for a few megabytes of text at a time."""
    for batch in batches:
        for chunk in text_arrays.iter_chunk_slices(batch["text"], megabytes=4):
            shingles, offsets = _hash_shingles(batch["text"][chunk], n)
            for start, end in pairwise(offsets.tolist()):
                shingles[start:end].sort()
            is_new = changes(shingles)
            is_new[offsets[offsets < len(shingles)]] = True
            yield batch["key"][chunk].to_numpy(), shingles[is_new], lengths_to_offsets(
                is_new
            )[offsets]


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    buffer = text_arrays.flatten(pc.ascii_lower(texts))
    starts, ends = text_arrays.word_spans(buffer)
    word_counts = np.diff(np.searchsorted(starts, buffer.offsets))

    # Pad each text with n - 1 zeros, so that a text with fewer than n words still produces one shingle.
    padded_offsets = lengths_to_offsets(word_counts + (n - 1))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[
        np.repeat(padded_offsets[:-1], word_counts) + segment_positions(word_counts)
    ] = text_arrays.hash_spans(buffer.data, starts, ends)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    counts = np.maximum(word_counts - (n - 1), np.minimum(word_counts, 1))
    return splitmix64(
        hashes[np.repeat(padded_offsets[:-1], counts) + segment_positions(counts)]
    ).view(np.int64), lengths_to_offsets(counts)


def _build_candidate_table(
    packed: pa.Table, set_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    keys, shingles, frequency = _unpack_columns(packed, "key", "shingle", "frequency")
    order = np.argsort(keys, kind="stable")
    set_keys = set_sizes["key"].to_numpy()
    sizes = set_sizes["size"].to_numpy()
    starts, ends = (
        np.searchsorted(keys[order], set_keys, side) for side in ("left", "right")
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    candidates = np.flatnonzero(ends - starts >= min_overlap)

    sets, prefixes = [], []
    for index in candidates:
        shingle_indices = order[starts[index] : ends[index]]
        shingle_indices = shingle_indices[np.argsort(shingles[shingle_indices])]
        frequency_order = shingle_indices[
            np.argsort(frequency[shingle_indices], kind="stable")
        ]
        sets.append(shingles[shingle_indices])
        prefixes.append(
            shingles[frequency_order[: len(shingle_indices) - min_overlap[index] + 1]]
        )
    list_columns = {
        "shingles": pa.array(sets, pa.list_(pa.int64())),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
    }
    return pa.table(
        {
            "key": set_keys[candidates],
            "size": sizes[candidates],
            "shared": (ends - starts)[candidates],
            **list_columns,
        }
    )


def _estimate_hot_shingles(
    profiles: DataFrame, total_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles in ascending hash order, with their estimated frequencies (at most 4 MB).

    The estimates only affect partitioning and shingle order, and every similar pair is found under any order.
    The hot threshold increases for large corpora, so that at most ``_MOST_HOT_SHINGLES`` shingles can qualify.
    """
    hot_shingles = (
        profiles.select(explode("sample").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(
            col("count")
            >= max(_HOT_SAMPLES, total_shingles / _SAMPLING / _MOST_HOT_SHINGLES)
        )
        .orderBy(desc("count"), "shingle")
        .limit(_MOST_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return (
        hot_shingles["shingle"].to_numpy(),
        hot_shingles["count"].to_numpy() * _SAMPLING,
    )


def _count_duplicate_shingles(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur more than once, with their counts."""
    sorted_shingles = np.sort(shingles)
    values, repeats = np.unique(
        sorted_shingles[~changes(sorted_shingles)], return_counts=True
    )
    return values, repeats + 1


def _lookup_frequencies(
    shingles: np.ndarray, *tables: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Look up each shingle's frequency in the first table that contains it, defaulting to 0."""
    values, frequencies = map(np.concatenate, zip(*tables))
    indices = pc.index_in(shingles, value_set=pa.array(values)).fill_null(-1).to_numpy()
    return np.append(frequencies, 0)[indices]


def _bucket_hash(keys: np.ndarray) -> np.ndarray:
    """Hash keys to non-negative integers that spread uniformly across buckets regardless of the key distribution."""
    return (splitmix64(keys.view(np.uint64)) >> 1).view(np.int64)


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, collecting each column's values into a list."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    list_columns = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **list_columns}
    )


def _unpack_columns(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(packed[name]).to_numpy() for name in names]
