"""Hot key detection and salted joins for skewed data.

Retail data is skewed: most sessions have no customer, a house account places many of the orders, and every
carry-out is addressed to a store. Adaptive query execution handles skew only when both sides of a join come straight
from a shuffle, and never in a window, so this module detects hot keys and salts them explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from operator import itemgetter
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import explode_rows, literal_table

TINY_TABLE_CONF = "spark.tillhouse.tinyTableBytes"
_TINY_TABLE_BYTES = 32 * 1024

SALT_BUCKETS_COLUMN = "_pieces"
_SALT_COLUMN = "_salt"
_HOT_KEY_COLUMN = "_hot_key"

# A key is hot once it exceeds half of an average shuffle partition. Each salt bucket holds about 1/16 of a partition.
_HOT_SHARE_OF_PARTITION = 0.5
_SALT_BUCKETS_PER_PARTITION = 16
_SAMPLED_ROWS_PER_PARTITION = 500


@dataclass
class _KeyProfile:
    """Cached hot keys and key lineage for a DataFrame, so that a source joined many times is sampled only once."""

    hot: dict[str, dict[object, int]] = field(default_factory=dict)
    together: Sequence[str] = ()
    origins: dict[str, Sequence[tuple[DataFrame, str]]] = field(default_factory=dict)
    lock: Lock = field(default_factory=Lock)


_profile_cache: WeakKeyDictionary[DataFrame, _KeyProfile] = WeakKeyDictionary()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark estimates the DataFrame to be small enough to broadcast. Does not read any rows."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold or _is_tiny(rows)


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of a few kilobytes, such as a catalogue, even if auto-broadcast is disabled."""
    return broadcast(rows) if _is_tiny(rows) else rows


def detect_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map each value of ``key`` that would overload one task, including null, to its number of salt buckets.

    Frequencies are estimated from a sample of the key columns. They affect only partitioning, never the results.
    The threshold implies at most about two hot keys per shuffle partition.
    """
    profile = _profile_cache.setdefault(rows, _KeyProfile())
    if key in profile.origins:
        upstream_hot_keys = (
            item
            for origin in profile.origins[key]
            for item in detect_hot_keys(*origin).items()
        )
        return dict(sorted(upstream_hot_keys, key=itemgetter(1)))
    with profile.lock:
        if key not in profile.hot:
            keys = profile.together if key in profile.together else [key]
            profile.hot |= (
                {name: {} for name in keys}
                if is_broadcastable(rows)
                else _sample_hot_keys(rows, keys)
            )
    return profile.hot[key]


def register_profile_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Register key columns to be sampled together in one pass, the first time any of them is profiled."""
    _profile_cache.setdefault(rows, _KeyProfile()).together = keys
    return rows


def register_key_lineage(
    rows: DataFrame, **origins: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Register the upstream (DataFrame, column) pairs from which each given column inherits its hot keys."""
    _profile_cache.setdefault(rows, _KeyProfile()).origins |= origins
    return rows


def filter_preserving_profile(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows, reusing the input's key profile to avoid resampling."""
    return register_key_lineage(
        rows.filter(condition), **{name: [(rows, name)] for name in rows.columns}
    )


def with_salt_buckets(
    rows: DataFrame, key: str, hot_keys: dict[object, int]
) -> DataFrame:
    """Add ``SALT_BUCKETS_COLUMN``, the number of salt buckets for the row's key, which is 1 unless the key is hot."""
    schema = f"{_HOT_KEY_COLUMN} {rows.schema[key].dataType.simpleString()}, {SALT_BUCKETS_COLUMN} int"
    bucket_counts = broadcast(
        literal_table(rows.sparkSession, list(hot_keys.items()), schema)
    )
    return (
        rows.join(bucket_counts, col(key).eqNullSafe(col(_HOT_KEY_COLUMN)), "left")
        .drop(_HOT_KEY_COLUMN)
        .fillna({SALT_BUCKETS_COLUMN: 1})
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run a skew-aware many-to-one join of ``rows`` to a lookup ``table`` with one row per key.

    A small lookup table is broadcast. Otherwise rows with a hot key are salted by a hash of their first column,
    which should be their id, and only the lookup rows for those keys are replicated per salt. The salt is
    deterministic across task retries. Without hot keys this is a plain join, which can reuse an existing partitioning.

    Args:
        on: The join keys. Only the first is checked for skew.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        like: A cheap-to-compute DataFrame with the same distribution of that key as ``rows``, usually their
            source. Sampling it instead avoids recomputing ``rows``.
        may_broadcast: Set to False for a lookup table that grows with ``rows``, to use a sort-merge join at any size.

    Returns:
        The columns of ``rows``, in their original order, followed by the non-key columns of ``table``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops rows; it cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    like = rows if like is None else like
    lookup_cols = (
        [name for name in table.columns if name not in join_keys]
        if how in ("left", "inner")
        else []
    )
    output_cols = [*rows.columns, *lookup_cols]

    if may_broadcast and is_broadcastable(table):
        table = broadcast_if_tiny(table)
    elif hot_keys := detect_hot_keys(like, join_keys[0]):
        salt = pmod(xxhash64(rows.columns[0]), col(SALT_BUCKETS_COLUMN)).cast("int")
        all_salts = explode(sequence(lit(0), col(SALT_BUCKETS_COLUMN) - 1))
        rows = (
            with_salt_buckets(rows, join_keys[0], hot_keys)
            .withColumn(_SALT_COLUMN, salt)
            .drop(SALT_BUCKETS_COLUMN)
        )
        table = (
            with_salt_buckets(table, join_keys[0], hot_keys)
            .withColumn(_SALT_COLUMN, all_salts)
            .drop(SALT_BUCKETS_COLUMN)
        )
        join_keys.append(_SALT_COLUMN)
    return rows.join(
        table if may_broadcast else table.hint("merge"), join_keys, how
    ).select(*output_cols)


def lookup_ignoring_duplicates(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` on source rows that may contain duplicates, when the duplicates need not be preserved.

    A few duplicates are not worth a shuffle. But duplicates share a salt, so heavily duplicated input is
    deduplicated first.
    """
    first_key = on if isinstance(on, str) else on[0]
    like = rows if like is None else like
    needs_salt = (
        not is_broadcastable(rows)
        and not is_broadcastable(table)
        and detect_hot_keys(like, first_key)
    )
    needs_dedup = needs_salt and detect_hot_keys(like, rows.columns[0])
    return lookup(rows.distinct() if needs_dedup else rows, table, on, how, like=like)


def filter_to_key_range(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the min/max key range of a cheap-to-compute ``keys_df``, allowing predicate pushdown."""
    return table.filter(col(key).between(*keys_df.agg(F.min(key), F.max(key)).first()))


def prefilter_for_join(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows of a large table that cannot match a cheap-to-compute ``keys_df``, before a join shuffles them.

    The key range is pushed down to the file scan. If the keys can be broadcast, a semi join keeps only the matches.
    """
    table = filter_to_key_range(table, keys_df, key)
    keys = keys_df.select(key)
    return (
        table.join(broadcast_if_tiny(keys), key, "left_semi").select(*table.columns)
        if is_broadcastable(keys)
        else table
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_tiny(rows: DataFrame) -> bool:
    return _estimated_bytes(rows) <= int(
        rows.sparkSession.conf.get(TINY_TABLE_CONF, str(_TINY_TABLE_BYTES))
    )


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, dict[object, int]]:
    num_partitions = shuffle_partitions(rows.sparkSession)
    row_count = rows.count()
    hot_keys: dict[str, dict[object, int]] = {key: {} for key in keys}
    if row_count == 0:
        return hot_keys
    samples_per_partition = min(row_count / num_partitions, _SAMPLED_ROWS_PER_PARTITION)
    sample = rows.select(*keys).sample(
        min(1.0, samples_per_partition * num_partitions / row_count), seed=0
    )
    exploded_keys = explode_rows(
        {
            _HOT_KEY_COLUMN: lit(key),
            **{name: when(lit(name == key), col(name)) for name in keys},
        }
        for key in keys
    )
    counts = (
        sample.select(exploded_keys)
        .groupBy(_HOT_KEY_COLUMN, *keys)
        .agg(count("*").alias(SALT_BUCKETS_COLUMN))
    )
    for row in counts.filter(
        col(SALT_BUCKETS_COLUMN)
        > max(1, samples_per_partition * _HOT_SHARE_OF_PARTITION)
    ).collect():
        hot_keys[row[_HOT_KEY_COLUMN]][row[row[_HOT_KEY_COLUMN]]] = math.ceil(
            row[SALT_BUCKETS_COLUMN]
            / samples_per_partition
            * _SALT_BUCKETS_PER_PARTITION
        )
    return hot_keys
