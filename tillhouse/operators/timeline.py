"""As-of and interval joins that avoid a Cartesian product within each key.

A range join on a customer compares every pair of that customer's rows. These operators instead union both inputs
into one sorted timeline per key and carry values forward with a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import epoch_micros, epoch_seconds
from tillhouse.functions.numbers import max_columns
from tillhouse.functions.values import (
    ColumnOrName,
    count_at_most,
    holds,
    alias_columns,
    bigint_array_lit,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import (
    SALT_BUCKETS_COLUMN,
    register_key_lineage,
    detect_hot_keys,
    is_broadcastable,
    lookup,
    lookup_ignoring_duplicates,
    shuffle_partitions,
    with_salt_buckets,
)
from tillhouse.sources.storage import materialize

_IS_PROBE_COLUMN = "_is_probe"
_MOMENT = "_moment"
_SLICE = "_slice"
_SALT = "_salt"
_SLICES_PER_PARTITION, _SAMPLES_PER_SLICE = 16, 4

# Each cut point starts three slices: events at that timestamp, probes at that timestamp, and rows before the next cut.
_EVENTS_AT_CUT, _PROBES_AT_CUT, _AFTER_CUT = range(3)

# Blocks of 2**39 seconds are longer than any span between the years 1 and 9999.
_MAX_BLOCK_LEVEL = 38


def asof_join_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    *,
    like: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """As-of join each probe to the maximum of each value among its key's events at or before its timestamp.

    To get the latest event, pass it as a single struct whose leading fields are its timestamp and tie-breaker.
    The timeline of a hot key is range-partitioned into slices of similar size, which are scanned in parallel.

    Args:
        probes: The left side, with the join ``keys`` and the timestamp ``at``. All rows are returned.
        events: The right side, with ``keys``, ``at`` and the value columns. A null key or timestamp never matches.
        like: Cheap-to-compute DataFrames to sample for skew in the first key. Defaults to the two inputs.
    """
    value_cols = [name for name in events.columns if name not in (*keys, at)]
    events = events.dropna(subset=[*keys, at])
    timeline = union_all(
        [
            events.withColumn(_IS_PROBE_COLUMN, lit(False)),
            probes.withColumn(_IS_PROBE_COLUMN, lit(True)),
        ]
    )
    hot_keys = detect_hot_keys(
        register_key_lineage(
            timeline, **{keys[0]: [(df, keys[0]) for df in like or (probes, events)]}
        ),
        keys[0],
    )
    if not hot_keys:
        return _scan(timeline, keys, at, value_cols).select(
            *probes.columns, *value_cols
        )

    sliced = _split_hot_timelines(
        with_salt_buckets(timeline, keys[0], hot_keys), keys, at, value_cols
    )
    return _scan(sliced, [*keys, _SLICE, _SALT], at, value_cols).select(
        *probes.columns, *value_cols
    )


def interval_anti_join(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    *,
    like: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Return the probes outside every interval of their key. Bounds are inclusive, and a null end is open-ended."""
    start_events = _interval_start_events(
        intervals, key, start, at, _reach=end, _any_open=isnull(end)
    )
    is_covered = col("_any_open") | (col("_reach") >= col(at))
    return (
        asof_join_max(probes, start_events, [key], at, like=like)
        .filter(~holds(is_covered))
        .select(*probes.columns)
    )


def join_latest_interval(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    *,
    like: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join each probe to the latest-starting interval of its key that contains it.

    Timestamps are whole seconds, bounds are inclusive and a null end is open-ended. The first column of each input
    is its id; probe ids must be unique, and ties on start time go to the highest interval id. Unmatched probes
    are dropped. The result has the probe columns and the interval columns other than key, start and end.

    One as-of join resolves nearly every probe, because the most recently started interval is usually still active.
    A probe falls back to ``_search_blocks`` only if that interval has ended while an earlier one is still active.
    """
    payload_cols = [name for name in intervals.columns if name not in (key, start, end)]
    interval = struct(start, *payload_cols, end)
    intervals = intervals.filter(~holds(col(end) < col(start)))
    start_events = _interval_start_events(
        intervals,
        key,
        start,
        at,
        _last=interval,
        _last_open=when(isnull(end), interval),
        _reach=end,
    )
    latest_has_ended = holds(col("_last")[end] < col(at))
    asof_matches = materialize(
        asof_join_max(probes, start_events, [key], at, like=like).select(
            *probes.columns,
            when(latest_has_ended, col("_last_open"))
            .otherwise(col("_last"))
            .alias("_match"),
            when(latest_has_ended & (col("_reach") >= col(at)), col("_reach")).alias(
                "_reach"
            ),
        )
    )
    closed_intervals = intervals.dropna(subset=[key, start, end]).select(
        *payload_cols, key, start, end
    )
    fallback_matches = _search_blocks(
        asof_matches.filter(isnotnull("_reach")),
        closed_intervals,
        key,
        at,
        start,
        end,
        interval,
    )
    return (
        union_all([asof_matches.filter(isnull("_reach")), fallback_matches])
        .withColumn("_match", greatest("_match", "_found"))
        .filter(isnotnull("_match"))
        .select(
            *probes.columns, *(col("_match")[name].alias(name) for name in payload_cols)
        )
    )


def _split_hot_timelines(
    timeline: DataFrame, keys: Sequence[str], at: str, value_cols: Sequence[str]
) -> DataFrame:
    """Split the timelines of hot keys at timestamp quantiles into slices that can be scanned independently.

    Each slice is seeded with one extra event holding the maximum values of all earlier slices. A very frequent
    timestamp becomes a cut point itself, and its rows are salted. The inputs are computed only once.
    """
    is_hot = col(SALT_BUCKETS_COLUMN) > 1
    timeline = materialize(timeline.withColumn(_MOMENT, when(is_hot, epoch_micros(at))))
    sample_size = (
        shuffle_partitions(timeline.sparkSession)
        * _SLICES_PER_PARTITION
        * _SAMPLES_PER_SLICE
    )
    sample = (
        timeline.select(_MOMENT)
        .dropna()
        .sample(min(1.0, sample_size / max(timeline.count(), 1)), seed=0)
    )
    cut_points = sorted(
        {timestamp for (timestamp,) in sorted(sample.collect())[::_SAMPLES_PER_SLICE]}
    )

    is_at_cut = get(bigint_array_lit(cut_points), col(_SLICE) - 1).eqNullSafe(
        col(_MOMENT)
    )
    slice_offset = (
        when(~is_at_cut, _AFTER_CUT)
        .when(col(_IS_PROBE_COLUMN), _PROBES_AT_CUT)
        .otherwise(_EVENTS_AT_CUT)
    )
    salt = when(
        is_hot & is_at_cut, pmod(F.hash(*timeline.columns), col(SALT_BUCKETS_COLUMN))
    ).otherwise(0)
    timeline = timeline.withColumn(
        _SLICE, when(is_hot, count_at_most(cut_points, col(_MOMENT)))
    )
    timeline = timeline.withColumns(
        {_SLICE: col(_SLICE) * 3 + slice_offset, _SALT: salt}
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_salt = when(
        col(_SLICE) % 3 == _PROBES_AT_CUT, col(SALT_BUCKETS_COLUMN) - 1
    ).otherwise(0)
    seed_events = (
        timeline.filter(is_hot)
        .groupBy(*keys, _SLICE, SALT_BUCKETS_COLUMN)
        .agg(*max_columns(*value_cols))
        .withColumns(
            {name: F.max(name).over(preceding_window) for name in value_cols}
            | {_IS_PROBE_COLUMN: lit(False)}
        )
        .withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    )
    return union_all([timeline, seed_events])


def _interval_start_events(
    intervals: DataFrame, key: str, start: str, at: str, **values: ColumnOrName
) -> DataFrame:
    """Convert each interval start to an event. If start times are skewed, for example by duplicate rows,
    events are pre-aggregated by key and timestamp, because range partitioning cannot separate them.
    """
    events = intervals.select(key, col(start).alias(at), *alias_columns(**values))
    return (
        events.groupBy(key, at).agg(*max_columns(*values))
        if detect_hot_keys(intervals, start)
        else events
    )


def _search_blocks(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    value: Column,
) -> DataFrame:
    """Add ``_found``, the maximum ``value`` among the closed intervals that contain each probe.

    Uses a dyadic decomposition of time into aligned blocks of 1, 2, 4, ... seconds. An interval is covered exactly
    by at most two blocks per level, and a timestamp lies in one block per level. Keeping only the maximum per block
    therefore makes this an equi-join with at most a few dozen matches per probe, however many intervals overlap.
    A probe skips the blocks that extend beyond its ``_reach``, the latest end of any interval that contains it.
    """
    block_keys = [key, "_level", "_block"]

    def block_index(seconds: Column) -> Column:
        return call_function("shiftright", seconds, col("_level"))

    def explode_levels(
        df: DataFrame, start_col: str, end_col: str, max_level: Column
    ) -> DataFrame:
        with_bounds = df.withColumns(
            {"_from": epoch_seconds(start_col), "_until": epoch_seconds(end_col) + 1}
        )
        return with_bounds.withColumn("_level", explode(sequence(lit(0), max_level)))

    first_full_block = block_index(col("_from") - 1) + 1
    stop_block = block_index(col("_until"))
    probe_blocks = materialize(
        explode_levels(probes, at, "_reach", lit(_MAX_BLOCK_LEVEL))
        .withColumn("_block", block_index(col("_from")))
        .filter(col("_block") < stop_block)
        .select(*probes.columns, "_level", "_block")
    )

    candidates = lookup_ignoring_duplicates(
        intervals, probe_blocks.select(key).distinct(), key, "left_semi"
    )
    boundary_blocks = array(
        when(first_full_block % 2 != 0, first_full_block),
        when(stop_block % 2 != 0, stop_block - 1),
    )
    interval_blocks = (
        explode_levels(
            candidates, start, end, ceil(log2(col("_until") - col("_from"))).cast("int")
        )
        .filter(first_full_block < stop_block)
        .withColumn("_block", explode(boundary_blocks))
        .dropna(subset="_block")
    )
    if is_broadcastable(probe_blocks.select(*block_keys)):
        interval_blocks = interval_blocks.join(
            probe_blocks.select(*block_keys), block_keys, "left_semi"
        )
    max_per_block = interval_blocks.groupBy(*block_keys).agg(
        F.max(value).alias("_found")
    )

    # All probes within a very long interval join to the same few large blocks, which become hot keys.
    probe_blocks, max_per_block = (
        df.withColumn("_tile", xxhash64(*block_keys))
        for df in (probe_blocks, max_per_block)
    )
    return (
        lookup(probe_blocks, max_per_block, ["_tile", *block_keys], "inner")
        .groupBy(*probes.columns)
        .agg(*max_columns("_found"))
    )


def _scan(
    timeline: DataFrame,
    partition_cols: Sequence[str],
    at: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the probes with the running maximum of each value. Events sort before probes with the same timestamp."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(at, _IS_PROBE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.withColumns(
        {name: F.max(name).over(running_window) for name in value_cols}
    ).filter(_IS_PROBE_COLUMN)
