"""Deduplication and distinct counts for extracts that contain duplicate rows.

Heavily duplicated rows are partially aggregated before the shuffle, so each task emits only one copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, min_by, when

from tillhouse.functions.bitsets import bit_mask, members, word_index
from tillhouse.functions.numbers import max_columns
from tillhouse.operators.skew import detect_hot_keys


def deduplicate(df: DataFrame, string_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on the first column, assuming that rows with the same value in it are identical.

    ``distinct`` would prevent column pruning, and ``dropDuplicates`` shuffles two fields per column.
    Pass the ``string_cols`` used downstream: they become grouping keys, because aggregating a string forces a sort.
    """
    id_col, *other_cols = (name for name in df.columns if name not in string_cols)
    return (
        df.groupBy(id_col, *string_cols).agg(*max_columns(*other_cols))
        if other_cols
        else df.distinct()
    )


def deduplicate_within_key(
    df: DataFrame,
    key: str,
    string_cols: Sequence[str] = (),
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, sharing one shuffle with a downstream join or aggregation on ``key`` unless the key is skewed."""
    if detect_hot_keys(df if like is None else like, key):
        return deduplicate(df, string_cols)
    return deduplicate(df.repartition(key), [key, *string_cols])


def first_row_per_key(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return the row with the lowest id (the first column) per ``key``. ``flag_col`` marks keys with multiple ids."""
    id_col, *other_cols = df.columns
    return df.groupBy(key).agg(
        F.min(id_col).alias(id_col),
        *(min_by(name, id_col).alias(name) for name in other_cols if name != key),
        (F.min(id_col) < F.max(id_col)).alias(flag_col),
    )


def count_distinct_ids(
    df: DataFrame, group_cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the exact count of distinct ids (the integer first column) per group for each named condition.

    Each range of 64 consecutive ids is packed into one bitmap word. When ids are clustered within files,
    as is usual for an extract, the shuffle is up to 64 times smaller than that of ``count_distinct``;
    otherwise it has the same number of rows.
    """
    id_col = df.columns[0]
    mask = bit_mask(id_col)
    bitmaps = df.groupBy(*group_cols, word_index(id_col)).agg(
        *(
            bit_or(when(condition, mask)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return bitmaps.groupBy(*group_cols).agg(
        *(members(name).alias(name) for name in conditions)
    )
