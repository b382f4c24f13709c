"""Ranking, group totals and modes over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, rank, row_number

from tillhouse.functions.values import ColumnOrName


def rank_within_group(measure: str, *group_cols: str) -> Column:
    """Rank rows within each group by descending ``measure``. Ties share a rank and leave a gap after it."""
    return rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure)))


def sum_within_group(measure: str, *group_cols: str) -> Column:
    """Return the group total on every row. Intended for small groups, such as a code list or a catalogue."""
    return F.sum(measure).over(Window.partitionBy(*group_cols))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark applies the limit in every task before the shuffle, so group size does not matter.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def mode_per_group(df: DataFrame, by: str, value: str, seen_at: str) -> DataFrame:
    """Return the most frequent ``value`` per ``by``. Break ties by latest ``seen_at``, then lowest value, nulls last."""
    counts = df.groupBy(by, value).agg(
        count("*").alias("_times"), F.max(seen_at).alias("_last_seen")
    )
    order_by = [desc("_times"), desc("_last_seen"), asc_nulls_last(value)]
    return top_n_per_group(counts, [by], order_by, 1).select(by, value)
