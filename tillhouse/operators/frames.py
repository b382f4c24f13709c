"""Helpers for creating small literal tables and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, desc, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.numbers import max_columns
from tillhouse.functions.values import ColumnOrName, alias_columns


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, it has a known size and starts no Python worker."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    literal_rows = array(*(struct(*map(lit, row)) for row in rows)).cast(
        ArrayType(row_type)
    )
    return spark.range(0, 1, numPartitions=1).select(inline(literal_rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(
    dfs: Iterable[DataFrame], join_keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join any number of DataFrames in one shuffle. Each must be unique on ``join_keys``."""
    unioned_df = union_all(dfs)
    return unioned_df.groupBy(*join_keys).agg(
        *max_columns(*(name for name in unioned_df.columns if name not in join_keys))
    )


def join_copartitioned(
    join_key: str, first_df: DataFrame, *other_dfs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join DataFrames that have each just been aggregated by ``join_key``.

    The inputs are co-partitioned and have no hot keys, so a sort-merge join needs no extra shuffle. A broadcast
    would save no shuffle, and the merge hint prevents one regardless of the planner's size estimates.
    """
    return reduce(
        lambda left, right: left.join(right.hint("merge"), join_key, how),
        other_dfs,
        first_df,
    )


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a ``select`` generator that explodes each input row into one row per name-to-column mapping."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def sort_by_columns(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort by the named columns. Prefix a name with ``-`` for descending order."""
    return (
        df.orderBy(
            *(desc(name[1:]) if name.startswith("-") else name for name in sort_cols)
        )
        if sort_cols
        else df
    )
