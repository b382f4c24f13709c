"""Surrogate keys and unknown members."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.codes import UNKNOWN_KEY
from tillhouse.operators.frames import literal_table
from tillhouse.operators.skew import lookup, shuffle_partitions

_RANGE_COLUMN = "_range"


def with_dense_key(
    df: DataFrame, natural_key: str, surrogate_key: str, num_ranges: int | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys from 1, ordered by the unique, non-null, numeric ``natural_key``.

    Rows are range-partitioned into ``num_ranges`` similarly sized ranges, by default one per shuffle partition.
    Each range is numbered in its own task and offset by the row count of the preceding ranges. The boundaries
    and offsets are literals in the plan, so task retries produce the same keys.
    """
    num_ranges = num_ranges or shuffle_partitions(df.sparkSession)
    if num_ranges == 1:
        return df.withColumn(
            surrogate_key,
            F.row_number().over(Window.orderBy(natural_key)).cast("bigint"),
        )

    quantiles = df.approxQuantile(
        natural_key,
        [index / num_ranges for index in range(1, num_ranges)],
        0.25 / num_ranges,
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=natural_key, outputCol=_RANGE_COLUMN
    ).transform(df)
    with_range_id_df = bucketed_df.withColumn(
        _RANGE_COLUMN, col(_RANGE_COLUMN).cast("int")
    )
    range_counts = dict(with_range_id_df.groupBy(_RANGE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (range_counts.get(index, 0) for index in range(num_ranges)), initial=0
        )
    )

    range_offset = lit(offsets)[col(_RANGE_COLUMN)].cast("bigint")
    row_number = F.row_number().over(
        Window.partitionBy(_RANGE_COLUMN).orderBy(natural_key)
    )
    return (
        with_range_id_df.repartitionById(num_ranges, _RANGE_COLUMN)
        .withColumn(surrogate_key, range_offset + row_number)
        .drop(_RANGE_COLUMN)
    )


def with_unknown_member(
    dimension_df: DataFrame, surrogate_key: str, **values: Any
) -> DataFrame:
    """Append the unknown member row that unmatched facts reference. Columns not in ``values`` are null."""
    values = {surrogate_key: UNKNOWN_KEY, **values}
    unknown_row = [values.get(name) for name in dimension_df.columns]
    return dimension_df.unionByName(
        literal_table(dimension_df.sparkSession, [unknown_row], dimension_df.schema)
    )


def with_surrogate_key(
    df: DataFrame,
    dimension_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    *,
    required: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Look up a dimension's surrogate key. Drop unmatched rows if ``required``; otherwise assign the unknown key."""
    key_mapping_df = dimension_df.select(natural_key, surrogate_key).filter(
        col(surrogate_key) != UNKNOWN_KEY
    )
    if required:
        return lookup(df, key_mapping_df, natural_key, "inner", like=like)
    return lookup(df, key_mapping_df, natural_key, like=like).fillna(
        {surrogate_key: UNKNOWN_KEY}
    )
