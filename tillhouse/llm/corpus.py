"""Shared corpus helpers for reading documents, assigning unique keys and computing cumulative offsets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillhouse.functions.values import ColumnOrName, column, bigint_array_lit
from tillhouse.sources.storage import delete_materialized, materialize, table_path

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANGE_COLUMN = "_range"
# The lower 33 bits of a monotonically increasing id hold the row index within its partition.
_ROWS_PER_PARTITION = 1 << 33


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(text).cast("string")), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Used directly in a lambda, it would be recomputed per element."""
    return transform(array(value), func)[0]


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a unique, non-null ``key`` that increases with ``doc_id``.

    If all ids are unique and non-null, the key is ``doc_id``. Otherwise the rows are shuffled once, materialized and
    given a surrogate key. In both cases the key is stable across task retries, and the struct prevents name collisions
    between document columns and operator columns.
    """
    rows = docs.select(struct("*").alias("row"))
    invalid_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(col("doc_id").isNull() | (col("count") > 1))
    )
    if invalid_ids.count() == 0:
        return rows.select(col("row.doc_id").cast("bigint").alias("key"), "row")

    # Identical rows need no tie-breaker. The input partition id spreads heavily duplicated rows out to limit skew.
    sort_keys = {
        "id": col("row.doc_id"),
        "content": xxhash64(to_json("row")),
        "origin": spark_partition_id(),
    }
    order_by = [asc_nulls_last(name) for name in sort_keys]
    partitioned = (
        rows.withColumns(sort_keys)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    indexed = materialize(
        partitioned.select(
            "row", spark_partition_id().alias(_RANGE_COLUMN), row_index.alias("place")
        )
    )
    range_offsets = bigint_array_lit(_compute_range_offsets(indexed, lit(1)))
    return indexed.select(
        (range_offsets[col(_RANGE_COLUMN)] + col("place")).alias("key"), "row"
    )


def with_offsets(df: DataFrame, amount: Column, *order_by: ColumnOrName) -> DataFrame:
    """Return a materialized copy with an ``offset`` column holding the sum of ``amount`` over all preceding rows.

    ``order_by`` must have no ties. Rows are split into similarly sized range partitions, each summed by its own task,
    so skewed column values cannot overload a task. Only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    range_offsets = _compute_range_offsets(partitioned, amount)

    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        bigint_array_lit(range_offsets)[col(_RANGE_COLUMN)]
        + F.sum(amount).over(window)
        - amount
    )
    result = materialize(
        partitioned.repartitionById(len(range_offsets), _RANGE_COLUMN)
        .withColumn("offset", offset)
        .drop(_RANGE_COLUMN)
    )
    delete_materialized(partitioned)
    return result


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_range_offsets(partitioned: DataFrame, amount: Column) -> list[int]:
    """Return each range partition's starting offset: the sum of ``amount`` over all preceding partitions."""
    totals = dict(partitioned.groupBy(_RANGE_COLUMN).agg(F.sum(amount)).collect())
    return list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
