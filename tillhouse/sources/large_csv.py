"""Parallel reads of large CSV files, including files with multiline quoted fields.

Spark can split a CSV file only when each line is one record. Whether a line starts a record depends on the number
of preceding quotes, so quotes are first counted per split. Each split can then be processed independently.
"""

from __future__ import annotations

import csv
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import lookup
from tillhouse.sources.csv_files import parse_records, read_csv
from tillhouse.sources.schemas import SchemaMismatch
from tillhouse.sources.storage import (
    max_partition_bytes,
    delete_materialized,
    materialize,
    total_bytes,
)


class _FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def read_csv_in_parallel(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the same rows as ``read_csv``, splitting files above the maximum partition size across tasks."""
    max_bytes = max_partition_bytes(spark)
    files = _list_files(spark, path) if total_bytes(spark, path) > max_bytes else []
    large_files = tuple(file for file in files if file.size > max_bytes)
    if not large_files:
        return read_csv(spark.read, path, schema)

    multiline_paths = _find_multiline_files(spark, large_files)
    small_paths = [file.path for file in files if file.size <= max_bytes]
    splittable_paths = [
        file.path for file in large_files if file.path not in multiline_paths
    ]
    dfs = [read_csv(spark.read, small_paths, schema)] if small_paths else []
    dfs += (
        [read_csv(spark.read, splittable_paths, schema, line_breaks=False)]
        if splittable_paths
        else []
    )
    dfs += (
        [parse_records(_read_records(spark, sorted(multiline_paths), schema), schema)]
        if multiline_paths
        else []
    )
    return union_all(dfs)


def _list_files(spark: SparkSession, path: str) -> list[_FileInfo]:
    files_df = spark.read.format("binaryFile").load(path)
    metadata = files_df.select(
        "_metadata.file_path", "length", unix_micros("modificationTime")
    ).collect()
    return sorted(
        _FileInfo(unquote(uri), size, modified) for uri, size, modified in metadata
    )


@lru_cache(maxsize=64)
def _find_multiline_files(
    spark: SparkSession, files: tuple[_FileInfo, ...]
) -> set[str]:
    """Return the paths of files with multiline fields. Cached to avoid rescanning unchanged files."""
    lines = spark.read.text([file.path for file in files])
    uris = (
        lines.filter(_has_odd_quote_count())
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    return {unquote(uri) for (uri,) in uris}


def _read_records(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Return one row per raw CSV ``record``, excluding headers. Only lines of multiline records are regrouped."""
    lines = _group_lines_by_record(spark, paths)
    for (header,) in lines.filter("is_header").select("value").distinct().collect():
        if next(csv.reader([header.lower()])) != schema.names:
            raise SchemaMismatch(
                f"Expected the columns {','.join(schema.names)} but found {header.strip()}"
            )

    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    reassembled = (
        lines.dropna(subset="group")
        .groupBy("file", "group")
        .agg(array_join(sorted_lines["value"], "\n"))
    )
    raw_records = (
        lines.filter(isnull("group") & ~col("is_header"))
        .select("value")
        .union(reassembled.drop("file", "group"))
    )
    value = col("value")
    record = when(
        value.endswith("\r"), regexp_replace(value, r"\r(?=\n|\z)", "")
    ).otherwise(value)
    return raw_records.select(record.alias("record")).filter(trim("record") != "")


def _group_lines_by_record(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Materialize the files' lines with a ``group`` ID per multiline record, or null for single-line records."""
    position_cols = alias_columns(
        line=monotonically_increasing_id(),
        split="_metadata.file_block_start",
        file="_metadata.file_path",
    )
    text_df = spark.read.text(paths, lineSep="\n")
    lines = materialize(
        text_df.select(
            *position_cols, "value", _has_odd_quote_count().cast("int").alias("toggle")
        )
    )
    splits = materialize(
        lines.groupBy("split", "file")
        .agg(*alias_columns(toggles=F.sum("toggle"), first_line=F.min("line")))
        .withColumn(
            "toggles",
            F.sum("toggles").over(Window.partitionBy("file").orderBy("split"))
            - col("toggles"),
        )
    )

    # A line starts inside a quoted field if an odd number of preceding lines have an odd quote count.
    split_window = Window.partitionBy("split", "file").orderBy("line")
    prior_toggles = col("toggles") + F.sum("toggle").over(split_window) - col("toggle")
    group = when(
        (prior_toggles % 2 == 1) | (col("toggle") == 1), shiftright(prior_toggles, 1)
    )
    is_header = (col("split") == 0) & (col("line") == col("first_line"))
    joined = lookup(lines, splits, ["split", "file"], "inner")
    grouped = materialize(
        joined.select(
            "file",
            "split",
            "line",
            "value",
            *alias_columns(group=group, is_header=is_header),
        )
    )
    delete_materialized(lines, splits)
    return grouped


def _has_odd_quote_count() -> Column:
    """Return whether a line has an odd number of quotes, meaning it opens or closes a multiline field."""
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2 == 1
