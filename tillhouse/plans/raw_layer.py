"""Ingest an extract, usually CSV files, into the raw layer as typed Parquet and profile the result."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.frames import explode_rows, union_all
from tillhouse.sources.extract import read_extract
from tillhouse.sources.schemas import SOURCES
from tillhouse.sources.storage import is_same_location, write_tables
from tillhouse.sources.views import register_views


def load_raw_layer(spark: SparkSession, source_dir: str, raw_dir: str) -> DataFrame:
    """Write all twelve sources with their declared schemas, register them as views, and return their profile.

    Rows are loaded as is, including duplicates. A missing source fails the load before anything is written;
    a type mismatch fails it when the value is read. The raw layer can itself be used as a source directory,
    and is much faster to read than CSV.
    """
    raw_tables = copy_sources(spark, source_dir, raw_dir, SOURCES)
    register_views(raw_tables)
    return union_all(profile_table(name, df) for name, df in raw_tables.items())


def copy_sources(
    spark: SparkSession, source_dir: str, target_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Copy the named source tables to ``target_dir`` as Parquet."""
    if is_same_location(spark, source_dir, target_dir):
        raise ValueError(f"Copying the sources to {target_dir} would overwrite them")
    extract = read_extract(spark, source_dir)
    return write_tables(
        spark, {name: extract[name] for name in table_names}, target_dir
    )


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and, for strings, total character length in a single pass."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    totals = df.agg(
        count("*").alias("rows"),
        *(count(name).alias(f"filled_{name}") for name in df.columns),
        *(
            zero_if_null(F.sum(length(name))).alias(f"length_{name}")
            for name in string_cols
        ),
    )
    return totals.select(
        explode_rows(
            {
                "table_name": lit(table_name),
                "column_name": lit(name),
                "row_count": "rows",
                "null_count": col("rows") - col(f"filled_{name}"),
                "text_length": (
                    f"length_{name}"
                    if name in string_cols
                    else lit(None).cast("bigint")
                ),
            }
            for name in df.columns
        )
    )
