"""Read and write RFC 4180 CSV: UTF-8, a header row, quotes escaped by doubling, and empty fields for null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    inline,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.sources.storage import run_concurrently

# By default, Spark escapes with a backslash, drops NUL characters inside quotes and trims whitespace on write.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_STRICT = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}

# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel is a Unicode noncharacter.
_NULL_SENTINEL = chr(0xFFFF)

# Enough decimal places for every digit of the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    schema: StructType,
    *,
    keep_empty_text: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a value that is invalid for its type.

    In files with CRLF line endings, Spark also normalizes CRLF inside string values to LF.

    Args:
        reader: ``spark.read`` or ``spark.readStream``.
        keep_empty_text: Read ``""`` as an empty string instead of null.
        line_breaks: Whether strings may contain line breaks. A multiline file is not splittable and is read by one task.
    """
    raw_df = (
        reader.schema(_to_read_schema(schema))
        .options(**_DIALECT, **_STRICT, enforceSchema=False)
        .option(
            "multiLine",
            line_breaks
            and any(isinstance(field.dataType, StringType) for field in schema),
        )
        .option("nullValue", _NULL_SENTINEL if keep_empty_text else "")
        .csv(path)
    )
    return _parse_typed_columns(raw_df, schema)


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the raw CSV records in the ``record`` column with the same strict validation as ``read_csv``."""
    options = {**_DIALECT, **_STRICT, "header": "false"}
    parsed_record = from_csv("record", _to_read_schema(schema).simpleString(), options)
    return _parse_typed_columns(records_df.select(inline(array(parsed_record))), schema)


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_DIALECT).csv(path).columns


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table that has no declared schema. Schema inference requires an extra pass over the data."""
    return spark.read.options(**_DIALECT, inferSchema=True, multiLine=True).csv(path)


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write a directory of CSV files and return the number of rows written."""
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    observation = Observation()
    formatted_df = rows.withColumns(
        {name: _format_plain_number(f"`{name}`") for name in double_cols}
    )
    writer = (
        formatted_df.observe(observation, count("*").alias("rows"))
        .write.mode(mode)
        .options(**_DIALECT)
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(path)
    return observation.get["rows"]


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write each table to ``folder`` as ``NAME.csv``, overwriting any previous export, and return the row counts."""
    return run_concurrently(
        spark,
        lambda name: write_csv(tables[name], f"{folder}/{name}.csv", "overwrite"),
        tables,
    )


def _to_read_schema(schema: StructType) -> StructType:
    """Replace types that have a custom parser with StringType."""
    fields = [
        (
            StructField(field.name, StringType())
            if type(field.dataType) in _PARSERS
            else field
        )
        for field in schema
    ]
    return StructType(fields)


def _parse_typed_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.withColumns(
        {
            field.name: parser(field)
            for field in schema
            if (parser := _PARSERS.get(type(field.dataType)))
        }
    )


def _parse_decimal(field: StructField) -> Column:
    """Parse a decimal strictly. The CSV reader would parse 1,5 as 15 and silently drop a third decimal place."""
    integer_digits = field.dataType.precision - field.dataType.scale
    scale = field.dataType.scale
    return _cast_or_fail(
        field,
        col(field.name).rlike(
            rf"\A[+-]?0*\d{{1,{integer_digits}}}(\.\d{{0,{scale}}}0*)?\z"
        ),
    )


def _parse_timestamp_ntz(field: StructField) -> Column:
    """Parse with a cast, several times faster than the CSV reader. The regex rejects time zones and partial times."""
    return _cast_or_fail(
        field, col(field.name).rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    )


def _cast_or_fail(field: StructField, is_well_formed: Column) -> Column:
    raw_value = col(field.name)
    cast_error = raise_error(
        concat(
            lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
            raw_value,
        )
    )
    return coalesce(
        when(is_well_formed, raw_value.try_cast(field.dataType)),
        when(raw_value.isNotNull(), cast_error),
    )


_PARSERS = {DecimalType: _parse_decimal, TimestampNTZType: _parse_timestamp_ntz}


def _format_plain_number(name: str) -> Column:
    string_value = col(name).cast("string")
    decimal_notation = call_function(
        "format_number", col(name), lit(_PLAIN_NUMBER_FORMAT)
    )
    return when(string_value.contains("E"), decimal_notation).otherwise(string_value)
