"""The source extract: the twelve raw source tables and the business settings that apply to them."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, IntegralType, StructType

from tillhouse.config import Settings
from tillhouse.functions.values import translate
from tillhouse.operators.skew import register_profile_keys
from tillhouse.sources.csv_files import (
    read_csv_with_inferred_schema,
    read_csv,
    read_header,
)
from tillhouse.sources.large_csv import read_csv_in_parallel
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.schemas import SOURCES, SchemaMismatch, TableSpec
from tillhouse.sources.storage import (
    children,
    exists,
    get_modification_time,
    read_parquet_schema,
    run_concurrently,
)

_ALTERNATE_FILE_NAMES = {"customer_account": ["customer.csv"]}

# Columns used as shuffle keys, in addition to primary and foreign keys.
_EXTRA_KEY_COLUMNS = {"web_session": ["started_at"]}


class Extract(LazyTables):
    """A lazy mapping of source table names to DataFrames.

    IDs are unique in master tables. Transaction tables may contain duplicates, and rows sharing an ID are identical.
    Nothing else is assumed: expect unknown codes, orphaned foreign keys, and invalid amounts and timestamps.

    Args:
        load_table: Returns the named table with its declared schema. Pass ``spark.table`` to read from a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        settings: Settings | None = None,
    ):
        super().__init__(SOURCES, load_table)
        self.spark = spark
        self.settings = settings or Settings.from_session(spark)
        self._derived: dict[Callable[[Extract], DataFrame], LazyTables] = {}

    def derived(self, builder: Callable[[Extract], DataFrame]) -> DataFrame:
        """Return a memoized table derived from this extract. It is built only once, even across concurrent jobs."""
        name = builder.__name__
        return self._derived.setdefault(
            builder, LazyTables([name], lambda _: builder(self))
        )[name]

    def replacing(self, **overrides: DataFrame) -> Extract:
        """Return a copy of this extract with the given tables replaced."""
        return Extract(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            self.settings,
        )

    def open_all(self) -> None:
        """Open every table up front, so that a long job fails fast if one is missing."""
        run_concurrently(self.spark, lambda name: self[name], self)


def read_extract(
    spark: SparkSession, source_dir: str, settings: Settings | None = None
) -> Extract:
    """Read a source directory that stores each table as a ``NAME.parquet`` or ``NAME.csv`` file or directory.

    Loading a Parquet table raises ``SchemaMismatch`` if a declared column is missing or has an incompatible
    type in any of its files.
    """
    settings = settings or Settings.from_session(spark)

    def load_table(name: str) -> DataFrame:
        path = resolve_source_path(spark, source_dir, name)
        spec = SOURCES[name]
        if path.endswith(".csv"):
            df = _fill_missing_columns(
                read_csv_in_parallel(
                    spark, path, _resolve_csv_schema(spark, path, spec)
                ),
                spec,
                settings,
            )
        else:
            df = _read_validated_parquet(spark, path, spec)
        return register_profile_keys(
            df, [spec.schema.names[0], *spec.parents, *_EXTRA_KEY_COLUMNS.get(name, ())]
        )

    return Extract(spark, load_table, settings)


def stream_extract(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> Extract:
    """Read each table in a source directory as a stream of its existing and newly arriving files."""
    settings = Settings.from_session(spark)

    def load_table(name: str) -> DataFrame:
        path = resolve_source_path(spark, source_dir, name)
        spec = SOURCES[name]
        reader = _stream_reader(spark, files_per_batch)
        if path.endswith(".csv"):
            return _fill_missing_columns(
                read_csv(
                    reader,
                    _to_glob_pattern(path),
                    _resolve_csv_schema(spark, path, spec),
                ),
                spec,
                settings,
            )
        _read_validated_parquet(spark, path, spec)
        return reader.schema(spec.schema).parquet(_to_glob_pattern(path))

    return Extract(spark, load_table, settings)


def resolve_source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    file_names = [
        f"{name}.parquet",
        f"{name}.csv",
        *_ALTERNATE_FILE_NAMES.get(name, ()),
    ]
    for file_name in file_names:
        if exists(spark, f"{source_dir}/{file_name}"):
            return f"{source_dir}/{file_name}"
    raise FileNotFoundError(f"{source_dir} holds none of {', '.join(file_names)}")


def discover_undeclared_tables(spark: SparkSession, source_dir: str) -> LazyTables:
    """Return a directory's undeclared CSV tables by file name, with inferred schemas. For exploration only."""
    names = [
        name.removesuffix(".csv")
        for name in children(spark, source_dir)
        if name.endswith(".csv")
    ]
    names = [name for name in names if name.isidentifier() and name not in SOURCES]
    return LazyTables(
        names,
        lambda name: read_csv_with_inferred_schema(spark, f"{source_dir}/{name}.csv"),
    )


def _read_validated_parquet(
    spark: SparkSession, path: str, spec: TableSpec
) -> DataFrame:
    """Read a Parquet table and validate its files against the declared schema. Extra columns are allowed.

    Without validation, a missing column would silently be read as nulls. The check reads every file's footer,
    but no rows, and validates one file per distinct schema.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    files = sorted(map(unquote, df.inputFiles()))
    schemas_by_file = run_concurrently(
        spark, lambda file: read_parquet_schema(spark, file), files
    )
    for file in {schema: file for file, schema in schemas_by_file.items()}.values():
        if mismatches := _find_schema_mismatches(
            spark, spec.name, file, get_modification_time(spark, file)
        ):
            raise SchemaMismatch("; ".join(mismatches))
    return df


@lru_cache(maxsize=256)
def _find_schema_mismatches(
    spark: SparkSession, table: str, file: str, version: int
) -> list[str]:
    """Describe declared columns that are missing or incompatible in a file. Cached per file ``version``."""
    spec = SOURCES[table]
    actual = {
        field.name: field.dataType
        for field in spark.read.parquet(file).schema
        if field.name in spec.types
    }
    compatible = {
        name: spec.types[name]
        for name in actual
        if _type_family(actual[name]) == _type_family(spec.schema[name].dataType)
    }
    return spec.differences(
        {name: data_type.simpleString() for name, data_type in actual.items()}
        | compatible
    )


def _type_family(data_type: DataType) -> str:
    """Return the family name shared by types that the Parquet reader can widen or reinterpret as one another."""
    return (
        "integer"
        if isinstance(data_type, IntegralType)
        else data_type.typeName().removesuffix("_ntz")
    )


def _resolve_csv_schema(spark: SparkSession, path: str, spec: TableSpec) -> StructType:
    missing = (
        set(spec.omissible) - set(read_header(spark, path)) if spec.omissible else set()
    )
    return StructType([field for field in spec.schema if field.name not in missing])


def _fill_missing_columns(
    df: DataFrame, spec: TableSpec, settings: Settings
) -> DataFrame:
    """Add defaults for optional columns missing from a CSV extract and conform it to the declared schema."""
    missing = [name for name in spec.omissible if name not in df.columns]
    defaults = {
        name: _shipping_tariff(df, settings) if name == "shipping_tariff" else lit(None)
        for name in missing
    }
    return spec.conform(df.withColumns(defaults))


def _shipping_tariff(provinces: DataFrame, settings: Settings) -> Column:
    fees = {tariff.province_id: tariff.fee for tariff in settings.tariffs}
    if unmatched := provinces.filter(~col("province_id").isin(list(fees))).first():
        raise SchemaMismatch(
            f"Neither the extract nor the settings have a tariff for province {unmatched.province_id}"
        )
    return translate("province_id", fees) if fees else lit(None)


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that includes old files. By default, Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob so that a single file can be streamed. A plain path would have to be a directory."""
    parent_dir, _, file_name = path.rpartition("/")
    table, _, extension = file_name.rpartition(".")
    return f"{parent_dir}/{{{table}}}.{extension}"
