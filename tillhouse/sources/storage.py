"""Parquet table I/O and scratch storage on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.values import alias_columns

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8
_PARTITION_COLUMN = "partition_key"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

# Maps each materialized DataFrame to its scratch directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_location(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths resolve to the same fully qualified path."""
    resolved = (_resolve_hadoop_path(spark, path) for path in paths)
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_parquet_schema(spark: SparkSession, file: str) -> str:
    """Read the schema from a Parquet file's footer, in Parquet's own string format."""
    parquet, (_, hadoop_path) = spark._jvm.org.apache.parquet, _resolve_hadoop_path(
        spark, file
    )
    metadata_filter = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    footer = parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path, metadata_filter
    )
    return footer.getFileMetaData().getSchema().toString()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that Spark assigns to one task when reading a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path, then rename it so that readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.unfinished")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename(spark, f"{path}.unfinished", path)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory to write to, and swap it with ``folder`` only if all writes succeed.

    Readers of ``folder`` therefore see either the old or the new version, never a mix of both. The previous
    version remains in the staging directory until the next publish overwrites it.
    """
    staging_dir = f"{folder}.standby"
    backup_dir = f"{folder}.parked"
    if exists(spark, backup_dir):
        _rename(spark, backup_dir, staging_dir if exists(spark, folder) else folder)
    yield staging_dir
    if target_exists := exists(spark, folder):
        _rename(spark, folder, backup_dir)
    _rename(spark, staging_dir, folder)
    if target_exists:
        _rename(spark, backup_dir, staging_dir)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory accessible to all executors. Only that directory is deleted when the application exits."""
    folder = f"{_shared_scratch_root(spark).rstrip('/')}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def store(
    df: DataFrame, folder: str, name: str, partition: Column | None = None
) -> DataFrame:
    """Write ``df`` as the named Parquet table in ``folder``, overwriting any existing table, and read it back.

    An optional ``partition`` expression partitions the files on disk without adding a column to the result.
    """
    writer = (
        df.write
        if partition is None
        else df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        )
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "STATIC").parquet(
        table_path(folder, name)
    )
    return read_table(df.sparkSession, folder, name, df.schema)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(table_path(folder, name))
        .drop(_PARTITION_COLUMN)
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``store``. Lazy tables are also built concurrently."""
    return run_concurrently(
        spark, lambda name: store(tables[name], folder, name), tables
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it is computed only once.

    Unlike a cache, the result survives executor loss and its size is known to the query planner.
    """
    folder = create_scratch_dir(df.sparkSession, "stage")
    materialized_df = store(df, folder, "rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        fs, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple[Any, ...]]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    metrics_by_name = {
        f"measure_{index}": metric for index, metric in enumerate(metrics)
    }
    materialized_df = materialize(
        df.observe(observation, *alias_columns(**metrics_by_name))
    )
    return materialized_df, tuple(observation.get[name] for name in metrics_by_name)


def run_concurrently(
    spark: SparkSession, job: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run one Spark job per name concurrently, so that small jobs use the task slots that large ones leave idle.

    On failure, pending jobs are cancelled and the first error is raised once the running jobs finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return {name: future.result() for name, future in futures.items()}


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir():
        return folder
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tillhouse-')}"


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not rename {path} to {new_path}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
