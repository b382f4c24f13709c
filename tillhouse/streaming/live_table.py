"""Run a streaming aggregation and upsert its results into a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.extract import Extract, read_extract, stream_extract
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import delete_materialized, materialize

# Defaults, applied only to keys that are not already set on the session.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TableLayout(NamedTuple):
    """The primary key, schema and partitioning of a table."""

    key: Sequence[str]
    ddl: str
    partition_by: str = "0"

    def at(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(
            spark, path, StructType.fromDDL(self.ddl), self.key, self.partition_by
        )


class Rollup(NamedTuple):
    """A second-stage aggregation, run as a batch job because a stream cannot chain aggregations without a watermark.

    ``describe`` enriches the stream's rows from static tables before they are upserted into ``parts``, an intermediate
    table partitioned by day. ``combine`` then re-aggregates each partition affected by a micro-batch into output rows.
    """

    parts: TableLayout
    combine: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame, Extract], DataFrame] = lambda df, _: df

    def take_in(
        self, batch: str, batch_df: DataFrame, static_extract: Extract, path: str
    ) -> DataFrame:
        """Upsert a micro-batch into the intermediate table and return recomputed aggregates for the affected days."""
        intermediate_table = self.parts.at(static_extract.spark, path)
        intermediate_table.upsert(batch, self.describe(batch_df, static_extract))
        return self.combine(
            intermediate_table.read(intermediate_table.touched_by(batch))
        )


@dataclass(frozen=True)
class StreamingTable:
    """A table in ``output_dir/table``, maintained by a streaming query checkpointed in ``output_dir/checkpoint``.

    Each micro-batch upserts its updated aggregates under its batch ID. On restart, Spark replays the uncommitted
    batch, and the write is skipped if it already completed, giving exactly-once results.

    Args:
        updates: Builds the aggregation over the streaming sources, with one row per key.
        present: Transforms the stored rows into the published result.
    """

    updates: Callable[[Extract], DataFrame]
    layout: TableLayout
    rollup: Rollup | None = None
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if omitted."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits a batch's state only when its rows are evaluated, so materialize replayed batches too.
            batch = f"{batch_id:012d}"
            staged_df = materialize(batch_df)
            # Adaptive query execution is disabled in the stream's session, so continue in the caller's session.
            updates_df = spark.read.schema(staged_df.schema).parquet(
                *staged_df.inputFiles()
            )
            if self.rollup:
                updates_df = self.rollup.take_in(
                    batch,
                    updates_df,
                    read_extract(spark, source_dir),
                    f"{output_dir}/parts",
                )
            self._table(spark, output_dir).upsert(batch, updates_df)
            delete_materialized(staged_df)

        writer = (
            self.updates(stream_extract(spark, source_dir, files_per_batch))
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
        )
        with _temporary_session_defaults(spark, _ROCKSDB_STATE_CONF):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str,
        *,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process the files added since the last run and return the updated table."""
        self.start(
            spark, source_dir, output_dir, files_per_batch=files_per_batch
        ).awaitTermination()
        return self.read(spark, output_dir)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream is running."""
        return self.present(self._table(spark, output_dir).read())

    def _table(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        return self.layout.at(spark, f"{output_dir}/table")


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset session config keys. A streaming query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
