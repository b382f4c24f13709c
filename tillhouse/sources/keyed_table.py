"""Merge-on-read upserts for plain Parquet tables."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.frames import literal_table
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import filter_to_key_range, shuffle_partitions
from tillhouse.sources.storage import (
    children,
    delete_materialized,
    materialize,
    read_text,
    write_text_atomically,
)

_BATCH, _PART = "_batch", "part"
_ROWS_PER_TASK = 2_000_000


class _PartitionDelta(NamedTuple):
    """One batch's write to one partition, with an upper bound on its row count."""

    batch: str
    rows: int


class KeyedTable:
    """A merge-on-read table with one row per key, written in named batches by a single writer.

    Each batch adds one delta to every partition it touches, and commits by writing a manifest of all active deltas
    to ``commits``. An interrupted write therefore leaves the previous snapshot readable. Reads take each key's row
    from its latest delta. Once a partition has ``merge_at`` deltas of similar size, they are compacted, so a row is
    rewritten only a logarithmic number of times. A batch never reads or writes unaffected partitions.

    Batch names must sort lexicographically in write order.

    Args:
        partition_by: A date or numeric SQL expression over the key columns. Defaults to a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str = "0",
        merge_at: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._columns = schema.names
        self._stored_schema = StructType(
            [*schema.fields, StructField(_BATCH, StringType())]
        )
        self._key = list(key)
        self._partition = expr(partition_by).cast("string").alias(_PART)
        self._merge_at = merge_at

    def last_batch(self) -> str | None:
        """Return the name of the latest committed batch, if any."""
        commits = children(self._spark, f"{self._path}/commits")
        return max(
            (name.removesuffix(".json") for name in commits if name.endswith(".json")),
            default=None,
        )

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        Args:
            partitions: If given, read only these partitions.
            among: If given, return only rows whose key appears in this materialized DataFrame.
        """
        manifest = self._layers(self.last_batch())
        manifest = (
            manifest
            if partitions is None
            else {part: manifest[part] for part in partitions}
        )
        df = self._scan(manifest)
        if among is not None:
            df = filter_to_key_range(df, among, self._key[0]).join(
                among, self._key, "left_semi"
            )
        return (
            self._latest(df)
            if any(len(deltas) > 1 for deltas in manifest.values())
            else df
        ).select(*self._columns)

    def touched_by(self, batch: str) -> list[str]:
        """Return the partitions that a committed batch wrote to."""
        return [
            part
            for part, deltas in self._layers(batch).items()
            if deltas[-1].batch == batch
        ]

    def upsert(self, batch: str, df: DataFrame) -> bool:
        """Upsert ``df``, which must have at most one row per key. A replayed batch is a no-op and returns False."""
        last_batch = self.last_batch()
        if last_batch is not None and batch <= last_batch:
            return False
        changes = materialize(df.select(*self._columns, lit(batch).alias(_BATCH)))
        manifest = self._layers(last_batch)
        to_compact = {}
        for part, row_count in changes.groupBy(self._partition).count().collect():
            retained, to_compact[part] = self._divide(manifest.get(part, []), row_count)
            manifest[part] = [
                *retained,
                _PartitionDelta(
                    batch, row_count + sum(delta.rows for delta in to_compact[part])
                ),
            ]

        output_df = (
            self._latest(changes.unionByName(self._scan(to_compact)))
            if any(to_compact.values())
            else changes
        )
        num_tasks = (
            len(to_compact)
            + sum(manifest[part][-1].rows for part in to_compact) // _ROWS_PER_TASK
        )
        (
            output_df.select(*self._columns, lit(batch).alias(_BATCH), self._partition)
            .repartitionByRange(
                min(max(num_tasks, 1), shuffle_partitions(self._spark)),
                _PART,
                *self._key,
            )
            .sortWithinPartitions(_PART, *self._key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "STATIC")
            .partitionBy(_PART)
            .parquet(f"{self._path}/batches/{batch}")
        )
        write_text_atomically(
            self._spark, f"{self._path}/commits/{batch}.json", json.dumps(manifest)
        )
        delete_materialized(changes)
        return True

    def superseded(self) -> list[str]:
        """Return the directories of batches fully compacted into later ones. These are safe to archive."""
        last_batch = self.last_batch()
        batches_dir = f"{self._path}/batches"
        active_batches = {
            delta.batch
            for deltas in self._layers(last_batch).values()
            for delta in deltas
        }
        older_batches = [
            batch
            for batch in children(self._spark, batches_dir)
            if last_batch is not None and batch < last_batch
        ]
        return [
            f"{batches_dir}/{batch}"
            for batch in older_batches
            if batch not in active_batches
        ]

    def _divide(
        self, deltas: list[_PartitionDelta], row_count: int
    ) -> tuple[list[_PartitionDelta], list[_PartitionDelta]]:
        """Split deltas into older ones to retain and recent ones to compact with a new delta of ``row_count`` rows."""
        tier, start = int(math.log(row_count, self._merge_at)), len(deltas)
        while start and int(math.log(deltas[start - 1].rows, self._merge_at)) <= tier:
            start -= 1
        if len(deltas) - start + 1 < self._merge_at:
            return deltas, []
        retained, to_compact = self._divide(
            deltas[:start], row_count + sum(delta.rows for delta in deltas[start:])
        )
        return retained, to_compact + deltas[start:]

    def _layers(self, batch: str | None) -> dict[str, list[_PartitionDelta]]:
        """Load a batch's manifest: each partition's active deltas, oldest first."""
        manifest = (
            {}
            if batch is None
            else json.loads(
                read_text(self._spark, f"{self._path}/commits/{batch}.json")
            )
        )
        return {
            part: [_PartitionDelta(*delta) for delta in deltas]
            for part, deltas in manifest.items()
        }

    def _scan(self, manifest: Mapping[str, Sequence[_PartitionDelta]]) -> DataFrame:
        paths = [
            f"{self._path}/batches/{delta.batch}/{_PART}={part}"
            for part in manifest
            for delta in manifest[part]
        ]
        if not paths:
            return literal_table(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, self._key, [desc(_BATCH)], 1)
