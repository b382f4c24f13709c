"""Incremental exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, regexp_replace, sha2, unhex

from tillhouse.functions.values import ColumnOrName, alias_columns
from tillhouse.llm.corpus import SPACE, with_unique_key, sanitize_text
from tillhouse.operators.skew import lookup, shuffle_partitions
from tillhouse.sources.storage import children, delete_materialized, materialize

_BUCKETS_PREFIX = "buckets-"
_ENTRY_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"


def text_digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 of text with each ASCII whitespace run collapsed to one space. Null hashes as empty."""
    # Skip single spaces, which are by far the most common case and need no replacement.
    return unhex(
        sha2(
            regexp_replace(sanitize_text(text), rf"{SPACE}{{2,}}|[\x09-\x0D]", " "), 256
        )
    )


class DigestIndex:
    """A Parquet index that maps each text digest to the document and batch in which it was first seen.

    Files are bucketed and sorted by digest. Each batch is sort-merge joined to the index and its new digests are
    appended, so the index is never shuffled or rewritten, and text is never shuffled for comparison. Adding batches
    concurrently is not supported.

    Args:
        buckets: The bucket count for a new index. Defaults to the number of shuffle partitions and is ignored
            for an existing index.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, buckets: int | None = None
    ) -> None:
        existing = [
            name.removeprefix(_BUCKETS_PREFIX)
            for name in children(spark, index_dir)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        self.buckets = (
            int(existing[0]) if existing else buckets or shuffle_partitions(spark)
        )
        self._spark = spark
        self._path = f"{index_dir}/{_BUCKETS_PREFIX}{self.buckets}"

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add a batch of documents to the index and return the deduplication result for each row.

        Text already indexed by an earlier batch is marked as a duplicate. For new text, exactly one row with the
        smallest ``doc_id`` is kept. The operation is idempotent: adding the same batch under the same name again,
        for example after a failure, leaves the index unchanged and returns the same results.

        Returns:
            ``doc_id``, the ``keep_id`` of the retained row, the ``group_size`` of matching texts in this batch,
            a ``kept`` flag, and the hexadecimal ``text_sha256``.
        """
        results = self._judge(with_unique_key(docs.select("doc_id", "text")), batch)
        return results.select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch as ``add`` does and return the retained rows unchanged."""
        keyed_docs = with_unique_key(docs)
        return keyed_docs.join(
            self._judge(keyed_docs, batch).filter("kept"), "key", "left_semi"
        ).select("row.*")

    def compacted(self, target_dir: str, buckets: int | None = None) -> DigestIndex:
        """Compact the index into a new directory with one file per bucket, optionally changing the bucket count."""
        if children(self._spark, target_dir):
            raise FileExistsError(f"{target_dir} is not empty")
        new_index = DigestIndex(self._spark, target_dir, buckets or self.buckets)
        with new_index.table() as table_name:
            entries = self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._path)
            entries.repartition(new_index.buckets, "digest").write.insertInto(
                table_name
            )
        return new_index

    @contextmanager
    def table(self) -> Iterator[str]:
        """Yield the name of an external table that exposes the bucketing to Spark. Drop it on exit, keeping the files."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _judge(self, keyed_docs: DataFrame, batch: str) -> DataFrame:
        digests = materialize(
            keyed_docs.select(
                "key", "row.doc_id", text_digest("row.text").alias("digest")
            )
        )
        # Materialize the groups, or Spark pushes the anti-join below the aggregation and joins every duplicate.
        aggregations = alias_columns(
            first_key=F.min("key"), first_id=F.min("doc_id"), group_size=count("*")
        )
        distinct_digests = materialize(digests.groupBy("digest").agg(*aggregations))
        groups = distinct_digests.repartition(self.buckets, "digest")
        with self.table() as table_name:
            new_digests = groups.join(
                self._spark.table(table_name).hint("merge"), "digest", "left_anti"
            )
            new_digests.select("digest", "first_id", lit(batch)).write.insertInto(
                table_name
            )
            indexed_groups = materialize(
                groups.join(self._spark.table(table_name).hint("merge"), "digest")
            )
        delete_materialized(distinct_digests)

        is_from_current_batch = (col("batch") == batch) & col("first_id").eqNullSafe(
            col("keep_id")
        )
        is_kept = is_from_current_batch & (col("key") == col("first_key"))
        return lookup(digests, indexed_groups, "digest", "inner").withColumn(
            "kept", is_kept
        )
