"""Partition a corpus into shards of bounded size using extendible hashing (Fagin et al., 1979).

Every document has a hash address, and a shard holds the addresses that start with its prefix. Starting from a single
bucket, only buckets over the byte limit are split on their next bit. As a result, shards are evenly mixed, a document
can be located by its id, and adding data splits only the shards that overflow, leaving the others unchanged.

A prefix is encoded as an integer: a leading 1 followed by its bits. The root is 1, and n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from tillhouse.functions.values import ColumnOrName, column, alias_columns
from tillhouse.llm.corpus import with_unique_key, sanitize_text
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
    table_path,
)

# The high bits of an address hash the id. The low bits hash the row key, so that rows sharing an id can be split.
_ID_BITS, _ROW_BITS = 32, 30
_ADDRESS_BITS = _ID_BITS + _ROW_BITS
_SPARE_BITS = 2
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Shards:
    """A sharded corpus.

    Attributes:
        documents: The documents with their ``shard``.
        directory: One row per ``shard``: its ``prefix`` as a bit string, the prefix length ``depth``, its
            ``shard_documents`` and ``shard_bytes``, and whether it is ``oversized``.
    """

    documents: DataFrame
    directory: DataFrame

    def write(self, folder: str) -> Shards:
        """Write the documents as Parquet partitioned by shard, then the shard directory as a completion marker.

        Fails rather than overwriting existing shards in the folder. Returns the shards read back from storage.
        """
        self.documents.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            table_path(folder, "shards")
        )
        self.directory.hint("rebalance").write.parquet(table_path(folder, "directory"))
        spark = self.documents.sparkSession
        documents = spark.read.schema(self.documents.schema).parquet(
            table_path(folder, "shards")
        )
        return Shards(documents, spark.read.parquet(table_path(folder, "directory")))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Shards:
        """Read the shards from a completed ``write``. The corpus must be non-empty."""
        return cls(
            *(
                spark.read.parquet(table_path(folder, name))
                for name in ("shards", "directory")
            )
        )

    def find(self, doc_id: int) -> DataFrame:
        """Return the rows matching ``doc_id``, using the shard directory for partition pruning."""
        prefix_bits = least("depth", lit(_ID_BITS))
        target_prefix = _address_prefix(
            _hash_address(lit(doc_id), lit(doc_id)), prefix_bits
        )
        shards = (
            self.directory.filter(
                _shift_right("shard", col("depth") - prefix_bits) == target_prefix
            )
            .select("shard")
            .collect()
        )
        return self.documents.filter(
            col("shard").isin([shard for (shard,) in shards])
            & (col("doc_id") == doc_id)
        )


def text_size_bytes(text: ColumnOrName) -> Column:
    return octet_length(sanitize_text(text)).cast("bigint")


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20) -> Shards:
    """Assign every row to a shard with at most ``max_bytes`` of UTF-8 text.

    A document larger than the limit gets its own shard, marked ``oversized``. Null texts count as zero bytes, and
    rows with duplicate or null ids are split like any others. Empty buckets do not produce shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    rows = with_unique_key(docs.drop("shard")).withColumn(
        "address", _hash_address(col("row.doc_id"), col("key"))
    )
    entries, (total_bytes,) = materialize_with_metrics(
        rows.select("address", text_size_bytes("row.text").alias("bytes")),
        F.sum("bytes"),
    )

    # The first pass goes slightly deeper than a uniform distribution needs. Buckets still too large get more passes.
    shards_by_depth: dict[int, DataFrame] = {}
    pending = entries
    min_depth = 0
    max_depth = min(
        ((total_bytes or 0) // max_bytes).bit_length() + _SPARE_BITS, _ADDRESS_BITS
    )
    while True:
        buckets, (overflow_count,) = materialize_with_metrics(
            _split_buckets(pending, min_depth, max_depth, max_bytes), count_if("splits")
        )
        shards_by_depth[max_depth] = buckets.filter(~col("splits"))
        if not overflow_count:
            break
        with_slot = entries.withColumn("slot", _address_prefix("address", max_depth))
        pending = lookup(
            with_slot,
            buckets.filter("splits").select(col("shard").alias("slot")),
            "slot",
            "left_semi",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _ADDRESS_BITS)

    assigned = rows.withColumn("shard", lit(None).cast("bigint"))
    for depth, shards in shards_by_depth.items():
        slots = materialize(_expand_directory(shards, depth))
        with_slot, entries_with_slot = (
            df.withColumn("slot", _address_prefix("address", depth))
            for df in (assigned, entries)
        )
        assigned = lookup(with_slot, slots, "slot", like=entries_with_slot).withColumn(
            "shard", coalesce("shard", "owner")
        )
        assigned = assigned.drop("owner")
    delete_materialized(entries)

    directory = union_all(shards_by_depth.values()).select(
        "shard",
        substr(F.bin("shard"), lit(2)).alias("prefix"),
        "depth",
        *alias_columns(
            shard_documents="documents",
            shard_bytes="bytes",
            oversized=col("bytes") > max_bytes,
        ),
    )
    return Shards(assigned.select("row.*", "shard"), directory)


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets from ``min_depth`` to ``max_depth``; ``splits`` flags those that need another pass."""
    sums = alias_columns(bytes=F.sum("bytes"), documents=F.sum("documents"))
    deepest_buckets = (
        entries.withColumn("documents", lit(1))
        .groupBy(_address_prefix("address", max_depth).alias("slot"))
        .agg(*sums)
    )
    buckets = (
        deepest_buckets.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(_shift_right("slot", max_depth - col("depth")).alias("shard"), "depth")
        .agg(*sums)
    )
    sibling_window = Window.partitionBy(_shift_right("shard", 1))
    parent_needs_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.sum("documents").over(sibling_window) > 1
    )
    needs_split = (
        (col("bytes") > max_bytes)
        & (col("documents") > 1)
        & (col("depth") < _ADDRESS_BITS)
    )
    return (
        buckets.withColumns(
            {"reached": parent_needs_split | (col("depth") == 0), "splits": needs_split}
        )
        .filter(col("reached") & (~col("splits") | (col("depth") == max_depth)))
        .drop("reached")
    )


def _expand_directory(shards: DataFrame, depth: int) -> DataFrame:
    """Expand the directory to one row per ``depth``-bit prefix (``slot``), mapped to its ``owner`` shard."""
    slot_count = call_function("shiftleft", lit(1).cast("bigint"), depth - col("depth"))
    slot = explode(
        sequence(
            col("shard") * slot_count, col("shard") * slot_count + (slot_count - 1)
        )
    )
    return shards.select(*alias_columns(slot=slot, owner="shard")).hint("rebalance")


def _hash_address(doc_id: Column, key: Column) -> Column:
    id_hash = shiftleft(
        shiftrightunsigned(xxhash64(doc_id.cast("bigint")), 64 - _ID_BITS), _ROW_BITS
    )
    return lit(1 << _ADDRESS_BITS) + id_hash + pmod(xxhash64(key), lit(1 << _ROW_BITS))


def _address_prefix(address: ColumnOrName, depth: Column | int) -> Column:
    return _shift_right(address, _ADDRESS_BITS - depth)


def _shift_right(value: ColumnOrName, bits: Column | int) -> Column:
    return call_function("shiftright", column(value), column(bits))
