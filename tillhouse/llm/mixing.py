"""Mix sources to target weights, interleaved so that every contiguous range has the target proportions.

The mix is a sequence of slots, each holding one block with a fixed word count. Slot i is assigned to the source whose
share of the unit interval contains the i-th van der Corput point. This is a low-discrepancy sequence, so any n
consecutive slots deviate from a source's share by only O(log n) blocks. Each source's documents are shuffled,
concatenated and split into blocks, and its k-th slot is joined to its k-th block.

Planning a mix shuffles only ids and sizes. Sources stay in DataFrames, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    greatest,
    least,
    lit,
    lpad,
    min_by,
    regexp_count,
    reverse,
    sequence,
    split,
    when,
    xxhash64,
)

from tillhouse.functions.values import ColumnOrName, column, alias_columns
from tillhouse.llm.corpus import (
    NOT_SPACE,
    SPACE,
    with_unique_key,
    sanitize_text,
    with_offsets,
)
from tillhouse.operators.frames import literal_table
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_POINTS_PER_ROW = 4096


@dataclass(frozen=True)
class MixPlan:
    """The plan for a weighted mix of sources.

    Attributes:
        pieces: One row per document segment in a block: its ``slot``, its offset in the block (``place``), ``doc_id``,
            ``source``, the ``epoch`` (0 for a document's first use), its zero-based ``first_word`` and ``n_words``.
            Sorting by slot and place gives the mix order. Slot numbers have a few gaps near the end.
    """

    pieces: DataFrame
    _rows: DataFrame
    _sizes: DataFrame
    _targets: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, plus its source's size and ``target``."""
        words_taken = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        rows = (
            lookup(self._sizes, self._targets, "stream", "inner")
            .join(words_taken, "key", "left")
            .fillna({"taken": 0})
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self) -> DataFrame:
        """Return the sampled documents with their original columns, one row per use, in mix order.

        The last document of a source may be truncated after the word that reaches the source's target.
        """
        samples = self.pieces.groupBy("key", "epoch").agg(
            *alias_columns(
                slot=F.min("slot"),
                place=min_by("place", "slot"),
                taken=F.sum("n_words"),
                size=F.max("size"),
            )
        )
        words = split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
        truncated = array_join(F.slice(words, 1, col("taken").cast("int")), "")
        text = when(col("taken") < col("size"), truncated).otherwise(col("row.text"))
        sampled_docs = self._rows.join(samples.hint("merge"), "key").withColumn(
            "row", col("row").withField("text", text)
        )
        return sampled_docs.orderBy("slot", "place").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    volume: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of documents by ``source``. Document size is measured in words.

    A budget of ``volume`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources. Each source
    contributes exactly its target, rounded to a word, and repeats no document until all of them have been used.
    Null is treated as a regular source. Sources without a weight and documents without words are never sampled.
    The result is deterministic for a given input and seed.

    Args:
        weights: The weight of each source, as a mapping or as rows of ``source`` and ``weight``.
    """
    if volume < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The volume must not be negative, and epochs and block size must be positive"
        )
    if not isinstance(weights, DataFrame):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = literal_table(
            docs.sparkSession, pairs, "source string, weight double"
        )
    rows = with_unique_key(docs)
    size = regexp_count(sanitize_text("row.text"), lit(f"{NOT_SPACE}+")).cast("bigint")
    sizes = materialize(
        rows.select(
            "key",
            "row.doc_id",
            "row.source",
            *alias_columns(stream=_source_join_key("row.source"), size=size),
        )
    )

    targets = _targets(sizes, weights, volume, max_epochs)
    quotas = targets.withColumn("quota", F.round("target").cast("bigint")).filter(
        col("quota") > 0
    )
    slots = _allocate_slots(quotas, block_words)
    shuffled_docs = _shuffle_documents_per_epoch(sizes, quotas, seed)
    pieces = _split_into_blocks(shuffled_docs, block_words).join(
        _assign_blocks_to_slots(slots), ["stream", "block"]
    )
    pieces = materialize(
        pieces.select(
            "slot",
            "place",
            "doc_id",
            "source",
            "epoch",
            "first_word",
            "n_words",
            "key",
            "size",
        )
    )
    delete_materialized(slots, shuffled_docs)
    return MixPlan(pieces, rows, sizes, targets)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_offsets(sources, lit(1), asc_nulls_last("source"))
    delete_materialized(sources)
    weight = lit([float(value) for value in cycle])[
        (col("offset") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_join_key(source: str) -> Column:
    """Build a null-safe join key from the source column."""
    return coalesce(concat(lit("="), col(source).cast("string")), lit(""))


def _targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each ``stream``'s ``source_size`` and ``target`` by water-filling until no more sources hit their cap."""
    # Sum as decimals so that the result does not depend on row order.
    weight = F.sum(col("weight").cast("decimal(28,14)")).alias("weight")
    sources, (total_words, min_weight) = materialize_with_metrics(
        sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_join_key("source").alias("stream")).agg(weight),
            "stream",
            "left",
        )
        .fillna({"weight": 0}),
        F.sum("source_size"),
        F.min("weight"),
    )
    if (min_weight or 0) < 0:
        raise ValueError("Weights must not be negative")

    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        share = col("weight").cast("double") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(share >= cap, cap)), F.sum(when(share < cap, col("weight")))
        ).first()
        next_words_per_weight = (
            (volume * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "stream",
                "source_size",
                least(share, cap.cast("double")).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _allocate_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with an ``offset`` that numbers the rows by stream and slot.

    The first 2 ** b van der Corput points are the multiples of 2 ** -b, and a point's slot is its bit reversal. The
    points between two cumulative weights can therefore be enumerated without a range join. With at least as many
    points as blocks, every source gets at least as many slots as it has blocks.
    """
    block_counts = quotas.select(
        "stream",
        _int_div(col("quota") + (block_words - 1), block_words).alias("blocks"),
    )
    cumulative = with_offsets(block_counts, col("blocks"), "stream")
    total_blocks = cumulative.agg(F.sum("blocks")).first()[0] or 1
    bits = total_blocks.bit_length()

    def to_point_index(block_offset: Column) -> Column:
        return _int_div(
            block_offset.cast("decimal(19,0)") * (1 << bits) + (total_blocks - 1),
            total_blocks,
        )

    first_point = to_point_index(col("offset"))
    last_point = to_point_index(col("offset") + col("blocks")) - 1
    stride = explode(sequence("first_point", "last_point", lit(_POINTS_PER_ROW)))
    point = explode(
        sequence("stride", least("last_point", col("stride") + (_POINTS_PER_ROW - 1)))
    )
    slot = conv(reverse(lpad(F.bin("point"), bits, "0")), 2, 10).cast("bigint")
    slots = (
        cumulative.select(
            "stream", *alias_columns(first_point=first_point, last_point=last_point)
        )
        .withColumn("stride", stride)
        .repartition(1 + (1 << bits) // (256 * _POINTS_PER_ROW), "stride")
        .withColumn("point", point)
        .select("stream", "first_point", slot.alias("slot"))
    )
    numbered = with_offsets(slots, lit(1), "stream", "slot")
    delete_materialized(cumulative)
    return numbered


def _assign_blocks_to_slots(slots: DataFrame) -> DataFrame:
    """Assign each slot a ``block`` index equal to the slot's rank within its source."""
    return slots.select(
        "stream", "slot", (col("offset") - col("first_point")).alias("block")
    )


def _shuffle_documents_per_epoch(
    sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Repeat each document for every epoch its source needs, shuffle each epoch and add cumulative word offsets."""
    epochs = sequence(lit(0), _int_div(col("quota") - 1, "source_size").cast("int"))
    doc_epochs = (
        lookup(sizes.filter(col("size") > 0), quotas, "stream", "inner", like=sizes)
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    return with_offsets(
        doc_epochs.drop("source_size", "target"),
        col("size"),
        "stream",
        "epoch",
        "draw",
        "key",
    )


def _split_into_blocks(shuffled_docs: DataFrame, block_words: int) -> DataFrame:
    source_offsets = shuffled_docs.groupBy("stream").agg(
        F.min("offset").alias("origin")
    )
    start = col("start")
    end = col("end")
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + block_words)
    return (
        lookup(shuffled_docs, source_offsets, "stream", "inner")
        .withColumn("start", col("offset") - col("origin"))
        .filter(start < col("quota"))
        .withColumn("end", least(start + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
            ),
        )
        .withColumns(
            {
                "place": piece_start - block_start,
                "first_word": piece_start - start,
                "n_words": piece_end - piece_start,
            }
        )
    )


def _int_div(dividend: Column, divisor: ColumnOrName | int) -> Column:
    return call_function("div", dividend, column(divisor))
