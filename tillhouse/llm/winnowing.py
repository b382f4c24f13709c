"""Column expressions for document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word k-gram is hashed, and the minimum of each sliding window of w hashes is selected, the rightmost on ties.
This keeps about 2 / (w + 1) of the hashes and guarantees that texts sharing w + k - 1 consecutive words share a
fingerprint within that passage, while matches shorter than k words never produce one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.values import ColumnOrName, column, alias_columns
from tillhouse.llm.corpus import with_unique_key, evaluate_once, sanitize_text
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import materialize

GRAM_WORDS, WINDOW = 4, 8

# Thai, Lao, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u2E80-\u9FFF]"
# Appending to a Spark array copies it, so the rolling hash is computed in short, independent chunks.
_RUN = 16
_LOW_32_BITS_MASK = 2**32 - 1


def fingerprint(
    text: ColumnOrName, k: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Return an array of each selected ``hash`` and the zero-based ``position`` of its first word, in text order.

    Differences in case and whitespace are ignored. A text too short for a full window has one fingerprint, which
    covers all its words if there are fewer than ``k``. Null or blank text yields an empty array.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must be between 1 and 63, and the window positive")
    words = array_remove(
        split(
            regexp_replace(
                lower(sanitize_text(text)), _UNSPACED_SCRIPT_PATTERN, " $0 "
            ),
            r"\s+",
        ),
        "",
    )

    def winnow(word_hashes: Column) -> Column:
        selected = evaluate_once(
            _kgram_hashes(word_hashes, k),
            lambda gram_hashes: _window_minima(gram_hashes, window),
        )
        return when(size(word_hashes) > 0, selected).otherwise(array())

    return evaluate_once(transform(words, lambda word: xxhash64(word)), winnow)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    left_hashes = column(left)["hash"]
    right_hashes = column(right)["hash"]
    intersection_size = size(array_intersect(left_hashes, right_hashes))
    union_size = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprints: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        column(fingerprints),
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, ",")


def find_duplicate_passages(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Find passages that also occur in an earlier document.

    Returns ``doc_id``, word ``position``, ``origin_id`` and ``origin_position``. Each fingerprint is matched to its
    first occurrence in ``doc_id`` order, so a passage in n documents yields n - 1 rows per fingerprint instead of all
    pairs. Any passage of ``window + k - 1`` words that occurs in an earlier document is reported.
    """
    rows = with_unique_key(docs.select("doc_id", "text"))
    fingerprints = materialize(
        rows.select("key", "row.doc_id", inline(fingerprint("row.text", k, window)))
    )
    first_occurrences = (
        fingerprints.groupBy("hash")
        .agg(
            *alias_columns(
                origin=F.min(struct("key", "position", "doc_id")), last_key=F.max("key")
            )
        )
        .filter(col("origin.key") < col("last_key"))
    )
    return (
        lookup(fingerprints, first_occurrences, "hash", "inner")
        .filter(col("key") > col("origin.key"))
        .select(
            "doc_id",
            "position",
            *alias_columns(
                origin_id="origin.doc_id", origin_position="origin.position"
            ),
        )
    )


def _kgram_hashes(word_hashes: Column, k: int) -> Column:
    """Hash every k-gram with a cyclic-polynomial rolling hash: rotate, then XOR the incoming and outgoing words."""

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return _rotate_left(acc, 1).bitwiseXOR(word_hash)

    def hash_chunk(start: Column) -> Column:
        def append_next_hash(hashes: Column, incoming: Column) -> Column:
            outgoing = _rotate_left(element_at(word_hashes, start + size(hashes)), k)
            return array_append(
                hashes,
                update_hash(element_at(hashes, -1), incoming).bitwiseXOR(outgoing),
            )

        initial_hash = aggregate(
            F.slice(word_hashes, start + 1, k), lit(0).cast("bigint"), update_hash
        )
        return aggregate(
            F.slice(word_hashes, start + k + 1, _RUN - 1),
            array(initial_hash),
            append_next_hash,
        )

    starts = sequence(lit(0), greatest(size(word_hashes) - k, lit(0)), lit(_RUN))
    return flatten(transform(starts, hash_chunk))


def _window_minima(gram_hashes: Column, window: int) -> Column:
    """Return the rightmost minimum of each sliding window, deduplicated.

    Hashes are ranked by their upper 32 bits. The lower 32 bits of a rank decrease with position, so one comparison
    both orders the hashes and breaks ties, and the position can be decoded from the minimum rank.
    """

    def find_min_ranks(ranks: Column) -> Column:
        starts = sequence(lit(1), greatest(size(ranks) - (window - 1), lit(1)))
        return array_distinct(
            transform(starts, lambda start: array_min(F.slice(ranks, start, window)))
        )

    def decode_rank(rank: Column) -> Column:
        position = bitwise_not(rank).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(*alias_columns(position=position, hash=gram_hashes[position]))

    gram_ranks = transform(
        gram_hashes,
        lambda gram_hash, position: gram_hash.bitwiseOR(_LOW_32_BITS_MASK) - position,
    )
    return transform(evaluate_once(gram_ranks, find_min_ranks), decode_rank)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
