"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM; Cleary and Witten, 1984), with
escape method C and exclusions (Moffat, 1990). Counts are frozen after training, so a byte's code length depends only
on the few preceding bytes, and each distinct n-gram in a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tillhouse.functions.values import ColumnOrName, alias_columns
from tillhouse.llm import text_arrays
from tillhouse.llm.corpus import sanitize_text
from tillhouse.operators.skew import lookup, shuffle_partitions
from tillhouse.sources.storage import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# ASCII digits, punctuation and whitespace carry little language signal, so normalize them to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


class ContextLevel(NamedTuple):
    """All contexts of one length in a context tree. N-grams are packed integers with the predicted byte lowest."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: the escape weight (the number of distinct bytes seen after it), the total weight of those bytes
    # plus the escape, and the weight that an escape excludes from the next shorter context.
    escapes: np.ndarray
    totals: np.ndarray
    excludes: np.ndarray


class LanguageModel:
    """A frozen context tree per language. Model size is bounded by the training sample size.

    Attributes:
        counts: The ``count`` of each ``gram`` of the highest ``order`` per ``lang``. These counts fully define the
            model, so write them out to save it.
    """

    def __init__(self, counts: DataFrame) -> None:
        table = counts.toArrow()
        self.counts = counts
        self.languages = sorted(table["lang"].unique().to_pylist())
        trees = {}
        for lang in self.languages:
            lang_table = table.filter(pc.field("lang") == lang)
            tree = build_context_tree(
                lang_table["gram"].to_numpy(),
                lang_table["count"].to_numpy(),
                lang_table["order"][0].as_py(),
            )
            trees[lang] = list(map(tuple, tree))
        self._trees = counts.sparkSession.sparkContext.broadcast(trees)

    def predict(self, text: ColumnOrName) -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, its probability ``score`` and ``bits_per_byte``.

        The score is 2 ** -bits normalized over all languages; ties go to the first language by name. Returns ``und``
        with score 0 and null bits if the text is null or has no letters, or if the model has no languages.
        """
        broadcast_trees = self._trees

        def predict_batch(texts: pa.Array) -> pa.Array:
            trees = {
                lang: [ContextLevel(*level) for level in tree]
                for lang, tree in broadcast_trees.value.items()
            }
            return pa.concat_arrays(
                [
                    _predict(trees, texts[chunk])
                    for chunk in text_arrays.iter_chunk_slices(texts)
                ]
            )

        undetermined = struct(lit(UNDETERMINED), lit(0), lit(None)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
        return (
            arrow_udf(predict_batch, _PREDICTION_SCHEMA)(sanitize_text(text))
            if self.languages
            else undetermined
        )


def train_language_model(
    labelled_docs: DataFrame, *, order: int = 4, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicate texts count once.

    Args:
        order: Maximum context length, in bytes.
        sample_bytes: Training sample size limit, split equally across languages. Each quota is filled with whole
            texts in hash order; only a language's last text may exceed it.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6")
    spark = labelled_docs.sparkSession
    docs = labelled_docs.select(
        *alias_columns(text=sanitize_text("text"), lang=col("lang").cast("string"))
    )
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    text_bytes = octet_length("text")
    lang_stats, (n_languages,) = materialize_with_metrics(
        docs.select("lang", *alias_columns(text=xxhash64("text"), size=text_bytes))
        .distinct()
        .groupBy("lang")
        .agg(F.sum("size").alias("available"), F.min("text").alias("lowest")),
        count("*"),
    )
    quota = sample_bytes / max(n_languages, 1)

    # Prefilter to the texts closest to each language's minimum hash, so only about twice its quota is shuffled.
    hash_fraction = (xxhash64("text").cast("double") - col("lowest")) / 2.0**64
    candidates = (
        lookup(docs, lang_stats, "lang", "inner")
        .filter(hash_fraction <= 2 * quota / col("available"))
        .select("lang", "text")
    )
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy(xxhash64("text")))
        - text_bytes
    )
    sample = (
        candidates.distinct()
        .withColumn("before", preceding_bytes)
        .filter(col("before") < quota)
        .drop("before")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_arrays.iter_chunk_slices(texts):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts[chunk], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    ngram_counts = materialize(
        sample.repartition(
            min(shuffle_partitions(spark), 1 + (sample_bytes >> 21)), "text"
        )
        .mapInArrow(count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", lit(order))
    )
    delete_materialized(lang_stats)
    return LanguageModel(ngram_counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``lang_pred``, ``score`` and ``bits_per_byte`` columns from ``LanguageModel.predict``."""
    input_docs = docs.drop("lang_pred", "score", "bits_per_byte")
    return input_docs.select(
        *alias_columns(row=struct("*"), found=model.predict("text"))
    ).select("row.*", "found.*")


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents confidently identified as one of the model's languages, unchanged.

    A document is dropped if it has no letters, if no language reaches ``min_score``, or if the best match exceeds
    ``max_bits_per_byte``; the default drops text that no model can compress, such as an unknown script.
    If the model has no languages, only documents without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(_LETTER))
    is_known = (col("found.score") >= min_score) & (
        col("found.bits_per_byte") <= max_bits_per_byte
    )
    return (
        docs.select(*alias_columns(row=struct("*"), found=model.predict("text")))
        .filter(is_known)
        .select("row.*")
    )


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build one level per context length from 0 to ``order`` bytes, using the highest-order n-gram counts."""
    tree: list[ContextLevel] = []
    for length in range(order + 1):
        level_ngrams, inverse = np.unique(
            _last_bytes(ngrams, length + 1), return_inverse=True
        )
        level_counts = np.bincount(inverse, counts)
        contexts, context_idx, escapes = np.unique(
            level_ngrams >> 8, return_inverse=True, return_counts=True
        )
        backoff_counts = (
            tree[-1].counts[
                np.searchsorted(tree[-1].grams, _last_bytes(level_ngrams, length))
            ]
            if tree
            else None
        )
        totals = np.bincount(context_idx, level_counts) + escapes
        tree.append(
            ContextLevel(
                level_ngrams,
                level_counts,
                contexts,
                escapes,
                totals,
                np.bincount(context_idx, backoff_counts),
            )
        )
    return tree


def compute_code_lengths(
    tree: Sequence[ContextLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, backing off from the longest context on escape."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length, level in reversed(list(enumerate(tree))):
        level_ngrams = _last_bytes(ngrams[pending], length + 1)
        context_idx, has_context = _search_sorted(level.contexts, level_ngrams >> 8)
        ngram_idx, has_ngram = _search_sorted(level.grams, level_ngrams)
        weight = np.where(
            has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
        )
        bits[pending] += np.log2(
            np.where(has_context, (level.totals[context_idx] - excluded) / weight, 1)
        )
        pending = pending[~has_ngram]
        excluded = np.where(has_context, level.excludes[context_idx], 0)[~has_ngram]
    bits[pending] += np.log2(256 - excluded)
    return bits


def _predict(
    trees: Mapping[str, Sequence[ContextLevel]], texts: pa.Array
) -> pa.StructArray:
    ngrams, offsets = _extract_ngrams(texts, order=len(next(iter(trees.values()))) - 1)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    # Tree lookups are several times faster when the n-grams are sorted.
    sorted_ngrams, inverse = np.unique(distinct_ngrams, return_inverse=True)
    code_lengths = (
        compute_code_lengths(tree, sorted_ngrams)[inverse] for tree in trees.values()
    )
    bits = np.array(
        [np.add.reduceat(lengths[indices], offsets[:-1]) for lengths in code_lengths]
    )

    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    lang_pred = np.where(
        has_letter, np.array(list(trees), object)[bits.argmin(axis=0)], UNDETERMINED
    )
    score = np.where(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0)
    bits_per_byte = pa.array(min_bits / np.diff(offsets), mask=~has_letter)
    return pa.StructArray.from_arrays(
        [lang_pred, score, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts' n-grams (each byte plus ``order`` preceding bytes) and per-text offsets into them.

    Normalized text is lowercased, has one space after each word, and is left-padded with spaces.
    """
    padded = pc.binary_join_element_wise(
        " " * (order + 1), pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = text_arrays.flatten(padded)
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_coded = data != 0x20
    is_coded[1:] |= data[:-1] != 0x20
    # Encode a single space for texts without words, so every text has at least one n-gram.
    is_coded[offsets[1:] - 1] |= ~np.logical_or.reduceat(is_coded, offsets[:-1])
    keep_mask = is_coded.copy()
    keep_mask[offsets[:-1, None] + np.arange(order)] = True

    windows = text_arrays.uint64_windows(data[keep_mask]).view(">u8")
    ngrams = windows[: len(windows) - order][is_coded[keep_mask][order:]] >> (
        8 * (7 - order)
    )
    return ngrams.view(np.int64), text_arrays.lengths_to_offsets(
        np.add.reduceat(is_coded, offsets[:-1], dtype=np.int32)
    )


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
