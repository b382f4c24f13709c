"""Remove boilerplate lines, including variants that differ in a name, date or number.

Templates are mined with a fixed-depth parse tree, following He et al., "Drain" (2017):

1. Words containing a digit, ``@`` or ``/`` are masked as variables, unless no word with a letter would remain.
2. Lines are routed to a leaf by their word count and leading words.
3. Within a leaf, a line is assigned to a template if it matches that template's seed line in enough positions.
   Positions where a template's lines differ are its variable fields.

Drain processes lines in arrival order. Here they are processed by descending frequency, so the result is independent
of input order and partitioning: a line is assigned to the first similar seed in its leaf, or else seeds a new template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.values import alias_columns
from tillhouse.llm import text_arrays
from tillhouse.llm.corpus import (
    NOT_SPACE,
    freeing_shuffles,
    with_unique_key,
    evaluate_once,
    sanitize_text,
)
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import delete_materialized, materialize

WILDCARD = "<*>"
_MASKED = 0
_VARIABLE, _LETTER = 1, 2
_BYTE_CLASSES = np.array(
    [
        (
            _VARIABLE
            if byte in b"0123456789@/"
            else _LETTER * (byte >= 0x80 or chr(byte).isalpha())
        )
        for byte in range(256)
    ],
    np.uint8,
)
_LINES_SCHEMA = "key bigint, content bigint, line int, words int, leaf bigint, shape bigint, fields array<int>"
_MEMBERS_SCHEMA = "shape bigint, template bigint"
# Maximum shapes per leaf that one task clusters in a pass. Affects the number of passes, never the result.
_SHAPES_PER_PASS = 1_000


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Attributes:
        depth: Number of leading words used to route a line to a leaf.
        similarity: Minimum fraction of positions in which a line must match its template's seed line.
        min_documents: Minimum number of distinct texts for a template to be recurring. Exact duplicates count once.
        long_words: Word count above which a line is considered long, and so unlikely to repeat by chance.
        min_documents_if_long: Overrides ``min_documents`` for templates of long lines.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    long_words: int = 50
    min_documents_if_long: int = 2

    def __post_init__(self) -> None:
        min_threshold = min(self.min_documents, self.min_documents_if_long)
        if (
            self.depth < 0
            or self.long_words < 0
            or not 0 < self.similarity <= 1
            or min_threshold < 2
        ):
            raise ValueError(f"These rules describe no recurring templates: {self}")


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), *, keep_first: bool = False
) -> DataFrame:
    """Remove lines that match recurring templates, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. Blank lines and lines that repeat only within one text are kept. Every row is
    returned: a text with all lines removed is empty, and a null text stays null. Null and empty inputs have no lines.

    Args:
        keep_first: Keep each template's lines in the first document that contains it, by ``doc_id``, so widely quoted
            text is not lost entirely. Exact duplicates of that document also keep them, so they remain duplicates.
    """
    keyed_docs = with_unique_key(docs.drop("n_lines", "n_dropped"))
    with freeing_shuffles(docs.sparkSession):
        lines, shape_templates = _parse_lines_and_templates(keyed_docs, rules)
        assignments = _assign_templates(lines, shape_templates)
        boilerplate = lookup(
            assignments, _filter_recurring(assignments, rules), "template", "inner"
        )
        boilerplate = (
            boilerplate.filter(col("content") != col("first_content"))
            if keep_first
            else boilerplate
        )
        lines_to_drop = materialize(
            boilerplate.groupBy("key").agg(collect_list("line").alias("dropped"))
        )
    delete_materialized(lines, shape_templates, assignments)

    def join_remaining_lines(all_lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(all_lines) - 1), "dropped")
        return array_join(transform(keep_indices, lambda index: all_lines[index]), "\n")

    text = col("row.text")
    cleaned = when(col("dropped").isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )
    n_lines = when(text != "", size(split(text, "\n"))).otherwise(0).cast("bigint")
    n_dropped = coalesce(array_size("dropped"), lit(0)).cast("bigint")
    return (
        keyed_docs.join(lines_to_drop.hint("merge"), "key", "left")
        .select(
            *alias_columns(
                row=col("row").withField("text", cleaned),
                n_lines=n_lines,
                n_dropped=n_dropped,
            )
        )
        .select("row.*", "n_lines", "n_dropped")
    )


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template``, with ``<*>`` for variable fields, and its ``n_documents``."""
    keyed_docs = with_unique_key(docs.select("doc_id", "text"))
    with freeing_shuffles(docs.sparkSession):
        lines, shape_templates = _parse_lines_and_templates(keyed_docs, rules)
        assignments = _assign_templates(lines, shape_templates)
        examples = assignments.groupBy("template").agg(
            F.min(struct("key", "line")).alias("example")
        )
        recurring = _filter_recurring(assignments, rules)
        variable_positions = _find_variable_positions(
            lookup(
                _with_templates(lines, shape_templates),
                recurring,
                "template",
                "left_semi",
            )
        )
        templates = recurring.join(examples, "template").join(
            variable_positions, "template", "left"
        )
        templates = materialize(
            templates.select("example.*", "variable", "n_documents")
        )
    delete_materialized(lines, shape_templates, assignments)

    exploded_lines = posexplode(split("row.text", "\n")).alias("line", "own")
    doc_lines = keyed_docs.join(templates, "key", "left_semi").select(
        "key", exploded_lines
    )
    words = transform(
        regexp_extract_all("own", lit(f"{NOT_SPACE}+"), 0),
        lambda word, position: when(
            array_contains("variable", position), WILDCARD
        ).otherwise(word),
    )
    return templates.join(doc_lines, ["key", "line"]).select(
        array_join(words, " ").alias("template"), "n_documents"
    )


def _parse_lines_and_templates(
    keyed_docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the lines in leaves large enough for a recurring template, and their shape-to-template mapping."""
    depth = rules.depth

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _hash_lines(batch[chunk], depth)
            for batch in batches
            for chunk in text_arrays.iter_chunk_slices(batch["text"])
        )

    texts = keyed_docs.select(
        "key",
        *alias_columns(content=xxhash64("row.text"), text=sanitize_text("row.text")),
    )
    all_lines = materialize(texts.mapInArrow(parse_batches, _LINES_SCHEMA))
    candidate_leaves = (
        all_lines.groupBy("leaf", "words")
        .count()
        .filter(col("count") >= _min_document_count(rules))
    )
    lines = materialize(
        lookup(all_lines, candidate_leaves, "leaf", "left_semi", may_broadcast=False)
    )
    delete_materialized(all_lines)
    return lines, _mine_templates(lines, rules)


def _mine_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Map each ``shape`` (distinct masked line) to the seed shape of its ``template``. Omitted shapes are singletons.

    Each pass clusters the most frequent pending shapes in each leaf, then joins the resulting seeds against the rest
    of the leaf. Unmatched shapes carry over to the next pass, until none remain.
    """
    pending = _find_candidate_shapes(lines, rules)
    mappings = []
    while True:
        top_shapes = top_n_per_group(
            pending, ["leaf"], [desc("uses"), desc("shape")], _SHAPES_PER_PASS
        )
        sorted_shapes = sort_array(
            collect_list(struct("uses", "shape", "fields")), asc=False
        )
        leaves = top_shapes.groupBy("leaf").agg(
            *alias_columns(allowed=F.max("allowed"), shapes=sorted_shapes)
        )
        clustered = materialize(
            leaves.mapInArrow(
                lambda batches: map(_cluster_shapes, batches), _MEMBERS_SCHEMA
            )
        )
        remaining = materialize(
            pending.join(clustered.hint("merge"), "shape", "left_anti")
        )
        mappings.append(clustered)
        if remaining.isEmpty():
            break
        seed_ids = clustered.filter(col("shape") == col("template"))
        seeds = pending.join(
            remaining.select("leaf").distinct(), "leaf", "left_semi"
        ).join(seed_ids, "shape")
        candidates = _prune_dissimilar_shapes(
            remaining.unionByName(seeds, allowMissingColumns=True)
        )
        delete_materialized(pending, remaining)
        remaining = candidates.filter(col("template").isNull()).drop("template")
        mappings.append(
            materialize(
                _match_shapes_to_templates(
                    remaining, candidates.filter(col("template").isNotNull()), rules
                )
            )
        )
        pending = materialize(remaining.join(mappings[-1], "shape", "left_anti"))
        delete_materialized(candidates)
    shape_templates = materialize(reduce(lambda acc, df: acc.unionByName(df), mappings))
    delete_materialized(pending, remaining, *mappings)
    return shape_templates


def _find_candidate_shapes(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return shapes that share a blocking key, with their frequency (``uses``) and mismatch limit (``allowed``)."""
    n_words = col("words").cast("bigint")
    min_matches = ceil(n_words * lit(rules.similarity).cast("decimal(7,6)")).cast(
        "bigint"
    )
    lines = lines.withColumn(
        "allowed", least(n_words - min_matches, n_words - rules.depth - 1)
    ).filter(col("allowed") > 0)
    shapes = materialize(
        lines.groupBy("shape", "leaf", "fields", "allowed").agg(
            count("*").alias("uses")
        )
    )
    blocks = materialize(shapes.select("shape", _blocking_keys(rules)))
    shared_blocks = blocks.groupBy("block").count().filter(col("count") > 1)
    candidate_ids = (
        lookup(blocks, shared_blocks, "block", "left_semi", may_broadcast=False)
        .select("shape")
        .distinct()
    )
    candidate_ids = materialize(candidate_ids)
    candidates = materialize(
        shapes.join(candidate_ids.hint("merge"), "shape", "left_semi")
    )
    delete_materialized(shapes, blocks, candidate_ids)
    return candidates


def _blocking_keys(rules: TemplateRules) -> Column:
    """Split a shape that allows d mismatches into d + 1 hashed blocks, so any similar shape shares at least one."""
    suffix_length = (size("fields") - rules.depth).cast("bigint")
    max_mismatches = col("allowed")

    def hash_block(index: Column) -> Column:
        start, end = (
            floor(suffix_length * bound / (max_mismatches + 1)).cast("int")
            for bound in (index, index + 1)
        )
        return xxhash64(
            "leaf", index, F.slice("fields", rules.depth + 1 + start, end - start)
        )

    return explode(transform(sequence(lit(0), max_mismatches), hash_block)).alias(
        "block"
    )


def _cluster_shapes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Greedily cluster each leaf's ``shapes``, seeding each new template with the first unassigned shape."""
    shapes = batch["shapes"].flatten()
    shape_ids = shapes.field("shape").to_numpy()
    fields = shapes.field("fields")
    templates, start = shape_ids.copy(), 0
    for n_shapes, max_mismatches in zip(
        batch["shapes"].value_lengths().to_pylist(), batch["allowed"].to_pylist()
    ):
        words = fields.slice(start, n_shapes).flatten().to_numpy().reshape(n_shapes, -1)
        pending = np.arange(start, start + n_shapes)
        while len(pending) > 1:
            is_dissimilar = (words != words[0]).sum(axis=1) > max_mismatches
            templates[pending[~is_dissimilar]] = shape_ids[pending[0]]
            pending = pending[is_dissimilar]
            words = words[is_dissimilar]
        start += n_shapes
    return pa.record_batch({"shape": shape_ids, "template": templates})


def _prune_dissimilar_shapes(shapes: DataFrame) -> DataFrame:
    """Drop shapes with too many unshared words to match any other shape, and materialize the result."""
    shapes = materialize(shapes)
    words = shapes.select(
        "shape", "leaf", posexplode("fields").alias("position", "field")
    )
    word_counts = words.groupBy("leaf", "position", "field").agg(
        *alias_columns(shape=F.min("shape"), holders=count("*"))
    )
    unshared_counts = (
        word_counts.filter(col("holders") == 1)
        .groupBy("shape")
        .agg(count("*").alias("own"))
    )
    with_counts = shapes.join(unshared_counts, "shape", "left").fillna({"own": 0})
    candidates = materialize(
        with_counts.filter(col("own") <= col("allowed")).drop("own")
    )
    delete_materialized(shapes)
    return candidates


def _match_shapes_to_templates(
    shapes: DataFrame, seeds: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Assign each ``shape`` its most frequent similar seed as its ``template``, omitting unmatched shapes."""
    seed_blocks = seeds.select(
        "template",
        _blocking_keys(rules),
        *alias_columns(founder="fields", founder_uses="uses"),
    )
    pairs = lookup(
        shapes.select("shape", "fields", "allowed", _blocking_keys(rules)),
        seed_blocks,
        "block",
        "inner",
    )
    n_mismatches = size(
        F.filter("fields", lambda field, position: field != col("founder")[position])
    )
    top_template = F.max(struct("founder_uses", "template"))["template"]
    return (
        pairs.filter(n_mismatches <= col("allowed"))
        .groupBy("shape")
        .agg(top_template.alias("template"))
    )


def _with_templates(lines: DataFrame, shape_templates: DataFrame) -> DataFrame:
    joined = lookup(lines, shape_templates, "shape", may_broadcast=False)
    return joined.withColumn("template", coalesce("template", "shape"))


def _assign_templates(lines: DataFrame, shape_templates: DataFrame) -> DataFrame:
    return materialize(
        _with_templates(lines, shape_templates).select(
            "key", "content", "line", "words", "template"
        )
    )


def _find_variable_positions(lines: DataFrame) -> DataFrame:
    """Return the ``variable`` positions of each ``template``: those that are masked or differ across its lines."""
    words = lines.select("template", posexplode("fields").alias("position", "field"))
    is_variable = (F.min("field") < F.max("field")) | (F.min("field") == _MASKED)
    positions = (
        words.groupBy("template", "position")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    return positions.groupBy("template").agg(collect_list("position").alias("variable"))


def _filter_recurring(assignments: DataFrame, rules: TemplateRules) -> DataFrame:
    distinct_texts = assignments.groupBy("template", "words", "content").agg(
        F.min("key").alias("key")
    )
    aggregations = alias_columns(
        n_documents=count("*"), first_content=min_by("content", "key")
    )
    template_stats = distinct_texts.groupBy("template", "words").agg(*aggregations)
    return template_stats.filter(col("n_documents") >= _min_document_count(rules)).drop(
        "words"
    )


def _min_document_count(rules: TemplateRules) -> Column:
    """Return the minimum number of distinct texts for a template to be recurring, given its length in ``words``."""
    return when(col("words") > rules.long_words, rules.min_documents_if_long).otherwise(
        rules.min_documents
    )


def _hash_lines(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return each non-blank line's number and hashes of its ``leaf``, masked words (``fields``) and full ``shape``."""
    texts = text_arrays.flatten(batch["text"])
    starts, ends = text_arrays.word_spans(texts)
    newlines = np.flatnonzero(texts.data == 0x0A)
    line_offsets = np.unique(
        np.searchsorted(starts, np.concatenate([newlines, texts.offsets]))
    )
    first_word_idx = line_offsets[:-1]
    lengths = np.diff(line_offsets)

    word_flags = np.bitwise_or.reduceat(_BYTE_CLASSES[texts.data], starts)
    has_literal = np.logical_or.reduceat(word_flags == _LETTER, first_word_idx)
    word_hashes = text_arrays.hash_spans(texts.data, starts, ends)
    word_hashes[(word_flags & _VARIABLE > 0) & np.repeat(has_literal, lengths)] = (
        _MASKED
    )

    positions = text_arrays.segment_positions(lengths)
    positional_hashes = text_arrays.splitmix64(
        word_hashes + (positions + 1).view(np.uint64)
    )
    leaf_hashes = np.add.reduceat(
        np.where(positions < depth, positional_hashes, 0), first_word_idx
    ) + lengths.view(np.uint64)
    row_idx = np.searchsorted(texts.offsets, starts[first_word_idx], "right") - 1
    line_numbers = np.searchsorted(newlines, starts[first_word_idx]) - np.searchsorted(
        newlines, texts.offsets[row_idx]
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx),
            "content": batch["content"].take(row_idx),
            "line": line_numbers.astype(np.int32),
            "words": lengths.astype(np.int32),
            "leaf": leaf_hashes.view(np.int64),
            "shape": np.add.reduceat(positional_hashes, first_word_idx).view(np.int64),
            "fields": text_arrays.to_list_array(
                word_hashes.astype(np.int32), line_offsets
            ),
        }
    )
