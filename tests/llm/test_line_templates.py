"""Test line template mining against a reference implementation and manually computed cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import compress

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    WORD,
    Doc,
    by_id,
    make_docs,
    generate_text,
    read_docs,
)
from tillhouse.llm import line_templates
from tillhouse.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_templates,
)
from tillhouse.llm.queries import deduplicated_lines

NAMES = ["Ana", "Bo", "Cy", "Di", "Ed", "Flo"]
BODIES = [generate_text(name, 12) for name in NAMES]
PAGES = make_docs(
    f"Posted by {name} on {day}/03/2024 in the forum\n{body}\n\n  Page {day} of 9\r"
    for day, (name, body) in enumerate(zip(NAMES, BODIES))
)


def masked(line: str) -> tuple[str, ...]:
    words = WORD.findall(line)
    masked_words = [" " if re.search("[0-9@/]", word) else word for word in words]
    return tuple(
        masked_words
        if re.search(r"[A-Za-z]|[^\x00-\x7F]", "".join(masked_words))
        else words
    )


def tie_break_hash(line: str) -> int:
    """Return the hash used to break ties between equally frequent lines."""
    return line_templates._hash_lines(
        pa.record_batch({"key": [0], "content": [0], "text": [line]}), 0
    )["shape"][0].as_py()


def reference_drop_recurring_lines(
    docs: list[Doc], rules: TemplateRules, keep_first: bool = False
) -> list[tuple]:
    """Drop recurring lines, matching each line against all templates in its leaf in descending frequency order."""
    docs = sorted(docs, key=by_id)
    all_lines = [
        line for doc in docs for line in (doc.text or "").split("\n") if masked(line)
    ]
    shape_counts = Counter(map(masked, all_lines))
    line_by_shape = {masked(line): line for line in all_lines}

    def get_max_mismatches(shape):
        return min(
            len(shape) - math.ceil(len(shape) * Fraction(str(rules.similarity))),
            len(shape) - rules.depth - 1,
        )

    leaves = defaultdict(list)
    template_by_shape = {}
    docs_by_template = defaultdict(dict)
    for shape in sorted(
        shape_counts,
        key=lambda s: (shape_counts[s], tie_break_hash(line_by_shape[s])),
        reverse=True,
    ):
        leaf_templates = leaves[len(shape), shape[: rules.depth]]
        template_by_shape[shape] = next(
            (
                template
                for template in leaf_templates
                if sum(map(str.__ne__, template, shape)) <= get_max_mismatches(shape)
            ),
            shape,
        )
        if template_by_shape[shape] == shape:
            leaf_templates.append(shape)
    for doc_index, doc in enumerate(docs):
        for shape in filter(None, map(masked, (doc.text or "").split("\n"))):
            docs_by_template[template_by_shape[shape]].setdefault(doc.text, doc_index)

    def clean_document(doc):
        lines = doc.text.split("\n") if doc.text else []
        docs_per_line = [
            docs_by_template[template_by_shape.get(masked(line))] for line in lines
        ]
        long_line_mask = [len(masked(line)) > rules.long_words for line in lines]
        thresholds = [
            rules.min_documents_if_long if is_long else rules.min_documents
            for is_long in long_line_mask
        ]
        keep_mask = [
            len(matches) < threshold
            or keep_first
            and min(matches, key=matches.get) == doc.text
            for matches, threshold in zip(docs_per_line, thresholds)
        ]
        retained_lines = list(compress(lines, keep_mask))
        return (
            doc.doc_id,
            doc.text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return [clean_document(doc) for doc in docs]


def test_masks_variable_fields_and_drops_matching_lines(corpus):
    docs_df = corpus(PAGES)
    assert collect_sorted_rows(find_recurring_templates(docs_df)) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> on <*> in the forum", 6),
    ]
    cleaned_df = drop_recurring_lines(docs_df).select(
        "doc_id", "text", "n_lines", "n_dropped", "line"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, f"{body}\n", 4, 2, "theirs") for doc_id, body in enumerate(BODIES)
    ]


def test_keep_first_preserves_exact_duplicates_of_first_document(corpus):
    cleaned_df = drop_recurring_lines(
        corpus([*PAGES, Doc(9, PAGES[0].text)]), keep_first=True
    )
    assert collect_sorted_rows(
        cleaned_df.filter("n_dropped = 0").select("doc_id", "text")
    ) == [(0, PAGES[0].text), (9, PAGES[0].text)]


def test_preserves_repetitive_lines_that_are_not_boilerplate(corpus):
    texts = [
        *[generate_text("copied", 9)] * 9,
        "la la la\n" * 9,
        *(f"{i} {i + 10} {i * 7}" for i in range(9)),
        *(f"In the {generate_text(i, 5)}" for i in range(9)),
        *(f"Of the {generate_text(i, 1)}" for i in range(9)),
        *(page.text for page in PAGES[:4]),
    ]
    assert collect_sorted_rows(
        drop_recurring_lines(corpus(make_docs(texts))).select("doc_id", "text")
    ) == list(enumerate(texts))


@pytest.mark.parametrize(
    ("rules", "keep_first"),
    [(TemplateRules(), True), (TemplateRules(1, 0.5, 2), False)],
)
def test_skewed_leaf_and_edge_cases_match_reference(
    corpus, spark_at_scale, rules, keep_first
):
    rng = random.Random(1)
    templates = ["We use cookies to serve {} better", "We use {} to build this site"]
    templates += ["{} wrote:", "Share {} {} {} now", "***"]
    texts = [
        "\n".join(
            template.format(*generate_text(i, 3).split())
            for template in [templates[0], *rng.sample(templates, 2)]
        )
        for i in range(300)
    ]
    representative_texts = [
        "\n".join(template.format("x", "y", "z") for template in templates)
    ] * 4
    docs = [
        *make_docs([*texts, *representative_texts], start=100),
        *PAGES,
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
    ]
    cleaned_df = drop_recurring_lines(
        corpus(docs, spark_at_scale), rules, keep_first=keep_first
    )
    actual = collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    )
    assert_same_rows(actual, reference_drop_recurring_lines(docs, rules, keep_first))


def test_finds_template_despite_more_frequent_dissimilar_line(corpus):
    texts = [
        f"Posted by admin in {word}"
        for word in sorted(set(generate_text("places", 600).split()))[:500]
    ]
    docs_df = corpus(make_docs([*texts, *["Posted by admin on 1/2/2024"] * 2]))
    assert collect_sorted_rows(
        drop_recurring_lines(docs_df).groupBy("n_dropped").count()
    ) == [(0, 2), (1, 500)]
    assert collect_sorted_rows(find_recurring_templates(docs_df)) == [
        ("Posted by admin in <*>", 500)
    ]


def test_leaf_requiring_multiple_passes_matches_reference(corpus, spark_at_scale):
    rng = random.Random(2)
    words = generate_text("choices", 9).split()
    texts = [
        "Filed under news " + " ".join(rng.choices(words, k=6)) for _ in range(3_000)
    ]
    docs = make_docs(
        [
            *texts,
            *texts[:200],
            *(f"Filed under news {generate_text(i, 6)}" for i in range(300)),
        ]
    )
    cleaned_df = drop_recurring_lines(corpus(docs, spark_at_scale)).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_same_rows(
        collect_sorted_rows(cleaned_df),
        reference_drop_recurring_lines(docs, TemplateRules()),
    )


def test_drops_long_line_shared_by_two_distinct_texts(corpus):
    short_line = generate_text("short", 50)
    long_line = generate_text("long", 51)
    duplicate_text = generate_text("copied", 60)
    unchanged_texts = [
        *(f"{short_line}\n{body}" for body in BODIES[2:]),
        duplicate_text,
        duplicate_text,
    ]
    docs_df = corpus(
        make_docs([*(f"{long_line}\n{body}" for body in BODIES[:2]), *unchanged_texts])
    )
    assert collect_sorted_rows(
        drop_recurring_lines(docs_df).select("doc_id", "text")
    ) == list(enumerate([*BODIES[:2], *unchanged_texts]))


def test_deduplicated_lines_match_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_drop_recurring_lines(read_docs(sample_dir), TemplateRules())
    assert_same_rows(
        collect_sorted_rows(deduplicated_lines(spark, sample_dir)), expected
    )
