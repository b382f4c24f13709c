"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "offset",
    "digest",
    "line",
    "slot",
    "shard",
    "found",
    "score",
    "n_tokens",
    "n_lines",
    "stream",
    "start",
    "component",
    "kept",
    "batch",
    "_salt",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text((seed, position), 1, "qrstuvwxyz")
    return " ".join(words)


def make_docs(texts: Iterable[str | None], start: int = 0) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts, start)]


# Edge-case texts with unique, non-null ids.
EDGE_CASE_TEXT_DOCS = [
    Doc(-(2**63), None, None, None),
    Doc(-7, ""),
    Doc(-6, " \t\r\n\x0b\x0c "),
    Doc(-5, "One"),
    Doc(-4, "  one\n", None),
    Doc(
        -3, "\N{PACKAGE} naïve \x00 <|endoftext|> 日本語の文。 İstanbul ΟΔΟΣ", "xx", ""
    ),
    Doc(-2, "1234 ... !!!", source=None),
    Doc(-1, "x" * 70_000),
    Doc(
        2**63 - 1, "\n".join(generate_text(("long", line), 40) for line in range(1_500))
    ),
]

# Duplicate rows, a duplicate id with different texts, and null ids.
EDGE_CASE_ID_DOCS = [
    *[Doc(9_001, generate_text("repeated", 30))] * 3,
    Doc(9_002, generate_text("first", 30)),
    Doc(9_002, generate_text("second", 30), source="books"),
    Doc(None, generate_text("repeated", 30)),
    Doc(None, generate_text("nameless", 30)),
    Doc(None, None, None, None),
]


def write_documents(source_dir: Path, docs: Sequence[Doc], n_files: int = 3) -> str:
    table_dir = source_dir / "documents.parquet"
    table_dir.mkdir(parents=True)
    for part in range(n_files):
        rows = [doc._asdict() for doc in docs[part::n_files]]
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMA), table_dir / f"part-{part}.parquet"
        )
    return str(source_dir)


def read_docs(source_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(Path(source_dir, "documents.parquet")).to_pylist()
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def as_docs(rows: Iterable[Mapping]) -> list[Doc]:
    return [Doc(*(row[name] for name in Doc._fields)) for row in rows]


def by_id(doc: Doc) -> tuple[bool, int]:
    return doc.doc_id is None, doc.doc_id or 0


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
