"""Tests for secret scanning, using Python regexes as a reference and hand-written cases for linked matches.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    Doc,
    make_docs,
    read_docs,
)
from tillhouse.llm.credentials import redact_secrets, scan_secrets
from tillhouse.llm.queries import secret_findings

# Maps each strong secret kind to (pattern, capture group to check, minimum length of that group).
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
ACCESS_ID = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUpKey0" * 4


def find_strong_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_strong_spans_match_regex_reference(spark, corpus_dir, sample_dir):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "ſecret",
        "AKIA",
        "12345678",
        "abcdef01",
        "é😀",
        ": ",
        *'==" \n',
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    repeated_secrets = "😀 token=0123456789abcdef user=ana " * 5_000
    docs = [
        *read_docs(sample_dir),
        *EDGE_CASE_TEXT_DOCS,
        *EDGE_CASE_ID_DOCS,
        *make_docs([*texts, repeated_secrets], 2_000),
        *[Doc(1, texts[0])] * 2,
    ]

    def build_expected_row(doc):
        spans = find_strong_spans(doc.text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in STRONG_PATTERNS
        ]
        return (
            doc.doc_id,
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        )

    def keep_strong_spans(row):
        return *row[:-1], ",".join(
            span
            for span in row[-1].split(",")
            if span.partition(":")[0] in STRONG_PATTERNS
        )

    findings = collect_sorted_rows(secret_findings(spark, corpus_dir(docs)))
    assert_same_rows(
        list(map(keep_strong_spans, findings)), list(map(build_expected_row, docs))
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(corpus):
    password = ("short_assign", "password=hunter2")
    user = ("account", "user=ana")
    cases = {
        "password=hunter2": [],
        "password=hunter2 passwd=other": [],
        "user=ana https://example.test": [],
        BARE_KEY: [],
        "user=ana password=abc": [],
        "user=ana\npassword=hunter2": [user, password],
        "user=ana\n \r\npassword=hunter2": [],
        "[a]\nuser=bob\n[b]\nuser=ana\npassword=hunter2": [user, password],
        f"user=ana{'😀' * 50}password=hunter2": [user, password],
        f"user=ana{'😀' * 51}password=hunter2": [],
        f"password=hunter2{' ' * 50}user=ana": [password, user],
        "DB_HOST=db.example.test:5432 password=hunter2": [
            ("endpoint", "HOST=db.example.test:5432"),
            password,
        ],
        f"{ACCESS_ID}, {BARE_KEY}": [("access", ACCESS_ID), ("bare_key", BARE_KEY)],
        f"{ACCESS_ID}, {'word' * 10}": [("access", ACCESS_ID)],
        f"https://example.test/commit/{'ab12' * 10}": [("hex", "ab12" * 10)],
        "pg://ana:pw@db.example.test/x": [
            ("endpoint", "pg://ana:pw@db.example.test"),
            ("url_login", "://ana:pw@"),
        ],
    }
    findings = dict(scan_secrets(corpus(make_docs(cases)), reach=50).collect())
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (kind, text[start:end]) for kind, start, end in findings[doc_id]
        ] == expected


def test_bare_keys_are_detected_anywhere_in_scope_of_access_id(corpus):
    # These profiles are fake test data.
    access = f"aws_access_key_id = {ACCESS_ID}"
    key = f"aws_secret_access_key = {BARE_KEY}"
    token = f"aws_session_token = {'MadeUpSession' * 70}"
    cases = {
        f"[profile a]\n{access}\n{token}\n{key}": [BARE_KEY],
        f"[profile a]\n{key}\n{token}\n{access}": [BARE_KEY],
        f"[profile a]\n{access}\n{key}\n{access}": [BARE_KEY],
        f"[profile a]\n{access}\n{token}\n[profile b]\n{key}": [],
        f"[profile a]\n{token}\n{key}": [],
    }
    docs = corpus(make_docs(cases))
    findings = dict(scan_secrets(docs).collect())
    redacted = dict(redact_secrets(docs).select("doc_id", "text").collect())
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[start:end]
            for kind, start, end in findings[doc_id]
            if kind == "bare_key"
        ] == expected
        assert (BARE_KEY not in redacted[doc_id]) == bool(expected)


def test_redaction_merges_overlapping_spans(corpus):
    cases = {
        f'😀 token = "{"ab12" * 10}" and {ACCESS_ID}.': '😀 #" and #.',
        "user=ana password=hunter2": "# #",
        "password=hunter2": "password=hunter2",
        "": "",
        None: None,
    }
    docs = corpus(make_docs(cases))
    redacted_df = redact_secrets(docs, placeholder="#")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )
