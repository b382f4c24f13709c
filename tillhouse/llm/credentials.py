"""Detect and redact secrets and related credential components in text.

Strong matches are always reported. Weak matches, such as a short password, username or server address, are too common
to report without a complementary match nearby. All candidates are extracted with their positions, and an interval
join then keeps the weak ones that have a supporting match nearby in the same scope (paragraph or section).
An access key id confirms every bare key in its scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.values import any_of, alias_columns, translate
from tillhouse.llm.corpus import with_unique_key, evaluate_once, sanitize_text
from tillhouse.sources.storage import materialize

# Maps each match kind to its role in a credential. The order breaks ties between spans with the same start.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "digest",
    "short_assign": "secret",
    "bare_key": "secret",
    "url_login": "secret",
    "account": "identifier",
    "endpoint": "endpoint",
}
STRONG_KINDS = ("assign", "access", "hex")

# The roles that confirm a weak match of each role. A digest next to an endpoint is usually just a checksum.
_COMPLEMENTARY_ROLES = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret", "digest"),
    "endpoint": ("secret",),
}

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_STRONG_VALUE_CHARS, _WEAK_VALUE_CHARS = 12, 4

# Patterns applied to every document.
_PRIMARY_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "bare_key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "url_login": r"://[^\s:/@]+:[^\s/@]+@",
}
# Patterns applied only to documents with a primary match. A blank line or a [section] header starts a new scope.
_CONTEXT_PATTERNS = {
    "account": rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}[\w.@+-]+",
    "endpoint": (
        r"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z0-9+]+://))[a-z0-9][a-z0-9.-]*(?::[0-9]+)?"
    ),
    "scope": r"\n[\x20\x09\x0D]*(?:\n|\[[\w .-]{1,80}\])",
}


def scan_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start and then by kind.

    Positions are zero-based code point offsets with an exclusive end. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. Null or clean text yields an empty array. These kinds are always
    reported:

    * ``assign``: a password, secret, token or API key set to 12 or more characters; the span includes the keyword.
    * ``access``: an access key id.
    * ``hex``: 16 or more lowercase hexadecimal digits.

    The other kinds in ``ROLES`` require a complementary match in the same scope, at most ``reach`` code points away.
    An access key id confirms a ``bare_key`` at any distance within its scope, since a long session token may separate
    them. Matching shuffles and materializes only positions, never the secret values.
    """
    keyed_docs = with_unique_key(docs.select("doc_id", "text"))
    return _with_spans(keyed_docs, reach).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, reach: int = 300, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans found by ``scan_secrets`` with ``placeholder``, merging overlapping and adjacent spans."""
    keyed_docs = with_unique_key(docs)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        _find_confirmed_candidates(keyed_docs, reach)
        .withColumn("covered", F.max("end").over(preceding_window))
        .withColumn("is_gap", col("covered").isNull() | (col("covered") < col("start")))
        .fillna({"covered": 0})
        .groupBy("key")
        .agg(
            *alias_columns(
                gaps=collect_list(when(col("is_gap"), struct("covered", "start"))),
                tail=F.max("end"),
            )
        )
    )

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        clean_segments = transform(
            sort_array("gaps"), lambda gap: slice_text(gap["covered"], gap["start"])
        )
        return array_join(
            array_append(clean_segments, slice_text(col("tail"), size(characters))),
            placeholder,
        )

    text = when(col("tail").isNull(), col("row.text")).otherwise(
        evaluate_once(split("row.text", ""), redact)
    )
    return (
        keyed_docs.join(gaps, "key", "left")
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(keyed_docs: DataFrame, reach: int) -> DataFrame:
    kind_rank = array_position(lit(list(ROLES)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, "end", "kind")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *alias_columns(**{key: span[key] for key in ("kind", "start", "end")})
        ),
    )
    spans_by_doc = (
        _find_confirmed_candidates(keyed_docs, reach)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    return keyed_docs.join(spans_by_doc, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _find_confirmed_candidates(keyed_docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus the weak matches confirmed by a complementary match."""
    if reach < 1:
        raise ValueError("The reach must be positive")
    candidates = materialize(_find_candidates(keyed_docs)).withColumn(
        "role", translate("kind", ROLES)
    )
    is_strong = col("kind").isin(*STRONG_KINDS)

    # Join on bins of width ``reach`` so the cost per candidate stays bounded in documents with many matches.
    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / reach)
        last_bin = floor((col("end") + margin) / reach)
        return df.withColumn("bin", explode(sequence(first_bin, last_bin)))

    weak = explode_bins(candidates.filter(~is_strong), reach).alias("weak")
    supporting = explode_bins(candidates, 0).alias("partner")
    join_conditions = [
        *(
            col(f"weak.{name}") == col(f"partner.{name}")
            for name in ("key", "scope", "bin")
        ),
        col("partner.start") <= col("weak.end") + reach,
        col("weak.start") <= col("partner.end") + reach,
        any_of(
            (col("weak.role") == role) & col("partner.role").isin(*complements)
            for role, complements in _COMPLEMENTARY_ROLES.items()
        ),
    ]
    confirmed_weak = weak.join(supporting, join_conditions, "left_semi").drop("bin")
    access_key_scopes = (
        candidates.filter(col("kind") == "access").select("key", "scope").distinct()
    )
    bare_keys = candidates.filter(col("kind") == "bare_key").join(
        access_key_scopes, ["key", "scope"], "left_semi"
    )
    return candidates.filter(is_strong).unionByName(
        confirmed_weak.unionByName(bare_keys).distinct()
    )


def _find_candidates(keyed_docs: DataFrame) -> DataFrame:
    """Return the ``key``, ``kind``, ``start``, ``end`` and ``scope`` index of every candidate match."""
    texts = keyed_docs.select("key", sanitize_text("row.text").alias("text"))
    primary_matches = concat(
        *(
            _extract_matches(kind, pattern)
            for kind, pattern in _PRIMARY_PATTERNS.items()
        )
    )
    context_matches = [
        _extract_matches(kind, pattern) for kind, pattern in _CONTEXT_PATTERNS.items()
    ]
    all_matches = evaluate_once(
        primary_matches,
        lambda primary: when(size(primary) > 0, concat(primary, *context_matches)),
    )
    matches = texts.select("key", inline(all_matches))

    end = F.sum("advance").over(Window.partitionBy("key", "pattern").orderBy("index"))
    scope = count_if(col("kind") == "scope").over(
        Window.partitionBy("key").orderBy("start")
    )
    return (
        matches.repartition("key")
        .select("key", "kind", *alias_columns(start=end - col("length"), end=end))
        .withColumn("scope", scope)
        .filter(col("kind").isin(*ROLES))
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """Return one struct per match in ``text``. ``advance`` is the distance from the previous match's end to its own."""

    def build_match_structs(matches: Column) -> Column:
        def build_struct(gap: Column, index: Column) -> Column:
            length = F.length(matches[index])
            fields = alias_columns(
                pattern=lit(kind),
                index=index,
                advance=F.length(gap) + length,
                length=length,
            )
            return struct(*fields, _classify_match(kind, matches[index]).alias("kind"))

        gaps = when(
            size(matches) > 0, F.slice(split("text", pattern), 1, size(matches))
        )
        return transform(coalesce(gaps, array()), build_struct)

    return evaluate_once(
        regexp_extract_all("text", lit(pattern), 0), build_match_structs
    )


def _classify_match(kind: str, match: Column) -> Column:
    """Return the kind of a regex match, or null if it does not qualify as a candidate."""
    if kind == "assign":
        value_length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(value_length >= _STRONG_VALUE_CHARS, "assign").when(
            value_length >= _WEAK_VALUE_CHARS, "short_assign"
        )
    if kind == "bare_key":
        return when(
            match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), kind
        )
    return lit(kind)
