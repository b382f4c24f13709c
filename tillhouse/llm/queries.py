"""Queries that run each corpus operator with its production settings on a directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.functions.values import alias_columns
from tillhouse.llm.bpe import BytePairCodec
from tillhouse.llm.corpus import read_documents, get_tokenizer_path
from tillhouse.llm.credentials import STRONG_KINDS, scan_secrets
from tillhouse.llm.exact_dedup import DigestIndex
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_templates import drop_recurring_lines
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.sharding import shard_documents, text_size_bytes
from tillhouse.llm.token_counts import COUNT_COLUMNS, count_tokens, read_word_pieces
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import create_scratch_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE))
    tokenized = read_documents(spark, source_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        *alias_columns(
            n_tokens=size("coded.ids").cast("bigint"),
            ids_sha256=sha2(
                array_join(col("coded.ids").cast("array<string>"), " "), 256
            ),
            decoded_sha256=sha2("coded.decoded", 256),
        ),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, source_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def word_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    pieces = read_word_pieces(get_tokenizer_path(WORD_PIECE_FILE))
    return count_tokens(read_documents(spark, source_dir), pieces).select(
        "doc_id", *COUNT_COLUMNS
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's link count (Jaccard >= 0.75 on five-word shingles) and connected component."""
    return JaccardJoin(
        read_documents(spark, source_dir).select("doc_id", "text")
    ).components_with_link_counts()


def shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write shards of at most 64 MiB of text to a scratch directory and return each document's shard assignment."""
    shards = shard_documents(read_documents(spark, source_dir)).write(
        create_scratch_dir(spark, "shards")
    )
    assignments = shards.documents.select(
        "doc_id", text_size_bytes("text").alias("n_bytes"), "shard"
    )
    return lookup(assignments, shards.directory, "shard", "inner")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 150% of the corpus, cycling source weights 3, 1, 2."""
    docs = read_documents(spark, source_dir).select("doc_id", "text", "source")
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the corpus with a new digest index and return the retained copy for each document."""
    index = DigestIndex(spark, create_scratch_dir(spark, "digests"))
    return index.add(read_documents(spark, source_dir), batch="documents")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret count per kind in ``STRONG_KINDS``, a digest of those spans, and all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_spans(*STRONG_KINDS)), 256),
            spans=format_spans(col("spans")),
        ),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five distinct texts, or at least two if over 50 words."""
    return drop_recurring_lines(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
