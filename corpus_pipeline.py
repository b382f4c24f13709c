"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

Each stage takes the session, the previous stage's output, and the source directory. Its result is materialized
as Parquet, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillhouse.functions.values import alias_columns
from tillhouse.llm.bpe import BytePairCodec
from tillhouse.llm.corpus import (
    NOT_SPACE,
    freeing_shuffles,
    sanitize_text,
    read_documents,
    get_tokenizer_path,
)
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import keep_known_languages, train_language_model
from tillhouse.llm.line_templates import drop_recurring_lines
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.queries import RANK_FILE
from tillhouse.session import build_session
from tillhouse.sources.storage import delete_materialized, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language.

    Null texts, empty texts and texts without letters are dropped. Only the text is classified, so ``lang`` may be null.
    """
    return keep_known_languages(docs.select(*COLUMNS), train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document containing each, then drop blank documents."""
    cleaned_df = drop_recurring_lines(docs.select(*COLUMNS), keep_first=True)
    return _recompute_n_chars(cleaned_df).filter(sanitize_text("text").rlike(NOT_SPACE))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group.

    Documents without words never count as duplicates and are kept.
    """
    return JaccardJoin(docs.select(*COLUMNS)).survivors()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the word count using cyclic source weights 3, 1, 2 and return the documents in training order.

    A document gets one row each time it is sampled, at most two, or none if it has no words. Null is a separate source.
    """
    return _recompute_n_chars(
        mix_sources(docs.select(*COLUMNS), assign_cyclic_weights(docs)).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode back to it. Null text yields no tokens.

    Row order is preserved within each file of the mix, and each file's rows have the mix's source proportions.
    """
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE))
    encoded_df = docs.select(*COLUMNS, codec.round_trip("text").alias("coded"))
    ids = col("coded.ids")
    round_trips = col("coded.decoded") == sanitize_text("text").cast("binary")
    token_columns = alias_columns(
        token_ids=ids, n_tokens=size(ids).cast("bigint"), round_trips=round_trips
    )
    return encoded_df.select("doc_id", "lang", "source", *token_columns)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each under ``spark.checkpoint.dir``."""
    source_df = docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        with freeing_shuffles(spark):
            previous_df, docs = docs, materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            delete_materialized(previous_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


if __name__ == "__main__":
    main()
