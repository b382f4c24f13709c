"""Fixtures that build tables from synthetic documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import Doc, with_conflicting_columns, write_documents
from tillhouse.llm.corpus import read_documents


@pytest.fixture(scope="session")
def corpus_dir(
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[[Sequence[Doc]], str]:
    """Return a factory that writes documents to a new source directory."""
    return lambda docs: write_documents(tmp_path_factory.mktemp("corpus"), docs)


@pytest.fixture(scope="session")
def corpus(
    spark: SparkSession, corpus_dir: Callable[[Sequence[Doc]], str]
) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames with extra columns that collide with operators' internal names."""
    return lambda docs, session=spark: with_conflicting_columns(
        read_documents(session, corpus_dir(docs))
    )
