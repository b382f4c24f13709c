"""Build and write the full star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key_to_month_key
from tillhouse.sources.extract import Extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.storage import run_concurrently, store, write_tables
from tillhouse.star.dimensions import BUILDERS
from tillhouse.star.facts import FactLoader
from tillhouse.star.schemas import DIMENSIONS, FACTS, STAR, first_date_key


def build_lazy_star(
    extract: Extract, share_orders: bool = False
) -> Mapping[str, DataFrame]:
    """Return the sixteen star schema tables as lazy queries over the extract.

    With ``share_orders``, orders are staged once and reused by all fact tables that depend on them.
    """
    loader = FactLoader(extract).staged() if share_orders else FactLoader(extract)
    return LazyTables(
        STAR,
        lambda name: loader.fact(name) if name in FACTS else BUILDERS[name](extract),
    )


def write_star(
    extract: Extract, output_dir: str, partition_facts: bool = False
) -> dict[str, DataFrame]:
    """Write the dimension tables, then the fact tables using keys from the written dimensions.

    With ``partition_facts``, each fact table is partitioned by the month of its first date key. This adds a sort
    and produces more files, but lets date range queries skip irrelevant files.
    """
    dimensions = write_tables(
        extract.spark,
        LazyTables(DIMENSIONS, lambda name: BUILDERS[name](extract)),
        output_dir,
    )
    loader = FactLoader(extract, dimensions).staged()

    def write_fact(name: str) -> DataFrame:
        return store(
            loader.fact(name),
            output_dir,
            name,
            date_key_to_month_key(first_date_key(name)) if partition_facts else None,
        )

    return dimensions | run_concurrently(extract.spark, write_fact, FACTS)
