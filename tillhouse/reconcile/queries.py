"""Run reconciliation checks on layers built from a source directory. A refresh runs them on the persisted layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.build import build_lazy_marts
from tillhouse.reconcile import controls
from tillhouse.sources.extract import read_extract
from tillhouse.sources.storage import run_concurrently
from tillhouse.star.build import build_lazy_star
from tillhouse.star.model import load_source_model


def reconcile_star_to_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare star schema row counts and sales with the sources, and count unknown members and unbalanced orders."""
    extract = read_extract(spark, source_dir)
    return controls.star_against_sources(
        extract, build_lazy_star(extract, share_orders=True)
    )


def reconcile_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the fact measure columns match each KPI's formula, per channel."""
    return controls.measures_against_formulas(load_source_model(spark, source_dir))


def reconcile_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile eleven mart totals against the fact tables."""
    model = load_source_model(spark, source_dir).staged()
    marts = build_lazy_marts(model)
    return controls.marts_against_facts(
        model,
        run_concurrently(spark, lambda name: marts[name], controls.RECONCILED_MARTS),
    )
