"""Queries that build a panel's marts from a source directory and return its data for all filter combinations."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import panels
from tillhouse.dashboard.panels import PANELS
from tillhouse.marts.build import build_lazy_marts
from tillhouse.marts.exports import export_marts, read_marts
from tillhouse.sources.storage import materialize, run_concurrently, create_scratch_dir
from tillhouse.star.model import Model, load_source_model

log = logging.getLogger(__name__)


def mart_csv_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales mart as CSV, read it back and return the per-channel summary for every period."""
    marts = _publish_and_read_marts(
        load_source_model(spark, source_dir), ["mart_sales_kpi"]
    )
    return panels.channel_summary(marts["mart_sales_kpi"])


def dashboard_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five headline KPIs for every filter combination, read from the exported marts."""
    return panels.scorecard(
        _publish_and_read_marts(
            load_source_model(spark, source_dir), PANELS["scorecard"].marts
        )
    )


def dashboard_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scorecard's secondary KPIs for every filter combination."""
    return panels.card_details(
        _materialize_marts(
            load_source_model(spark, source_dir), PANELS["scorecard_details"].marts
        )
    )


def dashboard_ranked_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank provinces, statuses, payment methods, traffic sources and devices for every period and channel."""
    return panels.ranked_breakdowns(
        _materialize_marts(
            load_source_model(spark, source_dir).staged(), PANELS["rankings"].marts
        )
    )


def _materialize_marts(model: Model, mart_names: Sequence[str]) -> panels.Marts:
    marts = build_lazy_marts(model)
    return run_concurrently(
        model.spark, lambda name: materialize(marts[name]), mart_names
    )


def _publish_and_read_marts(model: Model, mart_names: Sequence[str]) -> panels.Marts:
    export_dir = create_scratch_dir(model.spark, "marts")
    for name, row_count in export_marts(
        model.spark, build_lazy_marts(model), export_dir, mart_names
    ).items():
        log.info("Exported %d rows of %s to %s", row_count, name, export_dir)
    return read_marts(model.spark, export_dir, mart_names, model.settings)
