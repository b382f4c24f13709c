"""Helpers for labelling and filtering mart dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.codes import CHANNELS, TOTALS


def totals(*dimensions: str) -> dict[str, str]:
    """Map each dimension to the label used for its total rows."""
    return {name: TOTALS[name] for name in dimensions}


def filter_to_totals(mart_df: DataFrame, *dimensions: str) -> DataFrame:
    """Filter to the total rows of the given dimensions, defaulting to all of the mart's rollup dimensions."""
    for name in dimensions or [name for name in TOTALS if name in mart_df.columns]:
        mart_df = mart_df.filter(col(name) == TOTALS[name])
    return mart_df


def channel_code() -> Column:
    """Map a fact row's ``channel_key`` to its ``channel`` code."""
    return CHANNELS.code("channel_key").alias("channel")
