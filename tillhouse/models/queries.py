"""Entry points that train and score each model on a source directory using the configured cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.late_delivery import late_delivery_risk
from tillhouse.models.repurchase import repurchase_likelihood
from tillhouse.sources.extract import read_extract


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each delivery takes over a week, using features known at order time."""
    extract = read_extract(spark, source_dir)
    return late_delivery_risk(extract, extract.settings.late_delivery_cut_off)


def repurchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each past buyer repurchases within 90 days."""
    extract = read_extract(spark, source_dir)
    return repurchase_likelihood(extract, extract.settings.repurchase_cut_off)
