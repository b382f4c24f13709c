"""Approximate aggregates from bounded-size sketches, for breakdowns the exact marts do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tillhouse import staging
from tillhouse.codes import ALL_MEMBERS, ALL_PROVINCES, TRAFFIC_SOURCES, UNKNOWN_LABEL
from tillhouse.functions.dates import as_date, month_key, seconds_between
from tillhouse.functions.values import alias_columns
from tillhouse.operators.periods import labelled_cube, period_cube
from tillhouse.operators.skew import lookup_ignoring_duplicates
from tillhouse.sources.extract import Extract

# 2**15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
SKETCH_PRECISION = 15

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_daily_user_sketches(extract: Extract) -> DataFrame:
    """Build a HyperLogLog sketch of known customers for each ``day`` and traffic ``source``."""
    accounts = extract["customer_account"].select("customer_id")
    sessions = staging.logged_in_sessions(extract).withColumns(
        {"day": as_date("started_at"), "source_key": TRAFFIC_SOURCES.key("source")}
    )
    return (
        lookup_ignoring_duplicates(sessions, accounts, "customer_id", "left_semi")
        .groupBy("day", "source_key")
        .agg(hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("users"))
        .select("day", TRAFFIC_SOURCES.code("source_key").alias("source"), "users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users per period and traffic source by merging the daily sketches."""
    monthly_sketches = sketches.groupBy(month_key("day").alias("month"), "source").agg(
        hll_union_agg("users").alias("users")
    )
    estimate = hll_sketch_estimate(hll_union_agg("users")).alias("active_users")
    return period_cube(monthly_sketches, [estimate], {"source": ALL_MEMBERS})


def estimate_delivery_percentiles(extract: Extract) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery time in seconds by carrier and province, including totals."""
    deliveries = staging.with_destination(extract, staging.deliveries(extract)).select(
        coalesce("carrier", lit(UNKNOWN_LABEL)).alias("carrier"),
        "province",
        seconds_between("order_date", "delivered_at").alias("seconds"),
    )
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    measures = alias_columns(
        shipments=count("*"),
        **{name: quantiles[index] for index, name in enumerate(QUANTILES)},
    )
    return labelled_cube(
        deliveries, measures, {"carrier": ALL_MEMBERS, "province": ALL_PROVINCES}
    )
