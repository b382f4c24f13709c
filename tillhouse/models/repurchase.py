"""Predict which past buyers will repurchase, to identify customers at risk of churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillhouse import staging
from tillhouse.functions.dates import as_date, timestamp_ntz_lit
from tillhouse.functions.values import alias_columns
from tillhouse.models.logistic import with_predicted_probability
from tillhouse.operators.repeats import deduplicate
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize


def repurchase_likelihood(extract: Extract, cut_off: date) -> DataFrame:
    """Score each known customer with a sale before the cutoff, and include the actual ``repurchased`` outcome.

    The model trains on a snapshot one prediction horizon earlier, so all training labels are known by the cutoff.
    """
    training_cut_off = cut_off - timedelta(days=extract.settings.repurchase_days)
    features = [
        log("days_since_last_sale"),
        col("days_since_last_sale") / 365,
        log("days_since_first_sale"),
        log("prior_sales"),
        log1p("recent_sales"),
        log1p("visit_days"),
        log1p("recent_visit_days"),
    ]
    features_df = materialize(
        build_buyer_features(extract, [training_cut_off, cut_off])
    )
    training_snapshot_df = features_df.filter(col("cut_off") == training_cut_off)
    training_df = training_snapshot_df.select(
        "*", *alias_columns(label="repurchased", weight=lit(1))
    )
    predictions_df = with_predicted_probability(
        features_df.filter(col("cut_off") == cut_off),
        "repurchase_probability",
        training_df,
        features,
    )
    return predictions_df.select(
        "customer_id",
        "prior_sales",
        "days_since_last_sale",
        "repurchased",
        "repurchase_probability",
    )


def build_buyer_features(extract: Extract, cut_offs: list[date]) -> DataFrame:
    """Build point-in-time features per buyer and ``cut_off``, with a label for repurchase within the horizon."""
    horizon_days = extract.settings.repurchase_days
    exploded_cut_offs = explode(lit(cut_offs)).alias("cut_off")

    def days_before_cut_off(date_col: str) -> Column:
        return datediff("cut_off", as_date(date_col))

    sales_df = extract["sales_order"].filter(staging.is_sale(extract.settings))
    order_age_days = days_before_cut_off("order_date")
    purchases_df = (
        deduplicate(sales_df.select("order_id", "customer_id", "order_date"))
        .select("*", exploded_cut_offs)
        .groupBy("customer_id", "cut_off")
        .agg(
            *alias_columns(
                prior_sales=count_if(order_age_days > 0),
                recent_sales=count_if(order_age_days.between(1, horizon_days)),
                days_since_last_sale=F.min(when(order_age_days > 0, order_age_days)),
                days_since_first_sale=F.max(order_age_days),
                repurchased=bool_or(order_age_days.between(1 - horizon_days, 0)),
            )
        )
    )
    visit_age_days = days_before_cut_off("day")
    visits_df = (
        staging.logged_in_sessions(extract)
        .filter(col("started_at") < timestamp_ntz_lit(max(cut_offs)))
        .select("customer_id", as_date("started_at").alias("day"))
        .distinct()
        .select("*", exploded_cut_offs)
        .groupBy("customer_id", "cut_off")
        .agg(
            *alias_columns(
                visit_days=count_if(visit_age_days > 0),
                recent_visit_days=count_if(visit_age_days.between(1, horizon_days)),
            )
        )
    )
    return (
        purchases_df.filter(col("prior_sales") > 0)
        .join(visits_df, ["customer_id", "cut_off"], "left")
        .join(extract["customer_account"], "customer_id", "left_semi")
        .fillna(0, ["visit_days", "recent_visit_days"])
    )
