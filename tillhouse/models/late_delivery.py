"""Predict late deliveries at order time so that customers can be notified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tillhouse import staging
from tillhouse.codes import PAYMENT_METHODS
from tillhouse.functions.dates import days_between, iso_weekday, timestamp_ntz_lit
from tillhouse.functions.values import column, alias_columns
from tillhouse.models.logistic import (
    NUM_FOLDS,
    fit_target_encoding,
    apply_target_encoding,
    with_predicted_probability,
)
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize


def late_delivery_risk(extract: Extract, cut_off: date) -> DataFrame:
    """Train on deliveries completed before the cutoff and score those ordered on or after it.

    Returns ``shipment_id``, the actual outcome ``is_late``, and the predicted ``late_probability``.
    All features are categorical, so the model trains on counts per feature combination regardless of history size.
    Every destination and carrier is target-encoded with its own late rate, with no cardinality limit.
    """
    settings = extract.settings
    payment_methods_df = (
        extract["payment"]
        .groupBy("order_id")
        .agg(min_by(PAYMENT_METHODS.key("method"), "payment_id").alias("method"))
    )
    deliveries_df = lookup(
        staging.deliveries(extract),
        payment_methods_df,
        "order_id",
        like=extract["shipment"],
    )
    missed_dispatch_cut_off = (
        hour("order_date") >= settings.dispatch_cutoff_hour
    ).cast("int")
    features = {
        "destination": "province_id",
        "carrier": "carrier",
        "method": "method",
        "half_day_of_week": iso_weekday("order_date") * 2 + missed_dispatch_cut_off,
    }
    features_df = materialize(
        staging.with_province_id(extract, deliveries_df).select(
            "shipment_id",
            "order_date",
            "delivered_at",
            (
                days_between("order_date", "delivered_at") > settings.late_after_days
            ).alias("is_late"),
            *(
                coalesce(column(expr).cast("string"), lit("")).alias(name)
                for name, expr in features.items()
            ),
        )
    )
    fold = pmod(xxhash64("shipment_id"), lit(NUM_FOLDS)).cast("int")
    training_df = materialize(
        features_df.filter(
            greatest("order_date", "delivered_at") < timestamp_ntz_lit(cut_off)
        )
        .groupBy(*alias_columns(label="is_late", fold=fold), *features)
        .agg(count("*").alias("weight"))
        .select(xxhash64("*").alias("combination"), "*")
    )
    scoring_df = features_df.filter(
        col("order_date") >= timestamp_ntz_lit(cut_off)
    ).withColumn("fold", lit(NUM_FOLDS))
    encoding_df = materialize(fit_target_encoding(training_df, list(features)))
    scoring_df, training_df = (
        apply_target_encoding(df, encoding_df, list(features))
        for df in (scoring_df, training_df)
    )
    predictions_df = with_predicted_probability(
        scoring_df,
        "late_probability",
        materialize(training_df),
        list(map(col, features)),
    )
    return predictions_df.select("shipment_id", "is_late", "late_probability")
