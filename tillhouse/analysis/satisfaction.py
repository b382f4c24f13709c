"""Analysis of how delivery time affects customer satisfaction scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    floor,
    isnotnull,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tillhouse import staging
from tillhouse.codes import HIGHEST_SCORE, LOWEST_SCORE
from tillhouse.functions.dates import SECONDS_PER_DAY, as_date, seconds_between
from tillhouse.functions.numbers import mean
from tillhouse.functions.values import alias_columns
from tillhouse.marts.cells import totals
from tillhouse.operators.periods import labelled_cube
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.timeline import asof_join_max
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize


def match_responses_to_deliveries(extract: Extract) -> DataFrame:
    """Match each NPS response to the delivery it most likely rates and add that delivery's ``days_to_door``.

    Responses have no order ID, so an as-of join picks the latest delivery for the same customer and channel that
    was survey-eligible at response time. Unmatched responses are dropped.
    """
    identified = extract["nps_response"].filter(isnotnull("customer_id"))
    responses = deduplicate(
        identified.select(
            "nps_id", "customer_id", "channel_id", "score", "responded_at"
        )
    )
    eligible_from = date_add(
        as_date("delivered_at"), extract.settings.survey_days_after_delivery
    )
    deliveries = staging.deliveries(extract)
    candidate_deliveries = deliveries.select(
        "customer_id",
        "channel_id",
        eligible_from.cast("timestamp_ntz").alias("responded_at"),
        struct(
            "delivered_at", "shipment_id", "order_date", "shipping_address_id"
        ).alias("delivery"),
    )
    skew_proxies = [identified, staging.order_skew_proxy(extract, deliveries)]
    joined = asof_join_max(
        responses,
        candidate_deliveries,
        ["customer_id", "channel_id"],
        "responded_at",
        like=skew_proxies,
    )
    return (
        joined.filter(isnotnull("delivery"))
        .select("nps_id", "score", "delivery.*")
        .withColumn(
            "days_to_door",
            seconds_between("order_date", "delivered_at") / SECONDS_PER_DAY,
        )
    )


def nps_by_delivery_delay(extract: Extract) -> DataFrame:
    """Compute the response count and NPS, grouped by delivery time in whole days."""
    return (
        match_responses_to_deliveries(extract)
        .groupBy(floor("days_to_door").cast("int").alias("days_to_door"))
        .agg(*alias_columns(responses=count("*"), nps=mean(staging.nps_points(), 1)))
    )


def score_delay_regression(extract: Extract) -> DataFrame:
    """Fit a least-squares regression of valid scores on delivery days, per destination province and overall."""
    valid_responses = match_responses_to_deliveries(extract).filter(
        col("score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    ratings = materialize(
        valid_responses.select("nps_id", "score", "days_to_door", "shipping_address_id")
    )
    score = col("score").cast("double")
    days = col("days_to_door")

    # The floating-point variance of a constant column may not be exactly 0, so compare min and max instead.
    days_vary = F.min(days) < F.max(days)
    scores_vary = F.min(score) < F.max(score)
    regression_aggs = alias_columns(
        responses=count("*"),
        intercept=when(days_vary, regr_intercept(score, days)),
        slope_per_day=when(days_vary, regr_slope(score, days)),
        r_squared=when(days_vary & scores_vary, regr_r2(score, days)),
    )
    return labelled_cube(
        staging.with_destination(extract, ratings, like=ratings),
        regression_aggs,
        totals("province"),
    )
