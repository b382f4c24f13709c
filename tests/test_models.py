"""Tests for model output rows, holdout AUC against simple baselines, and data leakage past the cutoff."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.extracts import address, build_order_tables, order, session, shipment
from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.models import logistic
from tillhouse.models import queries as models
from tillhouse.models.repurchase import build_buyer_features, repurchase_likelihood
from tillhouse.sources.extract import Extract, read_extract

DELIVERIES_SQL = """
    WITH examples AS (
        SELECT DISTINCT shipment_id, province_id, order_date, delivered_at,
               date_diff('minute', order_date, delivered_at) >= 10152 AS is_late
        FROM shipment JOIN sales_order USING (order_id) LEFT JOIN address ON address_id = shipping_address_id
        WHERE shipment.status = 'DELIVERED' AND delivered_at IS NOT NULL
    ),
    history AS (SELECT * FROM examples WHERE delivered_at < DATE '2025-05-01')
    SELECT shipment_id, is_late,
           coalesce((SELECT avg(is_late::INT) FROM history WHERE province_id = examples.province_id),
                    (SELECT avg(is_late::INT) FROM history)) AS province_late_share
    FROM examples WHERE order_date >= DATE '2025-05-01'
"""

BUYERS_SQL = """
    SELECT customer_id, count(DISTINCT order_id) FILTER (days_ago > 0) AS prior_sales,
           (min(days_ago) FILTER (days_ago > 0))::INT AS days_since_last_sale,
           bool_or(days_ago <= 0 AND days_ago > -90) AS repurchased
    FROM (SELECT *, DATE '2025-07-01' - order_date::DATE AS days_ago FROM sales_order)
    SEMI JOIN customer_account USING (customer_id)
    WHERE status IN ('PAID', 'FULFILLED')
    GROUP BY customer_id HAVING prior_sales > 0
"""


def area_under_curve(predictions: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in predictions if not label)
    positives = [score for label, score in predictions if label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


def test_late_delivery_auc_matches_or_exceeds_province_baseline(spark, history_dir):
    predictions = collect_sorted_rows(models.late_delivery_model(spark, history_dir))
    baseline = sorted(connect_duckdb(history_dir).sql(DELIVERIES_SQL).fetchall())
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert (
        area_under_curve([row[1:] for row in predictions])
        > area_under_curve([row[1:] for row in baseline]) - 0.01
    )


def test_late_delivery_model_handles_many_provinces_without_overfitting_rare_carriers(
    either_spark, source
):
    rng, orders, shipments = random.Random(0), [], []
    for key in range(12_000):
        order_date = date(2025, 1 + 5 * (key % 2), 1)
        address_id = rng.randrange(150)
        delivered_at = order_date + timedelta(
            days=9 if rng.random() < address_id / 150 else 2
        )
        orders.append(order(key, order_date=order_date, shipping_address_id=address_id))
        shipments.append(
            shipment(
                key, carrier=f"van {rng.randrange(4_000)}", delivered_at=delivered_at
            )
        )
    addresses = [address(key, province_id=key) for key in range(150)]
    source_dir = source(sales_order=orders, shipment=shipments, address=addresses)
    predictions = collect_sorted_rows(
        models.late_delivery_model(either_spark, source_dir)
    )
    baseline = connect_duckdb(source_dir).sql(DELIVERIES_SQL).fetchall()
    assert (
        area_under_curve([row[1:] for row in predictions])
        > area_under_curve([row[1:] for row in baseline]) - 0.01
    )


def test_buyer_features_count_all_visit_days_before_cutoff(spark, source):
    days = ["2020-01-01", "2025-06-30", "2025-06-30 12:00:00", "2025-07-01"]
    source_dir = source(
        **build_order_tables(
            order(1),
            web_session=[session(key, started_at=day) for key, day in enumerate(days)],
        )
    )
    features = build_buyer_features(
        read_extract(spark, source_dir), [date(2025, 7, 1)]
    ).first()
    assert (features.visit_days, features.recent_visit_days) == (2, 1)


def test_fit_raises_convergence_error_at_max_iterations(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_ITERATIONS", 1)
    with pytest.raises(logistic.NotConverged):
        models.repurchase_model(spark, sample_dir)


def test_repurchase_auc_matches_or_exceeds_recency_baseline(spark, history_dir):
    predictions = collect_sorted_rows(models.repurchase_model(spark, history_dir))
    assert [row[:4] for row in predictions] == sorted(
        connect_duckdb(history_dir).sql(BUYERS_SQL).fetchall()
    )
    baseline_auc = area_under_curve(
        [(repurchased, -days) for _, _, days, repurchased, _ in predictions]
    )
    assert area_under_curve([row[3:] for row in predictions]) > baseline_auc - 0.01


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("model", "definition"),
    [
        (
            models.late_delivery_model,
            f"SELECT shipment_id, is_late FROM ({DELIVERIES_SQL})",
        ),
        (models.repurchase_model, BUYERS_SQL),
    ],
    ids=["late_delivery", "repurchase"],
)
def test_every_row_gets_a_probability(
    spark_at_scale, request, folder, model, definition
):
    source_dir = request.getfixturevalue(folder)
    predictions_df = model(spark_at_scale, source_dir)
    assert_matches_sql(
        predictions_df.drop(predictions_df.columns[-1]), definition, source_dir
    )
    assert all(0 <= row[-1] <= 1 for row in predictions_df.collect())


def test_probability_defaults_to_half_without_training_data(spark, source):
    source_dir = source(
        **build_order_tables(
            order(1, order_date="2025-06-01"),
            shipment=[shipment(1, delivered_at="2025-06-20")],
        )
    )
    assert collect_sorted_rows(models.late_delivery_model(spark, source_dir)) == [
        (1, True, 0.5)
    ]
    assert collect_sorted_rows(models.repurchase_model(spark, source_dir)) == [
        (1, 1, 30, False, 0.5)
    ]


def test_repurchase_scores_do_not_leak_post_cutoff_data(spark, sample_dir):
    full_extract = read_extract(spark, sample_dir)
    cutoff = full_extract.settings.repurchase_cut_off
    pre_cutoff_tables = {
        "customer_account": full_extract["customer_account"].drop("status"),
        "sales_order": full_extract["sales_order"].filter(
            col("order_date") < timestamp_ntz_lit(cutoff)
        ),
        "web_session": full_extract["web_session"].filter(
            col("started_at") < timestamp_ntz_lit(cutoff)
        ),
    }

    def predict(extract: Extract) -> dict[int, float]:
        return dict(
            repurchase_likelihood(extract, cutoff)
            .select("customer_id", "repurchase_probability")
            .collect()
        )

    assert predict(Extract(spark, pre_cutoff_tables.get)) == pytest.approx(
        predict(full_extract), abs=1e-6
    )
