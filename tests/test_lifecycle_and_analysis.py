"""Tests for business rules and analysis queries on hand-built rows, and for the accuracy of approximate counts."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit

from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.extracts import (
    customer,
    line,
    build_order_tables,
    order,
    payment,
    product,
    response,
    session,
    shipment,
)
from tillhouse import catalog
from tillhouse.analysis import estimates
from tillhouse.analysis import queries as analysis
from tillhouse.lifecycle import queries as lifecycle
from tillhouse.sources.extract import Extract


def test_order_delivered_after_cutoff_is_reported_as_shipped(spark, source):
    in_transit = shipment(
        1, shipped_at="2025-05-14 23:59:59", delivered_at="2025-05-15 00:00:00"
    )
    source_dir = source(
        **build_order_tables(
            order(1), order(2, order_date="2025-05-15"), shipment=[in_transit]
        )
    )
    assert collect_sorted_rows(
        lifecycle.order_status_as_of(spark, source_dir).drop("paid_at")
    ) == [(1, "PAID", "PAID", "SHIPPED", datetime(2025, 5, 14, 23, 59, 59), None)]


def test_same_day_dispatch_is_promised_for_payments_before_1pm(spark, source):
    paid_times = [
        "2024-03-08 12:59:59",
        "2024-03-08 13:00:00",
        "2024-04-30 13:00:00",
        None,
    ]
    payments = [payment(n, paid_at=ts) for n, ts in enumerate(paid_times)]
    source_dir = source(payment=payments, shipment=list(map(shipment, range(4))))
    promised_dates_df = lifecycle.promised_delivery_dates(spark, source_dir)
    assert collect_sorted_rows(
        promised_dates_df.select("promised_dispatch_date", "promised_delivery_date")
    ) == [
        (date(2024, 3, 8), date(2024, 3, 15)),
        (date(2024, 3, 11), date(2024, 3, 18)),
        (date(2024, 5, 2), date(2024, 5, 9)),
    ]


def test_discounts_are_rounded_per_line_and_apply_only_to_online_orders(spark, source):
    orders = [
        order(1, order_date="2024-11-29"),
        order(2, order_date="2024-05-15 23:59:59", shipping_address_id=9999),
        order(3, order_date="2024-05-15", channel_id=2, shipping_address_id=9999),
    ]
    lines = [line(key, order_id=key % 3 + 1) for key in range(6)]
    source_dir = source(
        **build_order_tables(
            *orders, sales_order_item=lines, product=[product(1, list_price="0.30")]
        )
    )
    repriced_rows = collect_sorted_rows(lifecycle.reprice_orders(spark, source_dir))
    assert [
        [None if value is None else str(value) for value in row[1:]]
        for row in repriced_rows
    ] == [
        ["0.10", "0.50", "0.11", "10.00", "10.61", "120.39"],
        ["0.12", "0.48", "0.10", "0.00", "0.58", "130.42"],
        ["0.00", "0.60", "0.13", None, None, None],
    ]


def test_sale_is_attributed_to_most_recently_started_active_session(spark, source):
    sessions = [
        session(1, started_at="2024-03-01 00:00:00", ended_at=None, source="direct"),
        session(
            2,
            started_at="2024-03-04 11:00:00",
            ended_at="2024-03-04 12:00:00",
            source="organic",
        ),
        session(
            3,
            started_at="2024-03-04 11:30:00",
            ended_at="2024-03-04 11:59:59",
            source="ads",
        ),
    ]
    source_dir = source(
        sales_order=[order(1), order(2), order(3, order_date="2024-03-04 12:00:01")],
        web_session=sessions,
    )
    assert collect_sorted_rows(
        analysis.session_conversion_by_source(spark, source_dir)
    ) == [
        ("ads", 1, 0, 0, 0, 0.0),
        ("direct", 1, 1, 1, 131, 1.0),
        ("organic", 1, 1, 2, 262, 1.0),
    ]


def test_failed_payment_is_recovered_by_strictly_later_sale_within_one_week(
    spark, source
):
    retry_times = ["2024-03-04 12:00:00", "2024-03-11 12:00:00", "2024-03-11 12:00:01"]
    failed_orders = [
        order(n, customer_id=n, status="CANCELLED", total_amount=10**n)
        for n in range(3)
    ]
    sales = [
        order(10 + n, customer_id=n, order_date=ts) for n, ts in enumerate(retry_times)
    ]
    payments = [payment(n, status="FAILED") for n in range(3)] + [
        payment(10 + n) for n in range(3)
    ]
    recovery_df = analysis.failed_payment_recovery(
        spark, source(**build_order_tables(*failed_orders, *sales, payment=payments))
    )
    assert collect_sorted_rows(recovery_df) == [
        ("CARD", 3, 1, Decimal(111), Decimal(101), 0.3333)
    ]


def test_nps_response_matches_latest_delivery_at_least_one_week_old(spark, source):
    shipments = [
        shipment(1, delivered_at="2024-03-04 10:00:00"),
        shipment(2, delivered_at="2024-03-08 10:00:00"),
    ]
    responses = [
        response(1, score=0, responded_at="2024-03-10 23:59:59"),
        response(2, score=10, responded_at="2024-03-14 23:59:59"),
        response(3, score=6, responded_at="2024-03-15 00:00:00"),
    ]
    source_dir = source(
        **build_order_tables(
            order(1), order(2), shipment=shipments, nps_response=responses
        )
    )
    assert collect_sorted_rows(analysis.nps_by_delivery_delay(spark, source_dir)) == [
        (-1, 1, 100.0),
        (3, 1, -100.0),
    ]
    fit = (
        analysis.score_delay_regression(spark, source_dir)
        .filter(col("province") == "Todas")
        .first()
    )
    assert fit[1:] == pytest.approx((2, 10 - 1 / 12, -1, 1))


def test_accounts_link_transitively_but_not_via_unknown_customers_or_store_addresses(
    spark, source
):
    emails = ["a@example.test", "a@example.test", "A@example.test", "", "", None]
    customer_addresses = [
        (1, 2001),
        (2, 2001),
        (2, 2002),
        (9, 2002),
        (9, 2003),
        (3, 2003),
        (4, 1000),
        (5, 1000),
    ]
    source_dir = source(
        customer_account=[customer(n, email=email) for n, email in enumerate(emails)],
        sales_order=[
            order(n, customer_id=cust_id, shipping_address_id=addr_id)
            for n, (cust_id, addr_id) in enumerate(customer_addresses)
        ],
    )
    assert collect_sorted_rows(analysis.linked_customer_groups(spark, source_dir)) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_active_users_are_estimated_within_five_percent(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    exact_rows = (
        connect_duckdb(source_dir)
        .sql(catalog.get_sql_definition("exact_active_users"))
        .fetchall()
    )
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(analysis.approx_active_users(spark, source_dir))
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.05, abs=2
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    users_df = spark.range(400_000).toDF("customer_id")
    sessions_df = users_df.select(
        col("customer_id").alias("session_id"),
        "customer_id",
        explode(lit(["2024-01-01", "2024-02-01"]).cast("array<timestamp_ntz>")).alias(
            "started_at"
        ),
        lit("ads").alias("source"),
    )
    sketches_df = estimates.build_daily_user_sketches(
        Extract(spark, {"customer_account": users_df, "web_session": sessions_df}.get)
    )
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 40_000
    rows = estimates.estimate_active_users(sketches_df).collect()
    assert [row.active_users for row in rows] == pytest.approx(
        [400_000] * 8, abs=10_000
    )
