"""Star schema and mart tests with hand-computed results, to catch bugs shared by a job and its SQL definition."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.extracts import (
    address,
    customer,
    line,
    build_order_tables,
    order,
    payment,
    product,
    province,
    response,
    session,
    shipment,
)
from tillhouse.config import Settings
from tillhouse.marts import queries as marts
from tillhouse.marts.cells import filter_to_totals
from tillhouse.operators.skew import detect_hot_keys
from tillhouse.plans.queries import order_load_rejects
from tillhouse.reports import queries as reports
from tillhouse.reports.experience import top_detractor_comments_for_months
from tillhouse.sources.extract import read_extract
from tillhouse.staging import order_skew_proxy
from tillhouse.star import queries as star
from tillhouse.star.conformed import loaded_orders
from tillhouse.star.model import SourceModel


def test_sales_kpis_for_sale_and_cancelled_order(spark, source):
    cancelled = order(2, status="CANCELLED", total_amount="50", order_date="2024-04-01")
    mart = marts.mart_sales_kpi(
        spark, source(**build_order_tables(order(1), order(1), cancelled))
    )
    kpis_by_period = {
        row.period: row[4:]
        for row in filter_to_totals(mart, "channel", "province").collect()
    }
    assert kpis_by_period["Todo"] == (
        2,
        1,
        1,
        0.5,
        131,
        110,
        21,
        10,
        50,
        131.0,
        110.0,
        121.0,
    )
    assert kpis_by_period["2024-04"] == (
        1,
        0,
        1,
        0.0,
        0,
        0,
        None,
        None,
        50,
        None,
        None,
        None,
    )


def test_orders_are_loaded_or_rejected_with_first_failed_check(spark, source):
    source_dir = source(
        sales_order=[
            order(1, customer_id=9, store_id=9, shipping_address_id=9),
            order(2, channel_id=3),
            order(3, channel_id=3, status=None),
            order(4, status="paid"),
            *map(order, (5, 6, 7)),
        ],
        sales_order_item=[line(key) for key in (1, 3, 4, 5, 6, 7)],
        payment=[
            payment(1),
            payment(1),
            payment(6, method=None),
            payment(60, order_id=6),
            payment(7, method="CARD "),
        ],
    )
    loaded = star.fact_sales_order(spark, source_dir).select(
        "order_id", "customer_key", "store_key", "province_key"
    )
    assert collect_sorted_rows(loaded) == [(1, -1, -1, -1)]
    assert dict(
        order_load_rejects(spark, source_dir).select("order_id", "reason").collect()
    ) == {
        2: "no_items",
        3: "unknown_channel",
        4: "unknown_status",
        5: "no_payment",
        6: "several_payments",
        7: "unknown_method",
    }


def test_home_province_ranks_by_frequency_then_recency_and_excludes_stores(
    spark, source
):
    source_dir = source(
        **build_order_tables(
            *[order(1, shipping_address_id=1001)] * 3,
            order(
                2, shipping_address_id=1002, order_date="2024-06-01", status="CANCELLED"
            ),
            order(3, customer_id=2, shipping_address_id=1),
            province=[province(1), province(2, name="Sur")],
            address=[address(1), address(1001), address(1002, province_id=2)],
            customer_account=[customer(2), customer(1)],
        )
    )
    home_provinces = star.dim_customer(spark, source_dir).select(
        "customer_key", "customer_id", "province_name"
    )
    assert collect_sorted_rows(home_provinces) == [
        (-1, None, None),
        (1, 1, "Sur"),
        (2, 2, None),
    ]


def test_products_are_grouped_by_name_and_ties_share_rank(spark, source):
    products = [product(key, name=name) for key, name in enumerate("aabc")]
    lines = [
        line(key, order_id=1, product_id=key, line_total=total)
        for key, total in enumerate([4, 6, 10, 5])
    ]
    source_dir = source(
        **build_order_tables(order(1), product=products, sales_order_item=lines)
    )
    ranks = filter_to_totals(marts.mart_sales_product(spark, source_dir)).select(
        "product", "rank_in_period", "share_of_period"
    )
    assert collect_sorted_rows(ranks) == [("a", 1, 0.4), ("b", 1, 0.4), ("c", 3, 0.2)]
    assert collect_sorted_rows(marts.mart_product_leaders(spark, source_dir)) == [
        ("a", 1, 1, 1),
        ("b", 1, 1, 0),
        ("c", 1, 0, 0),
    ]


def test_detractor_comments_are_ranked_across_selected_months(spark, source):
    comments = [
        (7, "slow"),
        (7, "torn"),
        (7, "torn"),
        (8, "slow"),
        (8, "slow"),
        (8, "Slow"),
        (9, "torn"),
        (9, "torn"),
    ]
    rows = [
        response(i, score=0, comment=text, responded_at=date(2024, month, 1))
        for i, (month, text) in enumerate(comments)
    ]
    model = SourceModel(read_extract(spark, source(nps_response=rows)))
    top_comments = top_detractor_comments_for_months(
        model, ["2024-07", "2024-08"], count=2
    )
    assert collect_sorted_rows(top_comments) == [
        ("ONLINE", 1, "slow", 3),
        ("ONLINE", 2, "torn", 2),
    ]


def build_two_year_source(source, session_years):
    """Write an extract with January-June order amounts of 131 (2030) and 131 and 50 (2031), plus one out-of-range July order."""
    return source(
        **build_order_tables(
            order(1, order_date="2030-06-30 23:59:59"),
            order(2, order_date="2030-07-01"),
            order(3, order_date="2031-01-01"),
            order(
                4,
                order_date="2031-02-01",
                channel_id=2,
                customer_id=9,
                total_amount="50",
            ),
            web_session=[
                session(year, customer_id=None, started_at=f"{year}-01-01")
                for year in session_years
            ],
            nps_response=[
                response(1, score=7, responded_at="2030-01-01"),
                response(2, responded_at="2031-01-01"),
            ],
        )
    )


FIRST_HALF_SETTINGS = Settings(
    base_year=2030, target_year=2031, compared_through_month=6
)


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (reports.sessions_by_device, "struct<session_id:bigint,device:string>"),
        (
            reports.orders_by_status,
            "struct<payment_id:bigint,order_id:bigint,method:string>",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, capsys, query, read):
    query(spark, sample_dir).explain("formatted")
    assert f"ReadSchema: {read}" in capsys.readouterr().out


def test_large_order_address_is_hot_key_for_lines_but_not_orders(
    spark_at_scale, source
):
    orders = [order(key, shipping_address_id=2_000 + key) for key in range(200)]
    lines = [line(key, order_id=key if key < 200 else 7) for key in range(300)]
    extract = read_extract(
        spark_at_scale, source(**build_order_tables(*orders, sales_order_item=lines))
    )
    model = SourceModel(extract)
    assert list(
        detect_hot_keys(
            order_skew_proxy(extract, model.sold_lines()), "shipping_address_id"
        )
    ) == [2_007]
    assert not detect_hot_keys(
        order_skew_proxy(extract, model.orders()), "shipping_address_id"
    )


def test_keys_and_salts_are_deterministic_after_shuffle_file_loss(
    spark_at_scale, messy_dir
):
    fact = star.fact_sales_order_item(spark_at_scale, messy_dir)
    expected = collect_sorted_rows(fact)
    spark_env = spark_at_scale._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(fact) == expected


def test_loaded_orders_shuffles_each_table_once_without_broadcast(
    spark, sample_dir, capsys
):
    loaded_orders(read_extract(spark, sample_dir)).explain()
    exchanges = re.findall(r"\w*Exchange \w+\([A-Za-z_]+", capsys.readouterr().out)
    assert exchanges == ["Exchange hashpartitioning(order_id"] * 3
