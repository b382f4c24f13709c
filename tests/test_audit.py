"""Test that a valid extract passes the audit and that each rule handles its boundary conditions."""

from __future__ import annotations

from datetime import date

from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.extracts import (
    address,
    build_valid_tables,
    customer,
    line,
    build_order_tables,
    build_master_tables,
    order,
    payment,
    response,
    session,
    shipment,
)
from tillhouse import catalog
from tillhouse.audit import queries as audit
from tillhouse.audit.report import RULE_SETS

ALL_RULES = [rule for rule_set in RULE_SETS for rule in rule_set.rules]


def get_offender_ids(violations_df, rule):
    return sorted(
        violation.offender_id
        for violation in violations_df.collect()
        if violation.rule == rule
    )


def test_valid_extract_passes_all_74_rules(spark, source):
    report_df = audit.source_audit_report(spark, source(**build_valid_tables()))
    assert len(set(ALL_RULES)) == 74
    assert collect_sorted_rows(report_df.drop("section")) == [
        (rule, True, 0, None) for rule in sorted(ALL_RULES)
    ]


def test_every_rule_is_violated_by_a_test_extract(spark, source, messy_dir):
    """Jobs are compared with these SQL definitions on the messy extract, which only verifies rules that are triggered."""
    messy_violations = (
        connect_duckdb(messy_dir)
        .sql(catalog.get_sql_definition("rule_violations"))
        .fetchall()
    )
    duplicate_key_violations = audit.audit_keys(
        spark, source(**{name: rows * 2 for name, rows in build_valid_tables().items()})
    ).collect()
    assert {violation.occurrences for violation in duplicate_key_violations} == {2}
    assert {rule for rule, *_ in messy_violations + duplicate_key_violations} == set(
        ALL_RULES
    )


def test_amount_tolerance_is_one_cent(spark, source):
    lines = [line(1, line_total="100.01"), line(2, line_total="100.02")]
    source_dir = source(
        **build_order_tables(
            order(1, tax_amount="20.99"),
            order(2, tax_amount="21.02"),
            sales_order_item=lines,
        )
    )
    assert collect_sorted_rows(audit.audit_amounts(spark, source_dir)) == [
        ("line_total", 2),
        ("order_total", 2),
        ("subtotal", 2),
        ("tax", 2),
    ]


def test_shipping_fee_must_match_tariff_and_be_waived_for_large_orders(spark, source):
    orders = [
        order(1, subtotal="44999.99"),
        order(2, subtotal="45000"),
        order(3, shipping_fee="11"),
        order(4, shipping_fee="0"),
        order(5, shipping_fee="11", shipping_address_id=9999),
    ]
    assert get_offender_ids(
        audit.audit_fulfilment(spark, source(**build_order_tables(*orders))),
        "shipping_tariff",
    ) == [2, 3]


def test_store_payment_must_complete_within_300_seconds(spark, source):
    payments = [
        payment(1, paid_at="2024-03-04 12:05:00"),
        payment(2, paid_at="2024-03-04 12:05:01"),
    ]
    source_dir = source(
        sales_order=[order(1, channel_id=2), order(2, channel_id=2)], payment=payments
    )
    assert collect_sorted_rows(audit.audit_payments(spark, source_dir)) == [
        ("store_payment_immediate", 2)
    ]


def test_distinguishes_null_shipment_status_from_missing_shipment(spark, source):
    shipments = [shipment(2, status=None), shipment(8), shipment(9, order_id=8)]
    violations_df = audit.audit_order_states(
        spark, source(**build_order_tables(order(1), order(2), shipment=shipments))
    )
    assert collect_sorted_rows(violations_df) == [
        ("at_most_one_shipment", 8),
        ("state_combination", 2),
    ]


def test_flags_store_orders_outside_opening_hours_or_on_sundays_and_holidays(
    spark, source
):
    order_times = [
        "03-09 10:00:00",
        "03-09 20:59:59",
        "03-09 09:59:59",
        "03-09 21:00:00",
        "03-10 12:00:00",
        "05-01 12:00:00",
    ]
    source_dir = source(
        sales_order=[
            order(i, channel_id=2, order_date=f"2024-{order_time}")
            for i, order_time in enumerate(order_times)
        ]
    )
    assert get_offender_ids(
        audit.audit_time_bounds(spark, source_dir), "store_hours"
    ) == [2, 3, 4, 5]


def test_session_bounds_are_inclusive_and_null_end_is_unbounded(spark, source):
    order_times = ["11:50:00", "12:10:00", "11:49:59", "12:10:01"]
    orders = [
        order(i, order_date=f"2024-03-04 {order_time}")
        for i, order_time in enumerate(order_times)
    ]
    source_dir = source(
        sales_order=[*orders, order(4, customer_id=2, order_date="2030-01-01")],
        web_session=[
            session(1),
            session(2, customer_id=2, ended_at=None),
            session(3, customer_id=None, ended_at=None),
        ],
    )
    assert get_offender_ids(
        audit.audit_orders_outside_session(spark, source_dir), "order_within_session"
    ) == [2, 3]


def test_flags_survey_responses_before_seventh_day_after_delivery(spark, source):
    responses = [
        response(1, responded_at="2024-03-14 00:00:00"),
        response(2, responded_at="2024-03-13 23:59:59"),
        response(3, channel_id=2),
        response(4, customer_id=None, channel_id=2),
    ]
    violations_df = audit.audit_survey_timing(
        spark, source(**build_valid_tables() | {"nps_response": responses})
    )
    assert collect_sorted_rows(violations_df.drop("rule")) == [
        (2, date(2024, 3, 14)),
        (3, None),
    ]


def test_flags_order_predating_both_billing_and_shipping_address(spark, source):
    tables = build_master_tables() | {
        "address": [address(1001, created_at="2025-07-03 00:00:00")],
        "customer_account": [customer(1, status="I"), customer(2, status="I")],
        "sales_order": [
            order(1, billing_address_id=1001, order_date="2025-07-02 23:59:59"),
            order(2, customer_id=2, order_date="2025-07-03 00:00:00"),
        ],
    }
    assert collect_sorted_rows(
        audit.audit_customer_timeline(spark, source(**tables))
    ) == [
        ("address_before_order", 1, "billing_address_id"),
        ("address_before_order", 1, "shipping_address_id"),
        ("inactive_has_no_recent_order", 2, "customer_id"),
    ]
