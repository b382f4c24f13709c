"""Audit rules for event timing and address ownership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, hour, isnotnull, isnull, lit, when

from tillhouse import staging
from tillhouse.audit.activity import get_suspect_activity
from tillhouse.audit.rule_set import RuleSet
from tillhouse.codes import OFFLINE, ONLINE
from tillhouse.config import Settings
from tillhouse.functions.dates import as_date, iso_weekday, timestamp_ntz_lit
from tillhouse.functions.values import holds, alias_columns
from tillhouse.operators.constraints import Check, find_violations
from tillhouse.operators.frames import union_all, join_copartitioned
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import (
    lookup_ignoring_duplicates,
    filter_preserving_profile,
)
from tillhouse.operators.timeline import interval_anti_join
from tillhouse.sources.extract import Extract

# Timestamp columns that must not be later than the extract's snapshot time.
TIMESTAMP_COLUMNS = {
    "customer_account": ["created_at"],
    "address": ["created_at"],
    "sales_order": ["order_date"],
    "payment": ["paid_at"],
    "shipment": ["shipped_at", "delivered_at"],
    "web_session": ["started_at", "ended_at"],
    "nps_response": ["responded_at"],
}

_SUNDAY = 7


def impossible_times(extract: Extract) -> DataFrame:
    """Find post-snapshot timestamps, orders outside the reporting period or store hours, and negative session
    durations. ``field`` identifies the timestamp column."""
    settings = extract.settings
    snapshot = timestamp_ntz_lit(settings.snapshot)
    conditions = {
        table: [
            ("nothing_after_snapshot", column, col(column) > snapshot)
            for column in columns
        ]
        for table, columns in TIMESTAMP_COLUMNS.items()
    }
    conditions["sales_order"] += [
        (
            "order_in_period",
            "order_date",
            ~col("order_date").between(timestamp_ntz_lit(settings.first_day), snapshot),
        ),
        (
            "store_hours",
            "order_date",
            (col("channel_id") == OFFLINE)
            & _is_outside_store_hours("order_date", settings),
        ),
    ]
    conditions["web_session"] += [
        ("session_end_after_start", "ended_at", col("ended_at") < col("started_at"))
    ]
    checks = {
        table: [
            Check(rule, is_invalid, field=lit(f"{table}.{column}"))
            for rule, column, is_invalid in rules
        ]
        for table, rules in conditions.items()
    }
    return union_all(
        find_violations(extract[table], *table_checks)
        for table, table_checks in checks.items()
    ).distinct()


def timeline_conflicts(extract: Extract) -> DataFrame:
    """Find orders and sessions that predate their customer account or address, and inactive customers with recent
    orders. ``field`` identifies the foreign key column that references the customer or address.
    """
    table = col("table_name")
    before_signup = col("before_signup")
    field = lit("customer_id")
    customer_violations = find_violations(
        get_suspect_activity(extract),
        Check(
            "order_after_signup", (table == "sales_order") & before_signup, field=field
        ),
        Check(
            "session_after_signup",
            (table == "web_session") & before_signup,
            field=field,
        ),
        Check(
            "inactive_has_no_recent_order",
            col("despite_inactivity"),
            offender_id="customer_id",
            field=field,
        ),
    )
    addresses = extract["address"].select("address_id", "created_at")
    address_violations = find_violations(
        lookup_ignoring_duplicates(
            staging.unpivot_order_addresses(extract), addresses, "address_id", "inner"
        ),
        Check(
            "address_before_order", col("created_at") > col("order_date"), field="role"
        ),
    )
    return customer_violations.unionByName(address_violations).distinct()


def shared_addresses(extract: Extract) -> DataFrame:
    """Find customer billing or shipping addresses used by multiple customers, with the count in ``customers``."""
    customer_counts = (
        staging.customer_addresses(extract).distinct().groupBy("address_id").count()
    )
    return find_violations(
        customer_counts,
        Check("address_single_owner", col("count") > 1, customers="count"),
    )


def orders_outside_sessions(extract: Extract) -> DataFrame:
    """Find online orders that were not placed during any of the customer's web sessions."""
    online_orders = filter_preserving_profile(
        extract["sales_order"], col("channel_id") == ONLINE
    )
    sessions = staging.logged_in_sessions(extract)
    orders = deduplicate(online_orders.select("order_id", "customer_id", "order_date"))
    unmatched_orders = interval_anti_join(
        orders,
        sessions,
        "customer_id",
        "order_date",
        "started_at",
        "ended_at",
        like=[online_orders, sessions],
    )
    rule = lit("order_within_session")
    return unmatched_orders.select(
        *alias_columns(rule=rule, offender_id="order_id"), "customer_id", "order_date"
    )


def early_responses(extract: Extract) -> DataFrame:
    """Find NPS responses submitted before the customer was eligible for a survey (``first_eligible_date``)."""
    settings = extract.settings
    eligible_from = when(
        isnull("shipment_id"),
        date_add(as_date("order_date"), settings.survey_days_after_carry_out),
    ).otherwise(date_add(as_date("delivered_at"), settings.survey_days_after_delivery))
    completed_orders = deduplicate(
        extract["sales_order"].filter(col("status").isin("FULFILLED", "REFUNDED"))
    )
    first_eligible_dates = (
        join_copartitioned(
            "order_id", completed_orders, staging.first_shipments(extract), how="left"
        )
        .groupBy("customer_id", "channel_id")
        .agg(F.min(eligible_from).alias("first_eligible_date"))
    )
    responses = filter_preserving_profile(
        extract["nps_response"], isnotnull("customer_id")
    )
    is_too_early = ~holds(col("first_eligible_date") <= as_date("responded_at"))
    return find_violations(
        lookup_ignoring_duplicates(
            responses, first_eligible_dates, ["customer_id", "channel_id"]
        ),
        Check(
            "survey_after_fulfilment",
            is_too_early,
            first_eligible_date="first_eligible_date",
        ),
    ).distinct()


def _is_outside_store_hours(timestamp_col: str, settings: Settings) -> Column:
    in_opening_hours = hour(timestamp_col).between(
        settings.store_opening_hour, settings.store_closing_hour - 1
    )
    return (
        (iso_weekday(timestamp_col) == _SUNDAY)
        | as_date(timestamp_col).isin(list(settings.holidays))
        | ~in_opening_hours
    )


RULE_SETS = (
    RuleSet(
        "time",
        impossible_times,
        [
            "nothing_after_snapshot",
            "order_in_period",
            "session_end_after_start",
            "store_hours",
        ],
    ),
    RuleSet(
        "time",
        timeline_conflicts,
        [
            "order_after_signup",
            "session_after_signup",
            "inactive_has_no_recent_order",
            "address_before_order",
        ],
    ),
    RuleSet("time", shared_addresses, ["address_single_owner"]),
    RuleSet("time", orders_outside_sessions, ["order_within_session"]),
    RuleSet("time", early_responses, ["survey_after_fulfilment"]),
)
