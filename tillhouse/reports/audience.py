"""Reports on the online shop's active users, traffic sources and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tillhouse.codes import BY_DEVICE, TRAFFIC_SOURCES
from tillhouse.functions.dates import month_label, date_key_to_month_key
from tillhouse.functions.numbers import mean, zero_if_null, percent, sum_where
from tillhouse.functions.values import alias_columns
from tillhouse.marts.audience import monthly_sessions, sessions_by_label
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.ranking import sum_within_group
from tillhouse.star.model import Model


def monthly_active_users(model: Model) -> DataFrame:
    """Return logged-in users, sessions and the logged-in percentage by month.

    This counts distinct customer keys, so all logins without a matching account count as one user. The customer
    mart excludes them.
    """
    distinct_customer_count = count_if("is_known") + bool_or(~col("is_known")).cast(
        "bigint"
    )
    users_df = (
        model.visitors(date_key_to_month_key("date_key"))
        .groupBy("month")
        .agg(distinct_customer_count.alias("active_users"))
    )
    return full_outer_join_all([monthly_sessions(model), users_df], ["month"]).select(
        *alias_columns(
            year_month=month_label("month"),
            active_users=zero_if_null("active_users"),
            sessions="sessions",
            logged_pct=percent("logged_sessions", "sessions"),
        )
    )


def active_user_definitions(model: Model) -> DataFrame:
    """Count active users two ways: known customers only, and known customers plus one per unidentified session."""
    visitors_df = model.with_known(
        model.count_sessions({"sessions": lit(True)}, [model.customer])
    )
    known_count = count_if("is_known")
    anonymous_count = zero_if_null(sum_where(~col("is_known"), "sessions"))
    return visitors_df.agg(
        *alias_columns(
            identified_customers=known_count,
            anonymous_sessions=anonymous_count,
            combined_total=known_count + anonymous_count,
        )
    )


def traffic_by_source(model: Model) -> DataFrame:
    """Return session count, logged-in percentage and mean duration of completed sessions by traffic source."""
    grouped_sessions = model.sessions().groupBy(
        TRAFFIC_SOURCES.label("traffic_source_key").alias("source")
    )
    return grouped_sessions.agg(
        count("*").alias("sessions"),
        percent(count_if("is_logged_in"), count("*")).alias("logged_pct"),
        mean("duration_seconds", 1, unit=60).alias("avg_minutes"),
    )


def sessions_by_device(model: Model) -> DataFrame:
    """Return session count and percentage of all sessions by device."""
    return sessions_by_label(model, [BY_DEVICE], by=[]).select(
        *alias_columns(
            device="label",
            sessions="sessions",
            sessions_pct=percent("sessions", sum_within_group("sessions")),
        )
    )
