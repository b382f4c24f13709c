"""A single join of orders, sessions and NPS responses to customer accounts, shared by several rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse.functions.dates import days_before
from tillhouse.functions.values import any_of, alias_columns, literal_at
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import register_key_lineage, lookup_ignoring_duplicates
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize

# Event timestamp column of each table that references a customer.
ACTIVITY_TIMESTAMP_COLUMNS = {
    "sales_order": "order_date",
    "web_session": "started_at",
    "nps_response": "responded_at",
}


def get_suspect_activity(extract: Extract) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``customer_id`` for rows inconsistent with their customer account.

    Flag columns give the reason: the account is missing (``no_account``), the row predates it (``before_signup``),
    or the row is a recent order from an inactive customer (``despite_inactivity``). Only flagged rows are
    materialized, once per extract. Duplicate source rows may appear more than once.
    """
    return extract.derived(_find_suspects)


def _find_suspects(extract: Extract) -> DataFrame:
    sources = [extract[table] for table in ACTIVITY_TIMESTAMP_COLUMNS]
    activity = union_all(
        df.select(
            *alias_columns(
                row_id=df.columns[0], position=lit(position), at=timestamp_col
            ),
            "customer_id",
        )
        for position, (df, timestamp_col) in enumerate(
            zip(sources, ACTIVITY_TIMESTAMP_COLUMNS.values()), start=1
        )
    )
    activity = register_key_lineage(
        activity.filter(isnotnull("customer_id")),
        row_id=[(df, df.columns[0]) for df in sources],
        customer_id=[(df, "customer_id") for df in sources],
    )
    accounts = extract["customer_account"].select(
        "customer_id", "created_at", col("status").eqNullSafe("I").alias("inactive")
    )

    table_name = literal_at(list(ACTIVITY_TIMESTAMP_COLUMNS), "position")
    is_recent = col("at") > days_before(
        extract.settings.snapshot, extract.settings.inactive_after_days
    )
    flags = {
        "no_account": isnull("inactive"),
        "before_signup": col("at") < col("created_at"),
        "despite_inactivity": (table_name == "sales_order")
        & is_recent
        & col("inactive"),
    }
    flagged = lookup_ignoring_duplicates(activity, accounts, "customer_id").filter(
        any_of(flags.values())
    )
    return materialize(
        flagged.select(
            "row_id", "customer_id", *alias_columns(table_name=table_name, **flags)
        )
    )
