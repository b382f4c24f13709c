"""Streaming table definitions.

Every stream is an aggregation that is unaffected by duplicates. Unlike ``dropDuplicates``, it partially aggregates
before the shuffle, so neither a hot customer key nor heavy duplication causes task skew. Where rows are only counted,
64 consecutive IDs share one state row as a bitmap word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    isnotnull,
    lit,
    weekday,
    when,
)

from tillhouse import staging
from tillhouse.codes import CHANNELS, OFFLINE, ONLINE
from tillhouse.functions.bitsets import bit_mask, members, word_index
from tillhouse.functions.dates import SECONDS_PER_HOUR, as_date, epoch_seconds, hours
from tillhouse.functions.numbers import (
    max_columns,
    zero_if_null,
    ratio,
    sum_where,
    cast_money_total,
)
from tillhouse.functions.values import holds, alias_columns
from tillhouse.operators.frames import explode_rows, union_all
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import prefilter_for_join
from tillhouse.sources.extract import Extract
from tillhouse.streaming.live_table import TableLayout, StreamingTable, Rollup

NPS_WINDOW_WEEKS = 4


def orders_seen(extract: Extract) -> DataFrame:
    """Return deduplicated orders from the online and offline channels."""
    orders = extract["sales_order"].filter(col("channel_id").isin(ONLINE, OFFLINE))
    derived_columns = alias_columns(
        order_day=as_date("order_date"), is_sale=staging.is_sale(extract.settings)
    )
    return deduplicate(
        orders.select(
            "order_id",
            "channel_id",
            "shipping_address_id",
            "total_amount",
            "tax_amount",
            *derived_columns,
        )
    )


def with_provinces(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add the destination province to a micro-batch of orders, joining only the addresses they reference."""
    address_ids = orders.select(col("shipping_address_id").alias("address_id"))
    addresses = prefilter_for_join(extract["address"], address_ids, "address_id")
    return staging.with_destination(
        extract.replacing(address=addresses), orders, like=orders
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate ``orders_seen`` by day, channel and province. Order lines and payments are not needed."""
    return orders.groupBy("order_day", _channel_code(), "province").agg(
        *alias_columns(
            orders_total=count("*"),
            sale_orders=count_if("is_sale"),
            sales_amount=_total_sales(col("total_amount")),
            sales_net_amount=_total_sales(col("total_amount") - col("tax_amount")),
        )
    )


def visits_seen(extract: Extract) -> DataFrame:
    """Aggregate session IDs and customer IDs into bitmap words by session start date."""
    is_logged_in = isnotnull("customer_id")
    exploded_ids = explode_rows(
        [
            {"of_customers": lit(False), "id": "session_id"},
            {"of_customers": lit(True), "id": "customer_id"},
        ]
    )
    return (
        extract["web_session"]
        .select(as_date("started_at").alias("session_day"), "customer_id", exploded_ids)
        .filter(isnotnull("id"))
        .groupBy("session_day", "of_customers", word_index("id").alias("word"))
        .agg(
            *alias_columns(
                seen=bit_or(bit_mask("id")),
                logged_in=bit_or(when(is_logged_in, bit_mask("id"))),
            )
        )
    )


def with_known_customers(words: DataFrame, extract: Extract) -> DataFrame:
    """Add a ``known`` bitmap of customer IDs with an account, aggregating only the accounts in the batch's words."""
    customer_ids = extract["customer_account"].select(
        "customer_id", word_index("customer_id").alias("word")
    )
    account_bitmaps = (
        prefilter_for_join(customer_ids, words.filter("of_customers"), "word")
        .groupBy("word")
        .agg(
            *alias_columns(
                of_customers=lit(True), known=bit_or(bit_mask("customer_id"))
            )
        )
    )
    return words.join(account_bitmaps, ["of_customers", "word"], "left")


def daily_active_users(words: DataFrame) -> DataFrame:
    """Aggregate ``visits_seen`` into exact daily counts of sessions, logged-in sessions and known customers."""
    is_session_bitmap = ~col("of_customers")
    return words.groupBy("session_day").agg(
        members(when(is_session_bitmap, col("seen"))).alias("sessions"),
        members(when(is_session_bitmap, col("logged_in"))).alias("logged_sessions"),
        members(col("seen").bitwiseAND(col("known"))).alias("active_users"),
    )


def responses_seen(extract: Extract) -> DataFrame:
    """Build response ID bitmaps by channel and NPS points over four-week sliding windows starting each Monday."""
    response_date = as_date("responded_at")
    window_starts = [
        date_sub(response_date, weekday(response_date) + weeks * 7)
        for weeks in range(NPS_WINDOW_WEEKS)
    ]
    return (
        extract["nps_response"]
        .filter(col("channel_id").isin(ONLINE, OFFLINE))
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy(
            "window_start",
            "channel_id",
            *alias_columns(points=staging.nps_points(), word=word_index("nps_id")),
        )
        .agg(bit_or(bit_mask("nps_id")).alias("seen"))
    )


def rolling_nps(words: DataFrame) -> DataFrame:
    """Aggregate ``responses_seen`` into response counts and NPS by window and channel."""
    response_count = members("seen")
    total_points = F.sum(col("points") * bit_count("seen"))
    return words.groupBy("window_start", _channel_code()).agg(
        *alias_columns(
            responses=response_count, nps=ratio(total_points, response_count, 1)
        )
    )


def payment_deadlines(extract: Extract) -> DataFrame:
    """Return each order with its payment ``deadline`` and whether it has a payment between order time and deadline.

    A payment may arrive before its order, and an order may have any number of payments, but state per key has a
    fixed size. Time is bucketed into slots as long as the payment window, so an order's window spans the end of its
    own slot and the start of the next. Only the last payment in its own slot and the first in the next are needed.
    """
    deadline_hours = extract.settings.payment_deadline_hours

    def get_time_slot(timestamp_column: str) -> Column:
        return floor(
            epoch_seconds(timestamp_column) / (deadline_hours * SECONDS_PER_HOUR)
        )

    order_columns = ["customer_id", "order_date", "total_amount"]
    orders = extract["sales_order"].select(
        "order_id", get_time_slot("order_date").alias("slot"), *order_columns
    )
    payments = (
        extract["payment"]
        .filter(isnotnull("paid_at"))
        .select(
            "order_id",
            "paid_at",
            explode_rows(
                {"slot": get_time_slot("paid_at") - offset, "ahead": lit(offset)}
                for offset in (0, 1)
            ),
        )
    )
    deadline = col("order_date") + hours(deadline_hours)
    is_paid = (col("last_in_slot") >= col("order_date")) | (
        col("first_in_next") <= deadline
    )
    return (
        union_all([orders, payments])
        .groupBy("order_id", "slot")
        .agg(
            *max_columns(*order_columns),
            F.max(when(col("ahead") == 0, col("paid_at"))).alias("last_in_slot"),
            F.min(when(col("ahead") == 1, col("paid_at"))).alias("first_in_next"),
        )
        .filter(isnotnull("order_date"))
        .select(
            "order_id",
            *order_columns,
            *alias_columns(deadline=deadline, is_paid=holds(is_paid)),
        )
    )


def _channel_code() -> Column:
    return CHANNELS.code("channel_id").alias("channel")


def _total_sales(amount: Column) -> Column:
    return cast_money_total(zero_if_null(sum_where("is_sale", amount)))


DAILY_SALES = StreamingTable(
    updates=orders_seen,
    rollup=Rollup(
        parts=TableLayout(
            ["order_day", "order_id"],
            """order_id BIGINT, order_day DATE, channel_id INT, province STRING, is_sale BOOLEAN,
               total_amount DECIMAL(12,2), tax_amount DECIMAL(12,2)""",
            partition_by="order_day",
        ),
        describe=with_provinces,
        combine=daily_sales,
    ),
    layout=TableLayout(
        ["order_day", "channel", "province"],
        """order_day DATE, channel STRING, province STRING, orders_total BIGINT, sale_orders BIGINT,
           sales_amount DECIMAL(22,2), sales_net_amount DECIMAL(22,2)""",
        partition_by="year(order_day)",
    ),
)

DAILY_ACTIVE_USERS = StreamingTable(
    updates=visits_seen,
    rollup=Rollup(
        parts=TableLayout(
            ["session_day", "of_customers", "word"],
            "session_day DATE, of_customers BOOLEAN, word BIGINT, seen BIGINT, logged_in BIGINT, known BIGINT",
            partition_by="session_day",
        ),
        describe=with_known_customers,
        combine=daily_active_users,
    ),
    layout=TableLayout(
        ["session_day"],
        "session_day DATE, sessions BIGINT, logged_sessions BIGINT, active_users BIGINT",
    ),
)

ROLLING_NPS = StreamingTable(
    updates=responses_seen,
    rollup=Rollup(
        parts=TableLayout(
            ["window_start", "channel_id", "points", "word"],
            "window_start DATE, channel_id INT, points INT, word BIGINT, seen BIGINT",
            partition_by="window_start",
        ),
        combine=rolling_nps,
    ),
    layout=TableLayout(
        ["window_start", "channel"],
        "window_start DATE, channel STRING, responses BIGINT, nps DOUBLE",
    ),
)

# An order is listed from ingestion until an on-time payment arrives. Listed orders past their deadline are overdue.
UNPAID_ORDERS = StreamingTable(
    updates=payment_deadlines,
    layout=TableLayout(
        ["order_id"],
        """order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ,
           total_amount DECIMAL(12,2), is_paid BOOLEAN""",
    ),
    present=lambda df: df.filter(~col("is_paid")).drop("is_paid"),
)

LIVE_TABLES = {
    "daily_sales": DAILY_SALES,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "rolling_nps": ROLLING_NPS,
    "unpaid_orders": UNPAID_ORDERS,
}
