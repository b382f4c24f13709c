"""Audit rules for key uniqueness, referential integrity and accepted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from tillhouse import codes
from tillhouse.audit.activity import ACTIVITY_TIMESTAMP_COLUMNS, get_suspect_activity
from tillhouse.audit.rule_set import RuleSet
from tillhouse.functions.values import is_one_of, alias_columns
from tillhouse.operators.constraints import (
    Check,
    ForeignKey,
    find_duplicate_ids,
    find_duplicate_values,
    find_orphans,
    find_violations,
)
from tillhouse.operators.frames import union_all
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import CHANNEL_LIST, SOURCES, foreign_keys
from tillhouse.star.dimensions import dim_channel

UNIQUE_COLUMNS = {"customer_account": "email", "product": "sku", "province": "code"}

CODE_COLUMNS = {
    "customer_account": {"status": codes.ACTIVITY_STATUSES},
    "product": {"status": codes.ACTIVITY_STATUSES},
    "address": {"country_code": [codes.COUNTRY_CODE]},
    "sales_order": {
        "status": codes.ORDER_STATUSES.codes,
        "currency_code": [codes.CURRENCY_CODE],
    },
    "payment": {
        "method": codes.PAYMENT_METHODS.codes,
        "status": codes.PAYMENT_STATUSES,
    },
    "shipment": {"status": codes.SHIPMENT_STATUSES},
}


def repeated_keys(extract: Extract) -> DataFrame:
    """Find duplicate IDs, emails, SKUs and province codes, with their row counts in ``occurrences``."""
    duplicate_ids = find_duplicate_ids(extract).withColumn(
        "rule", concat(lit("pk:"), "table_name")
    )
    duplicate_values = [
        find_duplicate_values(extract[table], column).withColumn(
            "rule", lit(f"unique:{table}.{column}")
        )
        for table, column in UNIQUE_COLUMNS.items()
    ]
    return union_all([duplicate_ids, *duplicate_values]).select(
        "rule", col("row_id").alias("offender_id"), "occurrences"
    )


def missing_parents(extract: Extract) -> DataFrame:
    """Find orphan rows across all sixteen foreign keys, with the unmatched key value in ``missing_id``."""
    customer_fks = {
        ForeignKey(table, "customer_id", "customer_account")
        for table in ACTIVITY_TIMESTAMP_COLUMNS
    }
    other_fks = [
        key for key in foreign_keys(SOURCES.values()) if key not in customer_fks
    ]
    orphans = (
        get_suspect_activity(extract)
        .filter("no_account")
        .select(
            "table_name",
            "row_id",
            *alias_columns(column_name=lit("customer_id"), missing_id="customer_id"),
        )
        .unionByName(
            find_orphans({**extract, CHANNEL_LIST: dim_channel(extract)}, other_fks)
        )
    )
    rule = format_string("fk:%s.%s", "table_name", "column_name")
    return orphans.select(
        *alias_columns(rule=rule, offender_id="row_id"), "missing_id"
    ).distinct()


def bad_values(extract: Extract) -> DataFrame:
    """Find unknown codes, out-of-range scores, quantities below 1 and non-ASCII emails, reported in ``bad_value``."""

    def build_check(rule: str, column: str, is_invalid: Column) -> Check:
        return Check(rule, is_invalid, bad_value=col(column).cast("string"))

    checks = {
        table: [
            build_check(f"domain:{table}.{column}", column, ~is_one_of(column, allowed))
            for column, allowed in columns.items()
        ]
        for table, columns in CODE_COLUMNS.items()
    }
    in_range = col("score").between(codes.LOWEST_SCORE, codes.HIGHEST_SCORE)
    checks["customer_account"].append(
        build_check("ascii_email", "email", col("email").rlike(r"\P{ASCII}"))
    )
    checks["sales_order_item"] = [
        build_check("positive_quantity", "quantity", col("quantity") <= 0)
    ]
    checks["nps_response"] = [build_check("score_range", "score", ~in_range)]
    return union_all(
        find_violations(extract[table], *table_checks)
        for table, table_checks in checks.items()
    ).distinct()


RULE_SETS = (
    RuleSet(
        "integrity",
        repeated_keys,
        [
            *(f"pk:{table}" for table in SOURCES),
            *(f"unique:{table}.{column}" for table, column in UNIQUE_COLUMNS.items()),
        ],
    ),
    RuleSet(
        "integrity",
        missing_parents,
        [f"fk:{key.table}.{key.column}" for key in foreign_keys(SOURCES.values())],
    ),
    RuleSet(
        "integrity",
        bad_values,
        [
            *(
                f"domain:{table}.{column}"
                for table, columns in CODE_COLUMNS.items()
                for column in columns
            ),
            "score_range",
            "positive_quantity",
            "ascii_email",
        ],
    ),
)
