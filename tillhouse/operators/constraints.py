"""Find key and row-level constraint violations. The first column of every table must be its integer row id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.values import ColumnOrName, any_of, alias_columns, literal_at
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import register_key_lineage, lookup_ignoring_duplicates


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


class Check:
    """A named validation rule with its violation condition and the columns to report for failing rows."""

    def __init__(self, rule: str, violation_condition: Column, **details: ColumnOrName):
        self.rule = rule
        self.broken = violation_condition
        self.details = details


def find_violations(df: DataFrame, *checks: Check) -> DataFrame:
    """Run all checks in one pass and return one row per violation, with ``rule``, ``offender_id`` and details.

    ``offender_id`` defaults to the row's id unless the check's details override it. A null condition passes.
    """

    def build_violation_struct(check: Check) -> Column:
        fields = {
            "rule": lit(check.rule),
            "offender_id": df.columns[0],
            **check.details,
        }
        return when(check.broken, struct(*alias_columns(**fields)))

    invalid_df = df.filter(any_of(check.broken for check in checks))
    return invalid_df.select(
        inline(array(*map(build_violation_struct, checks)))
    ).dropna(subset="rule")


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``occurrences`` for each duplicate id, using a single shuffle."""
    ids_df = union_all(
        df.select(
            *alias_columns(
                position=lit(position), row_id=col(df.columns[0]).cast("bigint")
            )
        )
        for position, df in enumerate(tables.values(), start=1)
    )
    duplicates_df = (
        ids_df.groupBy("position", "row_id").count().filter(col("count") > 1)
    )
    return duplicates_df.select(
        *alias_columns(
            table_name=literal_at(list(tables), "position"),
            row_id="row_id",
            occurrences="count",
        )
    )


def find_duplicate_values(df: DataFrame, string_col: str) -> DataFrame:
    """Return the minimum ``row_id`` and the ``occurrences`` of each duplicate string. Nulls count as empty strings."""
    return (
        df.groupBy(coalesce(string_col, lit("")))
        .agg(*alias_columns(row_id=F.min(df.columns[0]), occurrences=count("*")))
        .filter(col("occurrences") > 1)
        .select("row_id", "occurrences")
    )


def find_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_id`` and ``missing_id`` for each orphaned non-null foreign key.

    Foreign keys that reference the same parent table share one join. Duplicate rows may be reported more than once.
    """

    def find_orphans_for_parent(parent: str) -> DataFrame:
        references_df = union_all(
            tables[fk.table].select(
                *alias_columns(
                    row_id=col(tables[fk.table].columns[0]).cast("bigint"),
                    position=lit(position),
                    missing_id=col(fk.column).cast("bigint"),
                )
            )
            for position, fk in enumerate(foreign_keys, start=1)
            if fk.parent == parent
        )
        child_keys = [
            (tables[fk.table], fk.column) for fk in foreign_keys if fk.parent == parent
        ]
        references_df = register_key_lineage(
            references_df.filter(isnotnull("missing_id")),
            row_id=[(df, df.columns[0]) for df, _ in child_keys],
            missing_id=child_keys,
        )
        parent_ids_df = tables[parent].select(
            col(tables[parent].columns[0]).cast("bigint").alias("missing_id")
        )
        return lookup_ignoring_duplicates(
            references_df, parent_ids_df, "missing_id", "left_anti"
        )

    return union_all(
        map(find_orphans_for_parent, dict.fromkeys(fk.parent for fk in foreign_keys))
    ).select(
        literal_at([fk.table for fk in foreign_keys], "position").alias("table_name"),
        literal_at([fk.column for fk in foreign_keys], "position").alias("column_name"),
        "row_id",
        "missing_id",
    )
