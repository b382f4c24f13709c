"""Validation of primary key, foreign key and NOT NULL constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from tillhouse.functions.values import alias_columns, literal_at
from tillhouse.operators.frames import union_all
from tillhouse.sources.schemas import TableSpec


class ConstraintError(RuntimeError):
    """Raised when a table violates a primary key, foreign key or NOT NULL constraint."""


class _Constraint(NamedTuple):
    """Key constraint: each non-null key in column ``value`` must match exactly one row of the referenced table ``holder``."""

    table: str
    rule: str
    value: str
    holder: str


def validate_constraints(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> None:
    """Raise ``ConstraintError`` if any table violates a constraint in its spec."""
    if violations := find_violated_constraints(tables, specs):
        raise ConstraintError(
            "; ".join(f"{table} breaks {rule}" for table, rule in violations)
        )


def find_violated_constraints(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> list[tuple[str, str]]:
    """Return the violated constraints as sorted ``(table, rule)`` pairs. Optional foreign keys may be null.

    All keys are checked with one scan per table and a single shuffle. Primary and foreign key values are grouped by
    referenced table and value, and each group must contain exactly one primary key row. A missing key referenced by
    several columns is reported for the first only. NOT NULL checks use a filter that benefits from file statistics.
    """
    primary_keys = [
        _Constraint(name, "primary_key", spec.schema.names[0], name)
        for name, spec in specs.items()
    ]
    constraints = list(primary_keys)
    for name, spec in specs.items():
        for column, parent in spec.parents.items():
            constraints.append(
                _Constraint(name, f"foreign_key:{column}", column, parent)
            )

    def unpivot_keys(name: str) -> DataFrame:
        key_exprs = [
            f"CAST({constraint.value} AS BIGINT) AS `{constraint_id}`"
            for constraint_id, constraint in enumerate(constraints, start=1)
            if constraint.table == name
        ]
        return tables[name].selectExpr(*key_exprs).unpivot([], None, "number", "value")

    def find_null_violations(name: str) -> DataFrame:
        required = specs[name].required
        rule_exprs = ", ".join(
            f"if({column} IS NULL, 'required:{column}', NULL)" for column in required
        )
        invalid_rows = tables[name].filter(
            " OR ".join(f"{column} IS NULL" for column in required)
        )
        return invalid_rows.selectExpr(
            f"'{name}' AS table", f"explode(array_compact(array({rule_exprs}))) AS rule"
        )

    referenced_table_ids = [
        list(specs).index(constraint.holder) for constraint in constraints
    ]
    table_names, rules, *_ = zip(*constraints)
    constraint_id = col("number").cast("int")
    key_violations = (
        union_all(map(unpivot_keys, specs))
        .filter(isnotnull("value"))
        .groupBy(literal_at(referenced_table_ids, constraint_id), "value")
        .agg(
            *alias_columns(
                rows_with_id=count_if(constraint_id <= len(primary_keys)),
                number=F.min(constraint_id),
            )
        )
        .filter(col("rows_with_id") != 1)
        .select(
            *alias_columns(
                table=literal_at(table_names, "number"),
                rule=literal_at(rules, "number"),
            )
        )
    )
    violations = union_all(
        [
            key_violations,
            *(
                find_null_violations(name)
                for name, spec in specs.items()
                if spec.required
            ),
        ]
    )
    return sorted(map(tuple, violations.distinct().collect()))
