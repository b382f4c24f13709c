"""Column expressions for codes and strings, with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    split,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName | int) -> Column:
    """Convert a column name or numeric literal to a Column. An existing Column is returned unchanged."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column(value).alias(name) for name, value in columns.items()]


def translate(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match. Unmatched values, including null, become ``default``."""
    value = column(value)
    (first_key, replacement), *remaining_items = mapping.items()
    case_expr = when(value == first_key, replacement)
    for key, replacement in remaining_items:
        case_expr = case_expr.when(value == key, replacement)
    return case_expr if default is None else case_expr.otherwise(default)


def literal_at(values: Sequence[Any], index: ColumnOrName) -> Column:
    """Return the literal at a 1-based index. Unlike ``element_at``, this returns null for a null index."""
    return try_element_at(lit(list(values)), column(index))


def holds(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, lit(False))


def is_one_of(value: ColumnOrName, allowed: Iterable[Any]) -> Column:
    """Check whether the value exactly matches one of ``allowed``. Return false for null."""
    return holds(column(value).isin(*allowed))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty."""
    return holds(column(text) != "")


def bigint_array_lit(values: Sequence[int]) -> Column:
    """Return a bigint array literal. Unlike ``lit``, this sends all values to the JVM in a single call."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are <= ``value`` by binary search. Return 0 for null."""
    sorted_array = bigint_array_lit(sorted_values)

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(lit(steps).cast("array<int>"), lit(0), advance)
