"""Single-pass monthly, yearly and all-time rollups, and year-over-year comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    grouping,
    isnull,
    lag,
    lit,
    when,
)

from tillhouse.codes import ALL_TIME
from tillhouse.functions.dates import month_label, month_key_to_year
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, Number, percent, ratio
from tillhouse.functions.values import column, holds, alias_columns
from tillhouse.operators.frames import explode_rows

PERIOD_COLUMNS = ("period_type", "period")


def labelled_cube(
    df: DataFrame, measures: Sequence[Column], total_labels: Mapping[str, str]
) -> DataFrame:
    """Compute a cube over the columns in ``total_labels``, filling each rolled-up column with its total label."""
    return _aggregate_grouping_sets(df, measures, total_labels, [()])


def period_cube(
    monthly_df: DataFrame,
    measures: Sequence[Column],
    total_labels: Mapping[str, str] | None = None,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute a cube over the ``total_labels`` columns at monthly, yearly and all-time grain.

    Each input row is replicated once per grouping set, so pre-aggregate the input to the finest grain.

    Args:
        monthly_df: Rows with a ``month`` key (yyyyMM).
        measures: Aliased aggregate expressions.
        total_labels: Columns to roll up, mapped to their total labels. Null values remain distinct from totals.
        group_keys: Grouping columns that are never rolled up.

    Returns:
        One row per non-empty group: ``period_type``, ``period``, the grouping columns and the measures.
    """
    period_type = measure_by_period_type(lit("month"), lit("year"), lit("total")).alias(
        "period_type"
    )
    grains = [(*group_keys, "year", "month"), (*group_keys, "year"), tuple(group_keys)]
    cube_df = _aggregate_grouping_sets(
        monthly_df.withColumn("year", month_key_to_year("month")),
        [period_type, *measures],
        total_labels or {},
        grains,
    )
    period = (
        when(col("period_type") == "month", month_label("month"))
        .when(col("period_type") == "year", format_string("%04d", "year"))
        .otherwise(ALL_TIME)
    )
    other_cols = [
        name for name in cube_df.columns if name not in ("period_type", "year", "month")
    ]
    return cube_df.select("period_type", period.alias("period"), *other_cols)


def measure_by_period_type(monthly: Column, yearly: Column, all_time: Column) -> Column:
    """Build a ``period_cube`` measure with separate expressions for the monthly, yearly and all-time grains."""
    return (
        when(grouping("month") == 0, monthly)
        .when(grouping("year") == 0, yearly)
        .otherwise(all_time)
    )


def count_first_occurrences(entity_months_df: DataFrame, entity_col: str) -> DataFrame:
    """Compute additive distinct counts from distinct (``entity_col``, ``month``) pairs. For each month, count the
    entities present (``in_month``), first seen in that year (``first_in_year``) and first seen overall (``first_ever``).

    Summing ``first_in_year`` over a year or ``first_ever`` over all time gives the exact distinct count.
    """
    previous_month = lag("month").over(Window.partitionBy(entity_col).orderBy("month"))
    return (
        entity_months_df.withColumn("previous", previous_month)
        .groupBy("month")
        .agg(
            *alias_columns(
                in_month=count("*"),
                first_in_year=count_if(
                    ~holds(month_key_to_year("previous") == month_key_to_year("month"))
                ),
                first_ever=count_if(isnull("previous")),
            )
        )
    )


@dataclass(frozen=True)
class Kpi:
    """A yearly metric, stored as a numerator and denominator so that its change is computed from unrounded values."""

    name: str
    unit: str
    numerator: Number
    denominator: Number = 1
    changes_in_points: bool = False


def compare_years(
    yearly_df: DataFrame, kpis: Sequence[Kpi], base_year: int, target_year: int
) -> DataFrame:
    """Compare two years, with one row per KPI. The result is empty unless ``yearly_df`` has a row for each ``year``.

    Returns ``sort_order``, ``kpi``, ``unit``, ``in_points``, ``base_value``, ``target_value`` and ``change``,
    which is the point difference if ``in_points`` and otherwise the percentage change from the base year.
    """
    kpi_rows = explode_rows(
        {
            "sort_order": lit(position),
            "kpi": lit(kpi.name),
            "unit": lit(kpi.unit),
            "in_points": lit(kpi.changes_in_points),
            "numerator": column(kpi.numerator).cast(MONEY_TOTAL_TYPE),
            "denominator": column(kpi.denominator).cast("decimal(15,0)"),
        }
        for position, kpi in enumerate(kpis, start=1)
    )

    def get_fraction_parts(year: int) -> list[Column]:
        return [
            F.max(when(col("year") == year, col(part)))
            for part in ("numerator", "denominator")
        ]

    (base_num, base_denom), (target_num, target_denom) = get_fraction_parts(
        base_year
    ), get_fraction_parts(target_year)
    diff_num = target_num * base_denom - base_num * target_denom
    change = when(
        col("in_points"), ratio(diff_num, base_denom * target_denom, 1)
    ).otherwise(percent(diff_num, base_num * target_denom))
    return (
        yearly_df.filter(col("year").isin(base_year, target_year))
        .select("year", kpi_rows)
        .groupBy("sort_order", "kpi", "unit", "in_points")
        .agg(
            *alias_columns(
                years=count("*"),
                base_value=ratio(base_num, base_denom, 2),
                target_value=ratio(target_num, target_denom, 2),
                change=change,
            )
        )
        .filter(col("years") == 2)
        .drop("years")
    )


def _aggregate_grouping_sets(
    df: DataFrame,
    measures: Sequence[Column],
    total_labels: Mapping[str, str],
    grains: Sequence[Sequence[str]],
) -> DataFrame:
    """Aggregate by each grain combined with every subset of ``total_labels``. The finest grain must come first."""
    subsets = [
        subset
        for size in range(len(total_labels) + 1)
        for subset in combinations(total_labels, size)
    ]
    grouping_sets = [[*grain, *subset] for grain in grains for subset in subsets]
    grouping_flags = {name: f"_{name}_is_total" for name in total_labels}
    cube_df = df.groupingSets(grouping_sets, *total_labels, *grains[0]).agg(
        *measures,
        *(grouping(name).alias(flag) for name, flag in grouping_flags.items()),
    )
    label_exprs = {
        name: when(col(flag) == 1, total_labels[name]).otherwise(col(name))
        for name, flag in grouping_flags.items()
    }
    return (
        cube_df.withColumns(label_exprs).drop(*grouping_flags.values())
        if total_labels
        else cube_df
    )
