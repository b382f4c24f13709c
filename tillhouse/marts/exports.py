"""Export marts as CSV files for dashboards, and read them back."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import Settings
from tillhouse.marts.schemas import mart_specs
from tillhouse.sources.csv_files import export_tables, read_csv
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.storage import is_write_complete


def export_marts(
    spark: SparkSession,
    marts: Mapping[str, DataFrame],
    export_dir: str,
    names: Iterable[str] | None = None,
) -> dict[str, int]:
    """Export the named marts (all by default) in display order and return their row counts."""
    sorted_marts = LazyTables(
        marts if names is None else names, lambda name: sort_for_display(marts[name])
    )
    return export_tables(spark, sorted_marts, export_dir)


def read_marts(
    spark: SparkSession,
    export_dir: str,
    names: Iterable[str] | None = None,
    settings: Settings | None = None,
) -> dict[str, DataFrame]:
    """Read the named mart exports (all by default). Raise ``FileNotFoundError`` if any is missing or incomplete."""
    specs = mart_specs(settings or Settings.from_session(spark))
    paths = {
        name: f"{export_dir}/{name}.csv" for name in (specs if names is None else names)
    }
    if missing := [
        name for name, path in paths.items() if not is_write_complete(spark, path)
    ]:
        raise FileNotFoundError(
            f"{export_dir} lacks a finished export of {', '.join(missing)}"
        )
    return {
        name: read_csv(spark.read, path, specs[name].schema, keep_empty_text=True)
        for name, path in paths.items()
    }


def sort_for_display(mart_df: DataFrame) -> DataFrame:
    """Sort by ``sort_order``, within period and channel if present. Without it, sort by all string columns."""
    if "sort_order" not in mart_df.columns:
        return mart_df.orderBy(
            [name for name, dtype in mart_df.dtypes if dtype == "string"]
        )
    group_keys = ["period_type", "period", "channel"]
    return mart_df.orderBy(
        *(group_keys if set(group_keys) <= set(mart_df.columns) else []), "sort_order"
    )
