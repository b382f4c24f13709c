"""Run a full warehouse refresh and read the persisted warehouse.

Output directory layout::

    star/NAME.parquet           ten dimensions and six facts
    marts/NAME.parquet          fourteen marts
    controls/NAME.parquet       reconciliation results for this refresh
    export/star/NAME.csv        every table as CSV
    export/marts/NAME.csv
    export.standby/             staging directory for the next export, which overwrites the last superseded one
    manifest.parquet            the published tables and their row counts; empty until a refresh completes
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import Settings
from tillhouse.marts.build import write_marts
from tillhouse.marts.exports import export_marts
from tillhouse.marts.schemas import mart_specs
from tillhouse.operators.frames import literal_table
from tillhouse.reconcile.controls import CONTROLS, build_controls
from tillhouse.sources.csv_files import export_tables
from tillhouse.sources.extract import Extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.storage import (
    exists,
    publishing,
    read_table,
    store,
    write_tables,
    table_path,
)
from tillhouse.star.build import write_star
from tillhouse.star.constraints import validate_constraints
from tillhouse.star.model import StarModel
from tillhouse.star.schemas import STAR

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "table_name string, layer string, row_count bigint"


class UnfinishedWarehouse(RuntimeError):
    """Raised when the directory has no warehouse or its last refresh did not complete."""


@dataclass(frozen=True)
class Warehouse:
    """A persisted warehouse."""

    manifest: DataFrame
    star: Mapping[str, DataFrame]
    marts: Mapping[str, DataFrame]
    controls: Mapping[str, DataFrame]
    settings: Settings

    @property
    def model(self) -> StarModel:
        """Return a model over the persisted fact tables for use in reports."""
        return StarModel(self.star, self.settings)


def refresh_warehouse(
    extract: Extract, output_dir: str, *, partition_facts: bool = False
) -> Warehouse:
    """Rebuild, validate and export the star schema and marts, overwriting any previous output.

    The refresh fails on the first error; a missing source fails before the output is modified. Exports are
    written last and published together, so dashboards read the previous exports until all thirty succeed.
    ``partition_facts`` partitions the fact tables by month.
    """
    spark = extract.spark
    extract.open_all()
    _write_manifest(spark, output_dir, [])

    star = write_star(extract, f"{output_dir}/star", partition_facts)
    validate_constraints(star, STAR)
    model = StarModel(star, extract.settings)
    marts = write_marts(model, f"{output_dir}/marts")

    for name, results_df in write_tables(
        spark, build_controls(extract, star, marts), f"{output_dir}/controls"
    ).items():
        for row in results_df.collect():
            log.info(
                "%s: %s",
                name,
                ", ".join(f"{field}={value}" for field, value in row.asDict().items()),
            )

    with publishing(spark, f"{output_dir}/export") as staging_dir:
        row_counts_by_layer = {
            "star": export_tables(spark, star, f"{staging_dir}/star"),
            "marts": export_marts(spark, marts, f"{staging_dir}/marts"),
        }
    manifest_rows = [
        (name, layer, count)
        for layer, counts in row_counts_by_layer.items()
        for name, count in counts.items()
    ]
    _write_manifest(spark, output_dir, manifest_rows)
    return open_warehouse(spark, output_dir, extract.settings)


def open_warehouse(
    spark: SparkSession, output_dir: str, settings: Settings | None = None
) -> Warehouse:
    """Open a persisted warehouse. Fails after an incomplete refresh, which could mix tables from two runs."""
    settings = settings or Settings.from_session(spark)
    manifest_path = table_path(output_dir, "manifest")
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
        if exists(spark, manifest_path)
        else None
    )
    if manifest_df is None or manifest_df.isEmpty():
        raise UnfinishedWarehouse(
            f"{output_dir} holds no finished warehouse; run a refresh"
        )

    def read_layer(name: str, specs: Mapping[str, TableSpec]) -> LazyTables:
        return LazyTables(
            specs,
            lambda table: read_table(
                spark, f"{output_dir}/{name}", table, specs[table].schema
            ),
        )

    controls = LazyTables(
        CONTROLS,
        lambda name: spark.read.parquet(table_path(f"{output_dir}/controls", name)),
    )
    return Warehouse(
        manifest_df,
        read_layer("star", STAR),
        read_layer("marts", mart_specs(settings)),
        controls,
        settings,
    )


def mart_export_dir(output_dir: str) -> str:
    """Return the mart export directory that dashboards read from."""
    return f"{output_dir}/export/marts"


def _write_manifest(
    spark: SparkSession, output_dir: str, rows: list[tuple[str, str, int]]
) -> None:
    store(literal_table(spark, rows, _MANIFEST_SCHEMA), output_dir, "manifest")
