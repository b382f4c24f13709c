"""The command line. A command ends with status 0 if it succeeds and its checks pass, and with 1 otherwise."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.audit.report import build_audit_report
from tillhouse.audit.summary import build_monthly_summary
from tillhouse.config import SETTINGS_CONF, Settings
from tillhouse.dashboard import panels
from tillhouse.dashboard.filters import Filters
from tillhouse.marts.exports import sort_for_display, read_marts
from tillhouse.marts.schemas import mart_specs
from tillhouse.models.logistic import NotConverged
from tillhouse.operators.frames import sort_by_columns
from tillhouse.plans.console import run_sql
from tillhouse.plans.gate import publish_if_valid
from tillhouse.plans.milestones import FEED_SCHEMA, merge_change_feed
from tillhouse.plans.raw_layer import load_raw_layer
from tillhouse.plans.sales_cells import refresh_from_extract
from tillhouse.plans.warehouse import (
    UnfinishedWarehouse,
    mart_export_dir,
    open_warehouse,
    refresh_warehouse,
)
from tillhouse.reports.experience import top_detractor_comments_for_months
from tillhouse.reports.queries import DISPLAY_ORDER
from tillhouse.session import build_session
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.extract import read_extract
from tillhouse.sources.schemas import SchemaMismatch
from tillhouse.sources.storage import materialize, create_scratch_dir
from tillhouse.star.constraints import ConstraintError
from tillhouse.star.model import load_source_model
from tillhouse.streaming.tables import LIVE_TABLES

log = logging.getLogger("tillhouse")

Command = Callable[[SparkSession, argparse.Namespace], bool]

_ROWS_PER_PAGE = 1_000
_ESCAPES = str.maketrans({"\n": r"\n", "\r": r"\r", "\t": r"\t"})


def refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild, check, store and export the star and the marts."""
    extract = read_extract(spark, options.source)
    warehouse = refresh_warehouse(
        extract, options.output, partition_facts=options.partition_facts
    )
    for results in (*warehouse.controls.values(), warehouse.manifest):
        _print_rows(results)
    _print_rows(
        panels.channel_summary(warehouse.marts["mart_sales_kpi"], Filters()).orderBy(
            "channel"
        )
    )
    _print_rows(warehouse.marts["mart_growth"].orderBy("sort_order"))
    return True


def audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check the sources against all rules, then show their monthly KPIs. Fails if any rule does."""
    extract = read_extract(spark, options.source)
    report = materialize(
        build_audit_report(
            extract, options.findings or create_scratch_dir(spark, "findings")
        )
    )
    _print_rows(report.orderBy("section", "rule"))
    _print_rows(build_monthly_summary(extract).orderBy("year_month"))
    return report.filter("NOT passed").isEmpty()


def load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Store a CSV extract as a raw layer of Parquet tables, and show its profile."""
    _print_rows(load_raw_layer(spark, options.source, options.output))
    return True


def gate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the extract only if it would load without repair. Fails if it is refused."""
    verdicts = publish_if_valid(spark, options.source, options.output)
    _print_rows(verdicts)
    return verdicts.filter("NOT accepted").isEmpty()


def cells(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Bring the stored monthly sales cells up to date, and show those that changed."""
    refreshed = refresh_from_extract(
        read_extract(spark, options.source), options.output, options.changed_since
    )
    _print_rows(
        refreshed.filter("change <> 'unchanged'").orderBy(
            "period", "channel", "province"
        )
    )
    return True


def milestones(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge the new batches of a change feed into the order milestones, and count the orders by their last update."""
    merged = merge_change_feed(
        spark.read.schema(FEED_SCHEMA).parquet(options.feed), options.output
    )
    _print_rows(merged.groupBy("updated_batch").count().orderBy("updated_batch"))
    return True


def dashboard(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show a dashboard panel for one choice of filters, from a warehouse's exported marts."""
    filters = Filters(
        options.year,
        options.month,
        options.channel,
        options.province,
        not options.without_tax,
    )
    panel = panels.PANELS[options.panel]
    marts = read_marts(spark, mart_export_dir(options.warehouse), panel.marts)
    _output_result(sort_by_columns(panel.serve(marts, filters), panel.order), options)
    return True


def query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one ready-made query on the sources."""
    rows = catalog.queries()[options.name](spark, options.source)
    rows = (
        sort_for_display(rows)
        if options.name in mart_specs(Settings.from_session(spark))
        else rows
    )
    _output_result(sort_by_columns(rows, DISPLAY_ORDER.get(options.name, ())), options)
    return True


def complaints(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show what each channel's detractors said most often over some months."""
    rows = top_detractor_comments_for_months(
        load_source_model(spark, options.source), options.months, options.top
    )
    _output_result(sort_by_columns(rows, DISPLAY_ORDER["incident_complaints"]), options)
    return True


def sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a SQL statement over the sources, the star and the marts."""
    warehouse = open_warehouse(spark, options.warehouse) if options.warehouse else None
    _output_result(
        run_sql(spark, options.source, options.statement, warehouse), options
    )
    return True


def stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Keep a live table up to date with the source files that arrive."""
    table = LIVE_TABLES[options.table]
    running = table.start(
        spark,
        options.source,
        options.output,
        every=options.every,
        files_per_batch=options.files_per_batch,
    )
    running.awaitTermination()
    _output_result(
        table.read(spark, options.output).orderBy(*table.layout.key), options
    )
    return True


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command, in the given session or a new one, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or build_session()
    if options.settings:
        spark.conf.set(
            SETTINGS_CONF, Path(options.settings).read_text(encoding="utf-8")
        )
    try:
        return 0 if options.command(spark, options) else 1
    except (
        ConstraintError,
        FileNotFoundError,
        NotConverged,
        SchemaMismatch,
        UnfinishedWarehouse,
    ) as problem:
        log.error("%s", problem)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Apache Spark."
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="JSON file that overrides business settings"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "source": "folder of the source tables",
        "feed": f"Parquet table with the columns {FEED_SCHEMA}",
        "output": "folder to write to",
        "warehouse": "output folder of a refresh",
    }

    def add(command: Command, *positional_folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for name in positional_folders:
            added.add_argument(name, help=folders[name])
        return added

    add(refresh, "source", "output").add_argument(
        "--partition-facts",
        action="store_true",
        help="lay the facts out by month; worthwhile for large extracts",
    )
    add(load, "source", "output")
    add(gate, "source", "output")
    add(milestones, "feed", "output")
    add(cells, "source", "output").add_argument(
        "--changed-since",
        type=date.fromisoformat,
        metavar="DAY",
        help="look only at months that changed since then",
    )
    add(audit, "source").add_argument(
        "--findings", metavar="FOLDER", help="keep every violation here"
    )

    served = add(dashboard, "warehouse")
    served.add_argument("panel", nargs="?", choices=panels.PANELS, default="scorecard")
    served.add_argument("--year", type=int)
    served.add_argument("--month", metavar="YYYY-MM", help="overrides --year")
    served.add_argument("--channel")
    served.add_argument("--province")
    served.add_argument("--without-tax", action="store_true")

    ready_made = add(query, "source")
    ready_made.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="name",
        help="one of the queries below",
    )
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in catalog.queries().items()
    )
    own = add(sql, "source")
    own.add_argument("statement")
    own.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="read the stored star and marts instead of computing",
    )
    said = add(complaints, "source")
    said.add_argument("months", nargs="+", metavar="YYYY-MM")
    said.add_argument("--top", type=int, default=3, help="comments per channel")

    live = add(stream, "source", "output")
    live.add_argument("table", choices=LIVE_TABLES)
    live.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, stop when caught up",
    )
    live.add_argument("--files-per-batch", type=int)

    for command in (served, ready_made, own, said, live):
        command.add_argument(
            "--save",
            metavar="PATH",
            help="new folder for the result: Parquet, or CSV if NAME.csv",
        )
        command.add_argument(
            "--limit",
            type=int,
            metavar="ROWS",
            help="deliver only the first rows; by default, all",
        )
    return parser


def _print_rows(rows: DataFrame) -> None:
    """Print all rows, in pages whose columns line up. Only one partition of them is fetched at a time."""
    cells = rows.toDF(*(f"cell_{number}" for number in range(len(rows.columns))))
    texts = cells.selectExpr(
        *(f"ifnull(string({name}), 'NULL')" for name in cells.columns)
    )
    remaining = (
        [text.translate(_ESCAPES) for text in row] for row in texts.toLocalIterator()
    )
    page = [rows.columns, *islice(remaining, _ROWS_PER_PAGE)]
    while page:
        widths = [max(map(len, column)) for column in zip(*page)]
        for line in page:
            print(" | ".join(map(str.ljust, line, widths)).rstrip())
        page = list(islice(remaining, _ROWS_PER_PAGE))
    print()


def _output_result(rows: DataFrame, options: argparse.Namespace) -> None:
    rows = rows if options.limit is None else rows.limit(options.limit)
    if options.save is None:
        _print_rows(rows)
    elif options.save.endswith(".csv"):
        write_csv(rows, options.save)
    else:
        rows.write.parquet(options.save)
