"""Run a predefined corpus query: ``python -m tillhouse.llm QUERY SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("source", help="the folder that holds documents.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
