"""Run a ready-made corpus query on Spark."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leasewatch.llm.queries import QUERIES
from leasewatch.session import build_session, local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then write the query's result or show a few rows of it."""
    args = _build_parser().parse_args(argv)
    settings = local_settings(args.local_cores) if args.local_cores else None
    result = args.run(
        SparkSession.getActiveSession() or build_session(settings), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m leasewatch.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "--data", default=".", help="folder of the input tables (default: .)"
        )
        command.add_argument("--output", help="new folder for the result")
        command.add_argument(
            "--local-cores", type=int, help="run on this machine, with so many"
        )
        command.set_defaults(run=query)
    return parser
