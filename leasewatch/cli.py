"""Run lease-expiry reminders, the jobs around them and ready-made queries on Spark."""

import argparse
import inspect
import logging
import textwrap
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leasewatch import queries
from leasewatch.jobs import archive, attempts, intake, registers, reminders
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES
from leasewatch.session import build_session, local_settings
from leasewatch.sources.folders import read_folders
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.streaming.base import StreamingJob
from leasewatch.streaming.current_register import CurrentRegister
from leasewatch.streaming.feed_lateness import FeedLateness
from leasewatch.streaming.first_notices import FirstNotices
from leasewatch.streaming.run_alerts import RunAlerts
from leasewatch.streaming.workbook_intake import WorkbookIntake

_STREAMING_JOBS: dict[str, Callable[[SparkSession, Namespace], StreamingJob]] = {
    "workbook-intake": lambda spark, args: WorkbookIntake(
        spark, args.output, args.as_of, args.rules
    ),
    "current-register": lambda spark, args: CurrentRegister(
        spark, args.output, args.rules
    ),
    "first-notices": lambda spark, args: FirstNotices(spark, args.output, args.rules),
    "feed-lateness": lambda spark, args: FeedLateness(spark, args.output),
    "run-alerts": lambda spark, args: RunAlerts(
        spark, args.output, read_stored_sheets(spark, args.data, args.rules)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        list_queries(args.long)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leasewatch").setLevel(logging.INFO)
    settings = local_settings(args.local_cores) if args.local_cores else None
    args.run(SparkSession.getActiveSession() or build_session(settings), args)


def list_queries(long: bool) -> None:
    """List the ready-made queries."""
    for name, function in queries.catalog().items():
        description = inspect.getdoc(function)
        if long:
            print(name, textwrap.indent(description, "    "), "", sep="\n")
        else:
            print(f"{name:30}{description.splitlines()[0]}")


def remind(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job, from delivered workbooks to the outbox."""
    portfolios = read_table(spark, args.data, "portfolios")
    expect_all = args.from_folders or args.expect_all
    job = (
        attempts.attempt_daily_reminder if expect_all else reminders.run_daily_reminder
    )
    try:
        result = job(
            _read_inbox_files(spark, args),
            portfolios,
            args.as_of,
            args.output,
            args.rules,
        )
    except attempts.RunFailed as failure:
        raise SystemExit(str(failure)) from failure
    _show_counts(result, "verdict")


def digest(spark: SparkSession, args: Namespace) -> None:
    """Fill the outbox from the stored sheets."""
    inputs = (
        read_stored_sheets(spark, args.data, args.rules),
        read_table(spark, args.data, "portfolios"),
        read_table(spark, args.data, "folder_files"),
    )
    if args.unsent_only:
        runs = read_table(spark, args.data, "scheduler_runs")
        messages = reminders.resume_digests(*inputs, runs, args.as_of, args.output)
    else:
        messages = reminders.write_digests(*inputs, [args.as_of], args.output)
    _show_counts(messages, "as_of")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the delivered workbooks as sheet rows."""
    _show_counts(
        intake.ingest_workbooks(_read_inbox_files(spark, args), args.output), "kind"
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build the lease register and the address book afresh from the stored sheets."""
    sheets = read_stored_sheets(spark, args.data)
    _show_counts(
        registers.write_register(sheets.status_rows, args.output, args.rules), "origin"
    )
    _show_counts(
        registers.write_address_book(sheets.address_rows, args.output, args.rules),
        "action",
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply the delivered workbooks to the lease register and the address book."""
    files = _read_inbox_files(spark, args)
    _show_counts(registers.refresh_register(files, args.output, args.rules), "origin")
    _show_counts(registers.upsert_addresses(files, args.output, args.rules), "action")


def merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of status exports into the master table of tenancies."""
    export_rows = read_table(spark, args.data, "export_rows")
    _show_counts(archive.merge_exports(export_rows, args.output, args.rules), "active")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    job = _STREAMING_JOBS[args.job](spark, args)
    job.start(args.landing, args.every, args.max_files_per_batch).awaitTermination()
    job.result().show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made query."""
    function = queries.catalog()[args.name]
    if args.as_of and "as_of" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} does not depend on a run date")
    result = (
        function(spark, args.data, args.as_of)
        if args.as_of
        else function(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _read_inbox_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.from_folders:
        return read_folders(read_table(spark, args.data, "portfolios"))
    return read_table(spark, args.data, "inbox_files")


def _show_counts(rows: DataFrame, column: str) -> None:
    rows.groupBy(column).count().orderBy(column).show()


def _build_parser() -> argparse.ArgumentParser:
    inputs, output, dated, delivered, ruled = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    inputs.add_argument(
        "--data", default=".", help="folder of the input tables (default: .)"
    )
    inputs.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    output.add_argument(
        "--output", required=True, help="folder in which the job keeps its tables"
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="run date as YYYY-MM-DD (default: today in UTC)",
    )
    delivered.add_argument(
        "--from-folders",
        action="store_true",
        help="read the workbooks from the folders in the portfolios table, not from inbox_files",
    )
    ruled.add_argument(
        "--corrected",
        dest="rules",
        action="store_const",
        const=CORRECTED_RULES,
        default=DEFAULT_RULES,
        help="use the corrected rules",
    )

    parser = argparse.ArgumentParser(prog="leasewatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        command = commands.add_parser(name, parents=[inputs, *options], help=purpose)
        command.set_defaults(run=run)
        return command

    add(remind, output, dated, delivered, ruled).add_argument(
        "--expect-all",
        action="store_true",
        help="give every portfolio a verdict and fail if none is ok; implied by --from-folders",
    )
    add(digest, output, dated, ruled).add_argument(
        "--unsent-only",
        action="store_true",
        help="leave out what scheduler_runs shows as sent",
    )
    add(ingest, output, delivered)
    add(rebuild, output, ruled)
    add(refresh, output, delivered, ruled)
    add(merge_exports, output, ruled)

    watching = add(watch, output, dated, ruled)
    watching.add_argument("job", choices=_STREAMING_JOBS)
    watching.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    watching.add_argument(
        "--every", help='keep watching at this interval, say "5 minutes"'
    )
    watching.add_argument(
        "--max-files-per-batch", type=int, help="limit on a batch's size"
    )

    querying = add(query)
    querying.add_argument(
        "name", choices=queries.catalog(), metavar="name", help="see: list"
    )
    querying.add_argument(
        "--as-of", type=date.fromisoformat, help="run date as YYYY-MM-DD"
    )
    querying.add_argument(
        "--output", help="new folder for the result (default: show a few rows)"
    )

    listing = commands.add_parser("list", help=list_queries.__doc__)
    listing.add_argument(
        "--long", action="store_true", help="describe each query in full"
    )
    return parser
