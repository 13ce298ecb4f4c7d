"""Queries on reminder emails: HTML tables, the outbox and missed runs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leasewatch.jobs import reminders
from leasewatch.plans import forecasts, rendering, runs
from leasewatch.queries.periods import LOG_START, RUN_DATE, month_start
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES, Rules
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import new_scratch_path

_ONE_DAY = timedelta(days=1)


def html_table(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Render each reminder's alert and backlog tables as HTML rows.

    One row per portfolio, section and line. Line 0 is the header and is present even for an empty
    table. Cell values are escaped, and nulls render as NaN.
    """
    return rendering.html_table(read_stored_sheets(spark, data_dir), as_of)


def digest_pages(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Paginate backlogs into tables of up to 200 leases that can be emailed separately.

    One row per portfolio and page, with the range of end dates that the page covers.
    """
    return rendering.render_digest_pages(read_stored_sheets(spark, data_dir), as_of)


def daily_digest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the run date's digests from the stored sheets and write them to the outbox.

    One row per portfolio with valid sheets, even if it has nothing to report. HTML bodies are
    stored in the outbox but not returned; use ``compose_digest`` to preview them.
    """
    return _post_digests(spark, data_dir, [as_of], DEFAULT_RULES)


def daily_digest_corrected(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write digests for the 1st of the month and the run date under the corrected rules.

    One row per message. Every ready portfolio gets a message on the 1st. On other days, only those
    with an alert do.
    """
    return _post_digests(spark, data_dir, [month_start(as_of), as_of], CORRECTED_RULES)


def write_outbox(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write messages for the previous day and the run date, then rerun the previous day.

    One row per portfolio and day in the resulting outbox. Writes are idempotent: a rerun overwrites
    that day's messages instead of duplicating them.
    """
    return _post_digests(
        spark, data_dir, [as_of - _ONE_DAY, as_of, as_of - _ONE_DAY], DEFAULT_RULES
    )


def resume_unsent_digests(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Resume an interrupted daily run without sending duplicate emails.

    One row per ready portfolio with no successful run that day in the scheduler log, with its
    attempts so far and its most recent successful run before that day.
    """
    return reminders.resume_digests(
        read_stored_sheets(spark, data_dir),
        read_table(spark, data_dir, "portfolios"),
        read_table(spark, data_dir, "folder_files"),
        read_table(spark, data_dir, "scheduler_runs"),
        as_of,
        new_scratch_path(spark, "digests"),
    )


def send_gate(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Preview each portfolio's email schedule for the month.

    One row per ready portfolio and day, under the corrected rules, which send on the 1st and on
    days with an alert.
    """
    sheets = read_stored_sheets(spark, data_dir, CORRECTED_RULES)
    return forecasts.build_send_schedule(
        sheets, month_start(as_of), month_start(as_of, 1) - _ONE_DAY
    )


def missed_alert_catch_up(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find alerts that were missed because that day's run failed or never started.

    An alert fires on one day only. One row per lease whose alert date had no successful run, from
    the start of the log to the day before the run date.
    """
    runs_df = read_table(spark, data_dir, "scheduler_runs")
    return runs.find_missed_alerts(
        read_stored_sheets(spark, data_dir), runs_df, LOG_START, as_of
    )


def run_gaps(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Find outages in each portfolio's reminder runs.

    One row per range of consecutive days without a successful run, with its attempt count. Covers
    the start of the log to the day before the run date.
    """
    runs_df = read_table(spark, data_dir, "scheduler_runs")
    portfolios_df = read_table(spark, data_dir, "portfolios")
    return runs.find_run_gaps(runs_df, portfolios_df, LOG_START, as_of - _ONE_DAY)


def run_source_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the freshness of the source data available to each run.

    One row per run attempt, with the latest export that had fully arrived by then and its age in
    days. Both are null if no export was available.
    """
    runs_df = read_table(spark, data_dir, "scheduler_runs")
    return runs.compute_run_source_ages(
        runs_df, read_table(spark, data_dir, "export_rows")
    )


def sent_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that were wrong or missing because a reminder used a stale export.

    One row per sent reminder, tenancy and reason that was due according to either the export
    available at send time or the portfolio's latest export. The finding is confirmed, outdated,
    missed or, if both are the same export, unchecked.
    """
    runs_df = read_table(spark, data_dir, "scheduler_runs")
    return runs.audit_sent_alerts(runs_df, read_table(spark, data_dir, "export_rows"))


def _post_digests(
    spark: SparkSession, data_dir: str, days: Sequence[date], rules: Rules
) -> DataFrame:
    return reminders.write_digests(
        read_stored_sheets(spark, data_dir, rules),
        read_table(spark, data_dir, "portfolios"),
        read_table(spark, data_dir, "folder_files"),
        days,
        new_scratch_path(spark, "digests"),
    )
