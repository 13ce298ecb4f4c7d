"""Queries that replay the stored tables through the streaming jobs in arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasewatch.queries.periods import RUN_DATE
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import new_scratch_path
from leasewatch.streaming.current_register import CurrentRegister
from leasewatch.streaming.feed_lateness import FeedLateness
from leasewatch.streaming.first_notices import FirstNotices
from leasewatch.streaming.replay import replay
from leasewatch.streaming.run_alerts import RunAlerts
from leasewatch.streaming.workbook_intake import WorkbookIntake


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Replay the inbox through the job that validates deliveries on arrival.

    One row per portfolio, with its files received so far, its validation result and, if valid, its
    alert and backlog counts.
    """
    job = WorkbookIntake(spark, new_scratch_path(spark, "intake"), as_of)
    return replay(job, read_table(spark, data_dir, job.source), "modified_at")


def stream_current_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export feed through the job that tracks current leases.

    One row per lease in each portfolio's latest accepted export, regardless of row arrival order.
    """
    job = CurrentRegister(spark, new_scratch_path(spark, "register"))
    return replay(job, read_table(spark, data_dir, job.source), "landed_at")


def stream_first_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export feed through the job that alerts once per notice.

    One row per portfolio, mandate and end date that was in its notice period in any export, with
    the first such export.
    """
    job = FirstNotices(spark, new_scratch_path(spark, "notices"))
    return replay(job, read_table(spark, data_dir, job.source), "landed_at")


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduler log through the job that aggregates retries.

    One row per ready portfolio and day with a run attempt, with the number of attempts and that
    day's alert and backlog counts.
    """
    job = RunAlerts(
        spark, new_scratch_path(spark, "alerts"), read_stored_sheets(spark, data_dir)
    )
    return replay(job, read_table(spark, data_dir, job.source), "logged_at")


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export feed through the job that monitors duplicate and late-arriving data.

    One row per export day, with counts of rows, duplicates and rows that took more than a day to
    arrive.
    """
    job = FeedLateness(spark, new_scratch_path(spark, "lateness"))
    return replay(job, read_table(spark, data_dir, job.source), "landed_at")
