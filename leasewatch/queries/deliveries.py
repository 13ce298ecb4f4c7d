"""Queries on portfolio folders and delivered workbooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasewatch.jobs import intake, registers, reminders
from leasewatch.plans import profiling, validation
from leasewatch.queries.periods import RUN_DATE
from leasewatch.sources import discovery
from leasewatch.sources.tables import read_table
from leasewatch.sources.workbooks import decode_workbooks
from leasewatch.storage.scratch import new_scratch_path


def daily_reminder_run(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the daily reminder job end to end, from inbox workbooks to outbox messages.

    One row per portfolio with a delivery, read back from the job's output. A portfolio that fails
    validation has no message, so the columns after ``verdict`` are null.
    """
    files_df = read_table(spark, data_dir, "inbox_files")
    portfolios_df = read_table(spark, data_dir, "portfolios")
    return reminders.run_daily_reminder(
        files_df, portfolios_df, as_of, new_scratch_path(spark, "reminder")
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate report files in each folder and flag the selected ones.

    One row per file and report kind that its name matches. Selection uses the lexicographically
    smallest path rather than the newest file, so reports with multiple candidates should be reviewed.
    """
    return discovery.discover_files(read_table(spark, data_dir, "folder_files"))


def file_provenance(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report the freshness of the status workbook used for each reminder.

    One row per portfolio with a status workbook, with the file's age in days and the number of
    newer candidates skipped because their paths sort later.
    """
    return discovery.get_file_provenance(
        read_table(spark, data_dir, "folder_files"), as_of
    )


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate report files within or across portfolio folders.

    One row per non-empty report file that is byte-identical to another, with the smallest path
    among the duplicates and the number of files and portfolios involved.
    """
    return profiling.find_duplicate_workbooks(
        read_table(spark, data_dir, "inbox_files")
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered workbooks into a table in the stored sheet format.

    One row per non-empty row of each selected workbook's first sheet. Dates are formatted as
    dd/MM/yyyy, whole numbers have no decimals, and errors and markers such as N/A become null.
    Unreadable files are quarantined.
    """
    files_df = read_table(spark, data_dir, "inbox_files")
    return intake.ingest_workbooks(files_df, new_scratch_path(spark, "ingest"))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery and report what its sender needs to fix.

    One row per portfolio with a delivery. ``verdict`` names the first failure, checked in order: a
    missing, unreadable or too narrow address report, the same for the status report, and an invalid
    end date.
    """
    files_df = read_table(spark, data_dir, "inbox_files")
    return validation.validate_workbooks(files_df, decode_workbooks(files_df))


def workbook_backlog(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the backlog directly from the inbox, bypassing the stored sheets.

    Rows and numbering match ``expiry_backlog`` for deliveries that pass validation.
    """
    files_df = read_table(spark, data_dir, "inbox_files")
    return intake.write_workbook_backlog(
        files_df, as_of, new_scratch_path(spark, "backlog")
    )


def register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored lease register from the inbox.

    One row per lease after the refresh. A valid delivery overwrites all of its portfolio's leases,
    while an invalid one leaves them unchanged. ``origin`` indicates which case applies.
    """
    output_path = new_scratch_path(spark, "register")
    registers.write_register(read_table(spark, data_dir, "status_rows"), output_path)
    return registers.refresh_register(
        read_table(spark, data_dir, "inbox_files"), output_path
    )


def address_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert addresses from the inbox into the stored address book.

    One row per mandate after the upsert, marked inserted, updated, unchanged or kept. A mandate
    missing from a new report retains its address, so its leases stay in the reminder.
    """
    output_path = new_scratch_path(spark, "addresses")
    registers.write_address_book(
        read_table(spark, data_dir, "address_rows"), output_path
    )
    return registers.upsert_addresses(
        read_table(spark, data_dir, "inbox_files"), output_path
    )
