"""Queries for the core tables: addresses, leases, the backlog and daily alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasewatch.jobs import registers
from leasewatch.plans import addresses, backlog, register, validation
from leasewatch.queries.periods import RUN_DATE
from leasewatch.rules import CORRECTED_RULES
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import new_scratch_path


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mandate's address by concatenating its lines from the address report.

    One row per portfolio and mandate. Values are not trimmed and keys must match exactly. Uses the
    default rules, which drop cells containing "nan" and keys on rows without an address line.
    """
    return addresses.address_book(read_table(spark, data_dir, "address_rows"))


def address_book_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address book under the corrected rules.

    Like ``address_book``, but retains cells containing "nan", such as "Perpignan", and keys on rows
    without an address line.
    """
    return addresses.address_book(
        read_table(spark, data_dir, "address_rows"), CORRECTED_RULES
    )


def lease_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leases from the status report, with tenant, type and end date.

    One row per sheet row that has a key and an end date, including duplicates. A portfolio with an
    invalid end date is excluded entirely, and the invalid rows are quarantined.
    """
    status_rows_df = read_table(spark, data_dir, "status_rows")
    return registers.write_register(
        status_rows_df, new_scratch_path(spark, "register")
    ).drop("origin")


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each portfolio's stored sheets before generating reminders.

    One row per portfolio present in any input, with its first invalid end date and whether it has
    both email addresses.
    """
    portfolios_df = read_table(spark, data_dir, "portfolios")
    return validation.sheet_validation(
        read_stored_sheets(spark, data_dir), portfolios_df
    )


def notice_date(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each lease's notice date and the days remaining until it.

    One row per lease in the register, with or without an address. The day count is negative once
    the date has passed.
    """
    return register.compute_notice_dates(
        read_table(spark, data_dir, "status_rows"), as_of
    )


def decode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portfolio's leases by type and map the type codes to labels.

    One row per portfolio and type code. The label falls back to the code if there is no exact match.
    """
    return register.count_leases_by_type(read_table(spark, data_dir, "status_rows"))


def expiry_backlog(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the backlog of all leases in their notice period on the run date.

    One row per lease with an address, regardless of how long ago its notice date passed.
    ``list_no`` is its position in the portfolio's reminder, ordered by end date descending.
    """
    return backlog.expiry_backlog(read_stored_sheets(spark, data_dir), as_of)


def expiry_backlog_corrected(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the backlog under the corrected rules.

    Includes every lease in ``expiry_backlog`` plus those whose address the default rules drop. A
    missing type stays null.
    """
    return backlog.expiry_backlog(
        read_stored_sheets(spark, data_dir, CORRECTED_RULES), as_of
    )


def due_today(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the leases that trigger an alert on the run date.

    One row per lease whose notice date or end date equals the run date, with the ``reason``. The
    default rules exclude commercial leases.
    """
    return backlog.due_today(read_stored_sheets(spark, data_dir), as_of)


def due_today_corrected(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the leases that trigger an alert on the run date under the corrected rules.

    Includes commercial leases, even those that end on the run date and are not yet in the backlog.
    """
    return backlog.due_today(
        read_stored_sheets(spark, data_dir, CORRECTED_RULES), as_of
    )


def next_notices(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's next ten notice dates.

    One row per lease, earliest first, so that managers can prepare ahead of the alert.
    """
    return backlog.next_notices(read_stored_sheets(spark, data_dir), as_of)
