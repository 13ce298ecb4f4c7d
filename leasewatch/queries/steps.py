"""One query per step of the reminder pipeline, for debugging why a lease is included or excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.functions import text
from leasewatch.functions.notice import in_notice, notice_date
from leasewatch.operators import blocks
from leasewatch.plans import addresses, backlog, messages, register, validation
from leasewatch.queries.periods import RUN_DATE
from leasewatch.rules import DEFAULT_RULES
from leasewatch.sources import discovery, workbooks
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import checkpoint

_ROW_KEY_COLUMNS = ("portfolio_id", "row_no")


def first_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each portfolio's address workbook and status workbook."""
    return discovery.select_report_files(read_table(spark, data_dir, "folder_files"))


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the selected workbooks and return each one's dimensions or read error."""
    decoded_df = workbooks.decode_workbooks(read_table(spark, data_dir, "inbox_files"))
    return decoded_df.groupBy("portfolio_id", "kind", "path", "error").agg(
        F.count("row_no").alias("sheet_rows"),
        F.max(F.array_size("cells")).alias("width"),
    )


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four status cells that the reminder uses into named columns."""
    cells_df = register.extract_status_cells(read_table(spark, data_dir, "status_rows"))
    return cells_df.select(
        *_ROW_KEY_COLUMNS, "mandate_id", "tenant", "type_code", "end_text"
    )


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status row's type code as a string, with nulls replaced by "nan"."""
    return _load_status_lines(spark, data_dir).select(*_ROW_KEY_COLUMNS, "type_code")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing tenant names in each portfolio's status rows."""
    tenants_df = _load_status_lines(spark, data_dir).select(*_ROW_KEY_COLUMNS, "tenant")
    return blocks.fill_backward(tenants_df, "tenant", ["portfolio_id"]).drop(
        blocks.BLOCK_COLUMN
    )


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the status rows that have both a mandate key and an end date."""
    return name_columns(spark, data_dir).dropna(subset=["mandate_id", "end_text"])


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lease line's end date; a null result fails validation for its portfolio."""
    return (
        _load_status_lines(spark, data_dir)
        .filter("is_lease")
        .select(*_ROW_KEY_COLUMNS, "end_text", "end_date")
    )


def in_notice_period(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Keep the leases whose notice date is on or before the run date, with or without an address."""
    in_notice_df = _load_lease_terms(spark, data_dir).filter(
        in_notice(as_of, DEFAULT_RULES)
    )
    return in_notice_df.withColumn("notice_date", notice_date(DEFAULT_RULES))


def with_run_date(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Add the run date and a first-of-month flag to each lease."""
    leases_df = _load_lease_terms(spark, data_dir).withColumn("as_of", F.lit(as_of))
    return leases_df.withColumn("first_of_month", F.dayofmonth("as_of") == 1)


def format_date_eu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each lease's end date for the backlog table."""
    formatted_date = F.date_format("end_date", DEFAULT_RULES.backlog_date_format).alias(
        "shown"
    )
    return _load_lease_terms(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, "end_date", formatted_date
    )


def sort_by_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each portfolio's leases into report order: latest end date first."""
    return _load_lease_terms(spark, data_dir).orderBy(
        "portfolio_id", *backlog.report_order()
    )


def null_if_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set address report keys and lines to null if they contain a header marker."""
    layout = DEFAULT_RULES.address_layout
    markers = DEFAULT_RULES.markers
    return read_table(spark, data_dir, "address_rows").select(
        *_ROW_KEY_COLUMNS,
        text.null_if_matches(text.cell(layout.mandate), markers).alias("mandate_id"),
        text.null_if_matches(text.cell(layout.line), markers).alias("address_line"),
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill mandate keys onto the address lines that follow them."""
    address_rows_df = read_table(spark, data_dir, "address_rows")
    return addresses.filled_address_lines(address_rows_df).drop(blocks.BLOCK_COLUMN)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the address lines that precede a sheet's first mandate key."""
    return addresses.address_lines(read_table(spark, data_dir, "address_rows")).drop(
        blocks.BLOCK_COLUMN
    )


def concat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each mandate's address lines in sheet order, separated by slashes."""
    lines_df = addresses.address_lines(read_table(spark, data_dir, "address_rows"))
    return blocks.concat_lines(
        lines_df, addresses.MANDATE_KEY, "address_line", "lines", " / "
    )


def attach_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join leases to their addresses, dropping unmatched leases."""
    return backlog.leases_with_address(read_stored_sheets(spark, data_dir))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row key and the five reminder columns from the joined leases."""
    return attach_address(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, *backlog.LEASE_DETAIL_COLUMNS, "end_date"
    )


def has_rows(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Flag whether each portfolio has any leases due on the run date.

    One row per portfolio that has sheets or email settings, with its validation result. ``has_due``
    is null unless validation passed, which distinguishes invalid portfolios from those with no alerts.
    """
    sheets = read_stored_sheets(spark, data_dir)
    validation_df = validation.sheet_validation(
        sheets, read_table(spark, data_dir, "portfolios")
    )
    counts_df = validation_df.join(
        backlog.reminder_counts(sheets, as_of), "portfolio_id", "left"
    )
    has_due = F.when(F.col("verdict") == validation.OK, F.zeroifnull("due_count") > 0)
    return counts_df.select("portfolio_id", "verdict", has_due.alias("has_due"))


def compose_digest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Preview the run date's messages with their HTML bodies, without writing to the outbox."""
    sheets = read_stored_sheets(spark, data_dir)
    portfolios_df = read_table(spark, data_dir, "portfolios")
    files_df = read_table(spark, data_dir, "folder_files")
    envelopes_df = checkpoint(
        messages.build_envelopes_from_sheets(sheets, portfolios_df, files_df)
    )
    leases_df = backlog.leases_with_address(sheets)
    return messages.compose_messages(leases_df, envelopes_df, as_of, sheets.rules)


def _load_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.parse_status_rows(read_table(spark, data_dir, "status_rows"))


def _load_lease_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.get_lease_terms(read_table(spark, data_dir, "status_rows"))
