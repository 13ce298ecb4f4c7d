"""Data quality queries that profile the reports and audit records dropped by cleaning and joins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasewatch.plans import (
    address_audits,
    lease_audits,
    profiling,
    reconciliation,
    tenants,
)
from leasewatch.queries.periods import RUN_DATE
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table


def marker_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the address report cells that header cleaning sets to null.

    One row per cell that contains a marker. Where ``whole_cell`` is false, other text is removed
    along with the marker and may be part of an address.
    """
    return address_audits.audit_marker_cells(
        read_table(spark, data_dir, "address_rows")
    )


def address_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each address line's mandate assignment under the default and corrected rules.

    One row per line. ``fate`` is its outcome under the default rules: same, moved to another
    mandate, lost, or orphan if no key precedes it.
    """
    return address_audits.compare_address_line_assignments(
        read_table(spark, data_dir, "address_rows")
    )


def group_concat_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address line alongside its mandate's concatenated address.

    One row per address book line, with its position within the mandate and all of that mandate's
    lines as a comma-separated string.
    """
    return address_audits.address_lines_with_context(
        read_table(spark, data_dir, "address_rows")
    )


def tenant_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lease's tenant name to its source row.

    One row per lease line, including portfolios that fail validation. A ``borrowed`` name was
    backward-filled from a later record and is probably wrong.
    """
    origins_df = tenants.trace_tenant_origins(
        read_table(spark, data_dir, "status_rows")
    )
    return origins_df.drop("type_code", "end_date")


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse end dates leniently to suggest fixes for those that fail validation.

    One row per lease line. Surrounding spaces and year-month-day format are accepted here.
    ``strict_ok`` indicates whether the register's strict parser accepts the raw text.
    """
    return lease_audits.audit_end_dates(read_table(spark, data_dir, "status_rows"))


def repeated_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leases within a report.

    One row per group of leases with the same mandate, tenant, type and end date, with its first and
    last sheet row.
    """
    return lease_audits.find_duplicate_leases(
        read_table(spark, data_dir, "status_rows")
    )


def leases_without_address(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find leases that are excluded from reminders because they have no matching address.

    One row per lease whose mandate is not in the address book. ``cause`` indicates whether the key
    was dropped during cleaning or was never in the address report.
    """
    return reconciliation.find_leases_without_address(
        read_stored_sheets(spark, data_dir), as_of
    )


def addresses_without_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with no matching lease, which may be vacant premises.

    One row per unmatched address, in portfolios with at least one lease. Status rows with the same
    key but no end date suggest an incomplete record rather than a vacancy.
    """
    return reconciliation.find_addresses_without_lease(
        read_stored_sheets(spark, data_dir)
    )


def mandate_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for mandate keys that differ only in spaces, case or leading zeros.

    One row per unmatched mandate and candidate address book entry. The repair is unambiguous if
    there is exactly one candidate.
    """
    return reconciliation.suggest_mandate_key_repairs(
        read_stored_sheets(spark, data_dir)
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count rows at each pipeline stage to show where they are dropped.

    One row per portfolio, with counts for the raw sheets, the address book, the register, the
    backlog and the alerts.
    """
    return reconciliation.count_rows_by_stage(
        read_stored_sheets(spark, data_dir), as_of
    )


def mode_comparison(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare results under the default and corrected rules.

    One row per lease whose address, backlog entry or alert would change.
    """
    return reconciliation.compare_rule_results(
        read_stored_sheets(spark, data_dir), as_of
    )


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column to help configure a layout.

    One row per report and column position, across all portfolios, with exact counts of cells,
    portfolios, distinct values and dates.
    """
    return profiling.profile_columns(read_stored_sheets(spark, data_dir))


def frequent_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent cell values, such as captions and placeholders, that cleaning should handle.

    One row per report, column position and value that occurs in about 1% of the rows or more.
    Counts are approximate.
    """
    return profiling.find_frequent_cell_texts(read_stored_sheets(spark, data_dir))


def layout_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect status sheets whose columns have drifted from the configured layout.

    One row per portfolio, with the observed column positions of its letter codes and its rightmost
    dates.
    """
    return profiling.detect_layout_drift(read_table(spark, data_dir, "status_rows"))
