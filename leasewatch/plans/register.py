"""Parse the print-formatted status report into one typed row per lease.

A lease row has a mandate key and an end date. Its tenant appears on that row or a later one. A
single lease with an invalid end date rejects its whole portfolio, because a reminder that silently
omits a lease would be worse than no reminder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions import notice
from leasewatch.functions.dates import parse_date_strict
from leasewatch.functions.text import cast_to_text, cell
from leasewatch.operators.blocks import drop_groups, fill_backward
from leasewatch.rules import DEFAULT_RULES, Rules

LEASE_COLUMNS = ("row_no", "mandate_id", "tenant", "type_code", "end_date")


def extract_status_cells(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the four cells used by the reminder into named columns."""
    layout = rules.status_layout
    return status_rows.withColumns(
        {
            "mandate_id": cell(layout.mandate),
            "tenant": cell(layout.tenant),
            "type_code": cell(layout.type_code),
            "end_text": cell(layout.end_date),
        }
    )


def parse_status_cells(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_lease`` and ``end_date`` to extracted status cells, and fill missing type codes."""
    return cells.withColumns(
        {
            "type_code": cast_to_text(F.col("type_code"), rules.missing_type),
            "end_date": parse_date_strict(F.col("end_text")),
            "is_lease": F.col("mandate_id").isNotNull() & F.col("end_text").isNotNull(),
        }
    )


def parse_status_rows(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse every sheet row into named, typed columns."""
    return parse_status_cells(extract_status_cells(status_rows, rules), rules)


def is_lease_or_tenant() -> Column:
    """Return whether a parsed row is a lease or has a tenant name."""
    return F.col("is_lease") | F.col("tenant").isNotNull()


def is_invalid_lease() -> Column:
    """Return whether a parsed row is a lease with an unparseable end date."""
    return F.col("is_lease") & F.col("end_date").isNull()


def get_invalid_leases(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the leases that cause a portfolio to be rejected, with their raw end date text."""
    invalid_leases = parse_status_rows(status_rows, rules).filter(is_invalid_lease())
    return invalid_leases.select("portfolio_id", "row_no", "mandate_id", "end_text")


def get_accepted_leases(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the parsed leases of portfolios with no invalid lease. Tenants are not backfilled."""
    leases = parse_status_rows(status_rows, rules).filter("is_lease")
    return drop_groups(leases, is_invalid_lease(), ["portfolio_id"])


def lease_register(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES, carrying: Sequence[str] = ()
) -> DataFrame:
    """Return one row per lease, including duplicates, backfilling null tenants from later rows.

    ``carrying`` lists additional columns of ``status_rows`` to pass through.
    """
    parsed = parse_status_rows(status_rows, rules).filter(is_lease_or_tenant())
    backfilled = fill_backward(
        parsed, "tenant", ["portfolio_id"], drop_groups_where=is_invalid_lease()
    )
    return backfilled.filter("is_lease").select(
        "portfolio_id", *LEASE_COLUMNS, *carrying
    )


def get_lease_terms(status_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the lease register without tenants, which avoids sorting the sheet rows."""
    return (
        get_accepted_leases(status_rows, rules)
        .select("portfolio_id", *LEASE_COLUMNS)
        .drop("tenant")
    )


def compute_notice_dates(
    status_rows: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every lease with its notice date and the days remaining until that date."""
    return get_lease_terms(status_rows, rules).withColumns(
        {
            "notice_date": notice.notice_date(rules),
            "days_to_notice": F.datediff(notice.notice_date(rules), F.lit(as_of)),
            "in_notice": notice.in_notice(as_of, rules),
        }
    )


def count_leases_by_type(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count leases by portfolio and type, and add the type label."""
    counts = (
        get_lease_terms(status_rows, rules).groupBy("portfolio_id", "type_code").count()
    )
    return counts.select(
        "portfolio_id",
        "type_code",
        notice.type_label(rules).alias("type_label"),
        F.col("count").alias("leases"),
    )
