"""Build the two reminder lists: the backlog of leases in notice and the daily alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.notice import (
    in_notice,
    is_due,
    notice_date,
    is_alertable,
    type_label,
)
from leasewatch.operators.blocks import concat_lines
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.ranking import top_n_per_group, with_row_numbers
from leasewatch.plans.addresses import (
    MANDATE_KEY,
    address_book,
    address_lines,
    addressed_mandates,
)
from leasewatch.plans.register import lease_register, get_lease_terms
from leasewatch.rules import Rules
from leasewatch.sources.sheets import Sheets

LEASE_DETAIL_COLUMNS = ("mandate_id", "type_label", "tenant", "address")


def report_order() -> list[Column]:
    """Return the report's sort order: end date descending, then sheet order."""
    return [F.desc("end_date"), F.asc("row_no")]


def leases_with_address(sheets: Sheets) -> DataFrame:
    """Return the leases that can appear in a reminder, with tenant, address and type label."""
    register = lease_register(sheets.status_rows, sheets.rules)
    leases = lookup_join(
        register, address_book(sheets.address_rows, sheets.rules), MANDATE_KEY
    )
    return leases.withColumn("type_label", type_label(sheets.rules))


def lease_terms_with_address(sheets: Sheets) -> DataFrame:
    """Return only the key, type and end date of leases that have an address.

    Much cheaper than ``leases_with_address`` when only counts are needed.
    """
    terms = get_lease_terms(sheets.status_rows, sheets.rules)
    return lookup_join(
        terms,
        addressed_mandates(sheets.address_rows, sheets.rules),
        MANDATE_KEY,
        "semi",
    )


def expiry_backlog(sheets: Sheets, as_of: date) -> DataFrame:
    """Return leases on or past their notice date, numbered per portfolio in report order."""
    backlog = (
        leases_with_address(sheets)
        .filter(in_notice(as_of, sheets.rules))
        .drop("type_code")
    )
    return with_row_numbers(
        backlog, ["portfolio_id"], report_order(), "list_no"
    ).select("portfolio_id", "row_no", "list_no", *LEASE_DETAIL_COLUMNS, "end_date")


def alerts_between(
    leases: DataFrame, first_day: date, last_day: date, rules: Rules
) -> DataFrame:
    """Return one row per lease and ``alert_date`` in range, with its ``reason`` (end or notice)."""
    alert_dates = F.create_map(
        F.lit("end"), "end_date", F.lit("notice"), notice_date(rules)
    )
    any_in_range = F.col("end_date").between(first_day, last_day) | notice_date(
        rules
    ).between(first_day, last_day)
    return (
        leases.filter(is_alertable(rules) & any_in_range)
        .select("*", F.explode(alert_dates).alias("reason", "alert_date"))
        .filter(F.col("alert_date").between(first_day, last_day))
    )


def alerts_with_address(sheets: Sheets, first_day: date, last_day: date) -> DataFrame:
    """Return alerts in range with address and type label, building only the addresses needed."""
    register = lease_register(sheets.status_rows, sheets.rules)
    alerts = alerts_between(register, first_day, last_day, sheets.rules)
    lines = address_lines(sheets.address_rows, sheets.rules).withColumnRenamed(
        "row_no", "line_no"
    )
    matched_lines = lookup_join(lines, alerts, MANDATE_KEY)
    enriched_alerts = concat_lines(
        matched_lines, alerts.columns, "address_line", "address", " ", "line_no"
    )
    return enriched_alerts.withColumn("type_label", type_label(sheets.rules))


def due_today(sheets: Sheets, as_of: date) -> DataFrame:
    """Return the leases whose notice date or end date is exactly ``as_of``."""
    due_alerts = alerts_with_address(sheets, as_of, as_of)
    return due_alerts.select(
        "portfolio_id", "row_no", *LEASE_DETAIL_COLUMNS, "end_date", "reason"
    )


def reminder_counts(sheets: Sheets, as_of: date) -> DataFrame:
    """Return backlog and due counts for each portfolio that has a lease with an address."""
    return (
        lease_terms_with_address(sheets)
        .groupBy("portfolio_id")
        .agg(
            F.count_if(in_notice(as_of, sheets.rules)).alias("backlog_count"),
            F.count_if(is_due(as_of, sheets.rules)).alias("due_count"),
        )
    )


def next_notices(sheets: Sheets, as_of: date, limit: int = 10) -> DataFrame:
    """Return the next ``limit`` leases to enter each portfolio's backlog."""
    upcoming = leases_with_address(sheets).filter(~in_notice(as_of, sheets.rules))
    upcoming = upcoming.withColumn("notice_date", notice_date(sheets.rules))
    next_leases = top_n_per_group(
        upcoming, ["portfolio_id"], ["notice_date", "row_no"], "list_no", limit
    )
    days_to_notice = F.datediff("notice_date", F.lit(as_of)).alias("days_to_notice")
    return next_leases.select(
        "portfolio_id",
        "list_no",
        "row_no",
        *LEASE_DETAIL_COLUMNS,
        "notice_date",
        days_to_notice
    )
