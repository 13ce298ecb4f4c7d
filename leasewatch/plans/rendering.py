"""Render the reminder's due and backlog sections as HTML tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.aggregates import concat_ordered
from leasewatch.functions.markup import escape, table_row
from leasewatch.functions.notice import in_notice, is_due
from leasewatch.operators.ranking import with_row_numbers, page_number
from leasewatch.plans.backlog import (
    LEASE_DETAIL_COLUMNS,
    leases_with_address,
    report_order,
)
from leasewatch.plans.validation import get_ready_portfolios
from leasewatch.rules import Rules
from leasewatch.sources.sheets import Sheets

DUE = "due"
BACKLOG = "backlog"

# Column headings shared by both tables.
HEADINGS = ["Numero Mandat", "Type Bail", "Nom Locataire", "Adresse Bail", "Fin Bail"]

HEADER_ROW = "<tr>" + "".join(f"<th>{heading}</th>" for heading in HEADINGS) + "</tr>"
TABLE_START = f'<table border="1"><thead>{HEADER_ROW}</thead><tbody>'
TABLE_END = "</tbody></table>"


def build_report_lines(leases: DataFrame, as_of: date, rules: Rules) -> DataFrame:
    """Return one row per lease and report ``section`` it appears in on ``as_of``."""
    due = is_due(as_of, rules)
    in_backlog = in_notice(as_of, rules)
    section = F.explode(F.array(F.when(due, DUE), F.when(in_backlog, BACKLOG))).alias(
        "section"
    )
    return (
        leases.filter(due | in_backlog)
        .select("portfolio_id", section, "row_no", *LEASE_DETAIL_COLUMNS, "end_date")
        .filter(F.col("section").isNotNull())
    )


def format_report_cells(rules: Rules) -> Column:
    """Return an array of the five HTML-escaped cells of a report line."""
    formatted_date = F.when(
        F.col("section") == DUE, F.date_format("end_date", rules.due_date_format)
    ).otherwise(F.date_format("end_date", rules.backlog_date_format))
    return F.array(
        *(escape(F.col(name)) for name in LEASE_DETAIL_COLUMNS), formatted_date
    )


def html_table(sheets: Sheets, as_of: date) -> DataFrame:
    """Render both tables for each ready portfolio, one row per HTML row. The header is line 0."""
    return _build_table_rows(sheets, as_of, [DUE, BACKLOG]).select(
        "portfolio_id",
        "section",
        "line_no",
        F.coalesce("cells", F.lit(HEADINGS)).alias("cells"),
        F.coalesce(table_row(F.col("cells")), F.lit(HEADER_ROW)).alias("html"),
    )


def render_digest_pages(sheets: Sheets, as_of: date, page_size: int = 200) -> DataFrame:
    """Paginate each ready portfolio's backlog into HTML tables of up to ``page_size`` leases.

    An empty backlog still produces one page containing only the header.
    """
    page_no = F.greatest(page_number("line_no", page_size), F.lit(1)).alias("page_no")
    page_count = F.greatest(page_number("table_size", page_size), F.lit(1)).alias(
        "page_count"
    )
    rows_html = concat_ordered(table_row(F.col("cells")), "line_no", "\n")
    return (
        _build_table_rows(sheets, as_of, [BACKLOG])
        .groupBy("portfolio_id", page_no, page_count)
        .agg(
            F.count("end_date").alias("leases"),
            F.max("end_date").alias("latest_end"),
            F.min("end_date").alias("earliest_end"),
            F.concat(F.lit(TABLE_START), rows_html, F.lit(TABLE_END)).alias("html"),
        )
    )


def _build_table_rows(sheets: Sheets, as_of: date, sections: list[str]) -> DataFrame:
    """Build the numbered rows of ``sections``. Line 0 is a header placeholder with null cells."""
    report_lines = build_report_lines(leases_with_address(sheets), as_of, sheets.rules)
    headers = get_ready_portfolios(sheets).withColumn(
        "section", F.explode(F.lit(sections))
    )
    is_lease = F.col("row_no").isNotNull()
    numbered = with_row_numbers(
        report_lines.filter(F.col("section").isin(sections)).unionByName(
            headers, allowMissingColumns=True
        ),
        ["portfolio_id", "section"],
        [is_lease, *report_order()],
        "line_no",
        table_size=is_lease,
        headers=~is_lease,
    )
    return numbered.filter(F.col("headers") > 0).withColumns(
        {
            "line_no": F.col("line_no") - 1,
            "cells": F.when(is_lease, format_report_cells(sheets.rules)),
        }
    )
