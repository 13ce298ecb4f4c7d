"""Test the reminder rules against a golden portfolio with hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest

from leasewatch.plans import backlog
from leasewatch.plans.addresses import address_book
from leasewatch.plans.forecasts import build_send_schedule
from leasewatch.plans.register import lease_register
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES, StatusLayout
from leasewatch.sources.sheets import Sheets
from tests.support.compare import column, collect_rows
from tests.support.golden import (
    ADDRESS_SHEET,
    AS_OF,
    EXPECTED_BACKLOG,
    HAUTE_ADDRESS,
    LILAS_ADDRESS,
    STATUS_SHEET,
)
from tests.support.rows import make_df, sheet_rows, status_cells


@pytest.fixture(scope="module")
def sheets(spark):
    status_df = make_df(spark, "status_rows", sheet_rows({1: STATUS_SHEET})[::-1])
    return Sheets(
        status_df, make_df(spark, "address_rows", sheet_rows({1: ADDRESS_SHEET})[::-1])
    )


def test_default_rules_assign_orphaned_lines_to_previous_mandate(sheets):
    addresses = dict(
        collect_rows(address_book(sheets.address_rows).drop("portfolio_id"))
    )
    assert sorted(addresses) == [
        "M01",
        "M02",
        "M03",
        "M04",
        "M05",
        "M06",
        "M07",
        "M09",
        "M10",
        "M99",
    ]
    assert (addresses["M01"], addresses["M07"], addresses["M99"]) == (
        LILAS_ADDRESS,
        HAUTE_ADDRESS,
        "7 rue Seule 6 rue Neuve",
    )


def test_corrected_rules_keep_address_records_intact(sheets):
    addresses = dict(
        collect_rows(
            address_book(sheets.address_rows, CORRECTED_RULES).drop("portfolio_id")
        )
    )
    assert addresses["M07"] == "5 rue Haute 44000 Nantes"
    assert addresses["M08"] == "9 rue Ernest Renan 92130 Issy"
    assert (addresses["M12"], addresses["M99"]) == ("6 rue Neuve", "7 rue Seule")


def test_backlog_is_numbered_in_report_order(sheets):
    actual = collect_rows(
        backlog.expiry_backlog(sheets, AS_OF).drop("portfolio_id", "row_no")
    )
    assert sorted(actual) == [
        (position, *lease) for position, lease in enumerate(EXPECTED_BACKLOG, start=1)
    ]


@pytest.mark.parametrize(
    ("rules", "due_rows"), [(DEFAULT_RULES, [1, 4]), (CORRECTED_RULES, [1, 4, 5, 7])]
)
def test_only_corrected_rules_alert_on_commercial_leases(sheets, rules, due_rows):
    assert (
        column(backlog.due_today(replace(sheets, rules=rules), AS_OF), "row_no")
        == due_rows
    )


def test_next_day_backlog_adds_leases_entering_notice_period(sheets):
    next_day_df = backlog.expiry_backlog(sheets, date(2024, 6, 16))
    assert column(next_day_df, "row_no") == [1, 3, 4, 5, 6, 8, 10, 13, 15]


def test_corrected_rules_send_on_first_of_month_and_alert_days(sheets):
    schedule_df = build_send_schedule(
        replace(sheets, rules=CORRECTED_RULES), date(2024, 6, 1), date(2024, 6, 30)
    )
    assert [
        send_date.day for send_date in column(schedule_df.filter("send"), "as_of")
    ] == [1, 15, 16]


def test_invalid_date_rejects_only_affected_portfolio(spark):
    invalid_sheet = [*STATUS_SHEET, status_cells("M01", None, "B", "31/02/2024")]
    register_df = lease_register(
        make_df(spark, "status_rows", sheet_rows({1: STATUS_SHEET, 2: invalid_sheet}))
    )
    assert column(register_df, "portfolio_id") == [1] * 13


def test_column_positions_and_notice_periods_are_configurable(spark, sheets):
    rules = replace(
        DEFAULT_RULES,
        status_layout=StatusLayout(mandate=3, tenant=2, type_code=1, end_date=0),
        standard_notice_days=-10,
    )
    rows = [["25/06/2024", "B", "IN", "M02"], ["26/06/2024", "B", "OUT", "M02"]]
    custom_sheets = Sheets(
        make_df(spark, "status_rows", sheet_rows({1: rows})), sheets.address_rows, rules
    )
    assert column(backlog.expiry_backlog(custom_sheets, AS_OF), "tenant") == ["IN"]
