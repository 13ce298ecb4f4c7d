"""Test query boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from leasewatch.queries import analytics, archive, audits, mail, steps
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    address_cells,
    make_cells,
    sheet_rows,
    status_cells,
    utc,
    write_tables,
)

MARCH, APRIL, MAY, JUNE = (utc(f"2024-0{month}-01") for month in range(3, 7))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path, tables), *args
    )


def make_export_rows(exported_at, leases, landed=None):
    return [
        (1, exported_at, row_no, *lease, landed or exported_at)
        for row_no, lease in enumerate(leases)
    ]


def make_run_row(run_id, started_at, outcome="sent", portfolio_id=1):
    return run_id, portfolio_id, utc(started_at), utc("2024-06-20"), outcome


def addresses(*mandate_ids):
    return [
        address_cells(mandate_id, f"{mandate_id} street") for mandate_id in mandate_ids
    ]


# A's notice date is the March export date and D's is a day later. The April export is rejected,
# the May export is duplicated and lands at exactly 00:00 on June 1, and B has no tenant.
EXPORTS = [
    *make_export_rows(
        MARCH,
        [
            ("A", "Ann", "B", "30/10/2024"),
            ("C", "Cy", "B", "01/01/2024"),
            ("D", "Di", "B", "31/10/2024"),
            ("B", None, "3", "01/01/2024"),
        ],
    ),
    *make_export_rows(APRIL, [("A", "Ann", "B", "soon")]),
    *make_export_rows(
        MAY,
        [
            ("D", "Di", "B", "30/10/2024"),
            ("C", "Cy", "4", "01/01/2024"),
            ("A", "Ann", "B", "30/10/2027"),
        ],
        landed=JUNE,
    )
    * 2,
    *make_export_rows(
        JUNE, [("A", "Ann", "B", "30/10/2027"), ("B", None, "3", "01/01/2024")]
    ),
]


def test_detects_changes_between_accepted_exports(run):
    changes_df = run(archive.export_changes, export_rows=EXPORTS)
    assert_same_rows(
        changes_df.select(
            "previous_at", "exported_at", "mandate_id", "change_kind", "new_type"
        ),
        [
            (MARCH, MAY, "A", "extended", "B"),
            (MARCH, MAY, "B", "removed", None),
            (MARCH, MAY, "C", "retyped", "4"),
            (MARCH, MAY, "D", "shortened", "B"),
            (MAY, JUNE, "B", "added", "3"),
            (MAY, JUNE, "C", "removed", None),
            (MAY, JUNE, "D", "removed", None),
        ],
    )


def test_lease_that_reappears_unchanged_starts_new_version(run):
    history_df = run(archive.lease_history, export_rows=EXPORTS).filter(
        "mandate_id < 'C'"
    )
    assert_same_rows(
        history_df.select("tenant", "version_no", "valid_from", "valid_to"),
        [
            ("Ann", 1, MARCH, MAY),
            ("Ann", 2, MAY, None),
            (None, 1, MARCH, MAY),
            (None, 2, JUNE, None),
        ],
    )


def test_point_in_time_backlog_uses_only_exports_complete_before_midnight(run):
    assert_same_rows(
        run(archive.backlog_as_known, export_rows=EXPORTS),
        [(1, month.date(), MARCH, 4, 4) for month in (APRIL, MAY, JUNE)],
    )


def test_renewal_case_starts_on_notice_date(run):
    assert_same_rows(
        run(archive.renewal_rates, export_rows=EXPORTS),
        [("B", 3, 1, 1, 1, 1 / 3), ("3", 1, 0, 1, 0, 0.0)],
    )


def test_sent_alert_audit_uses_export_available_at_first_run_of_day(run):
    stale_leases = [("A", "Ann", "B", "05/06/2024"), ("B", "Bo", "B", "03/02/2025")]
    fresh_leases = [
        stale_leases[0],
        ("B", "Bo", "4", "03/02/2025"),
        ("D", "Di", "B", "06/06/2024"),
    ]
    fresh_leases.append(("C", None, None, "05/06/2024"))
    audit_df = run(
        mail.sent_alert_audit,
        export_rows=make_export_rows(MAY, stale_leases)
        + make_export_rows(JUNE, fresh_leases, landed=utc("2024-06-06 05:00")),
        scheduler_runs=[
            make_run_row(1, "2024-06-05 23:59"),
            make_run_row(2, "2024-06-06 05:00"),
        ]
        * 2,
    )
    assert_same_rows(
        audit_df.select("mandate_id", "reason", "used_at", "finding"),
        [
            ("A", "end", MAY, "confirmed"),
            ("B", "notice", MAY, "outdated"),
            ("C", "end", MAY, "missed"),
            ("D", "end", JUNE, "unchecked"),
        ],
    )


def test_alert_catch_up_covers_first_logged_day_through_yesterday(run):
    end_dates = ["30/04/2024", "01/05/2024", "02/05/2024", "12/02/2025", "15/06/2024"]
    status_sheet = [status_cells("M", None, "B", end) for end in end_dates]
    missed_df = run(
        mail.missed_alert_catch_up,
        status_rows=sheet_rows(
            {1: [*status_sheet, status_cells("M", None, "4", end_dates[1])]}
        ),
        address_rows=sheet_rows({1: addresses("M")}),
        scheduler_runs=[
            make_run_row(1, "2024-05-01 23:59", None),
            make_run_row(2, "2024-05-02 00:00"),
        ],
    )
    assert_same_rows(
        missed_df.select("row_no", "reason", "missed_on", "days_late"),
        [(1, "end", date(2024, 5, 1), 45), (3, "notice", date(2024, 6, 14), 1)],
    )


def test_run_gaps_end_only_on_sent_outcome(run):
    run_log = [make_run_row(1, "2024-05-01 23:59", "failed")] * 2
    run_log += [
        make_run_row(2, "2024-05-02"),
        make_run_row(3, "2024-05-09", "Sent"),
        make_run_row(4, "2024-06-14"),
    ]
    assert_same_rows(
        run(mail.run_gaps, portfolios=[(1, "a"), (2, "b")], scheduler_runs=run_log),
        [
            (1, date(2024, 5, 1), date(2024, 5, 1), 1, 1),
            (1, date(2024, 5, 3), date(2024, 6, 13), 42, 1),
            (2, date(2024, 5, 1), date(2024, 6, 14), 45, 0),
        ],
    )


def test_digest_pagination_at_page_size_boundaries(run):
    backlog_lease, future_lease = (
        status_cells("M", None, "B", end) for end in ("1/1/2024", "1/1/2030")
    )
    sheets = {
        count: [future_lease] + [backlog_lease] * count for count in (0, 200, 201)
    }
    pages_df = run(
        mail.digest_pages,
        status_rows=sheet_rows(sheets),
        address_rows=sheet_rows(dict.fromkeys(sheets, addresses("M"))),
    )
    row_count_expr = "regexp_count(html, '<tr>')"
    assert_same_rows(
        pages_df.selectExpr(
            "portfolio_id", "page_no", "page_count", "leases", row_count_expr
        ),
        [
            (0, 1, 1, 0, 1),
            (200, 1, 1, 200, 201),
            (201, 1, 2, 200, 201),
            (201, 2, 2, 1, 2),
        ],
    )


def test_group_concat_spans_records_and_keeps_duplicate_lines(run):
    lines = [(None, "stray"), ("A", "x, y"), ("B", "alone"), ("A", "z"), (None, "z")]
    sheet = [address_cells(*line) for line in lines]
    assert_same_rows(
        run(audits.group_concat_over, address_rows=sheet_rows({1: sheet})),
        [
            (1, 1, "A", "x, y", 1, 3, "x, y,z,z"),
            (1, 2, "B", "alone", 1, 1, "alone"),
            (1, 3, "A", "z", 2, 3, "x, y,z,z"),
            (1, 4, "A", "z", 3, 3, "x, y,z,z"),
        ],
    )


def test_tenant_backfilled_across_any_mandate_key_is_flagged_as_borrowed(run):
    rows = [("A", " ", "x"), ("B", None, "x"), (None, "Bo", None), ("C", None, "x")]
    rows += [("no lease", "Cy", None), ("D", None, "x")]
    sheet = [
        status_cells(mandate_id, tenant, None, end) for mandate_id, tenant, end in rows
    ]
    assert_same_rows(
        run(audits.tenant_fill_audit, status_rows=sheet_rows({1: sheet})),
        [
            (1, 0, "A", " ", 0, "own"),
            (1, 1, "B", "Bo", 2, "below"),
            (1, 3, "C", "Cy", 4, "borrowed"),
            (1, 5, "D", None, None, "none"),
        ],
    )


def test_key_repair_ignores_case_spaces_and_leading_zeros(run):
    sheet = [
        status_cells(mandate_id, None, "B", "1/1/2030")
        for mandate_id in ("0 7a", "0 7a", "7A", "00", "é")
    ]
    assert_same_rows(
        run(
            audits.mandate_key_repair,
            status_rows=sheet_rows({1: sheet}),
            address_rows=sheet_rows(
                {1: addresses("7A", "007A", "0", "É"), 2: addresses("07A")}
            ),
        ),
        [
            (1, "0 7a", "7A", "7A street", 2, 2),
            (1, "0 7a", "007A", "007A street", 2, 2),
        ],
    )


@pytest.mark.parametrize(
    ("as_of", "first"), [(date(2024, 2, 29), False), (date(2024, 3, 1), True)]
)
def test_with_run_date_flags_first_of_month(run, as_of, first):
    rows = sheet_rows({1: [status_cells("M", None, "B", "1/1/2030")]})
    result_df = run(steps.with_run_date, as_of, status_rows=rows)
    assert_same_rows(result_df.select("as_of", "first_of_month"), [(as_of, first)])


def test_has_rows_distinguishes_due_not_due_and_invalid_regardless_of_mail_settings(
    run,
):
    due, not_due, invalid = (
        status_cells("M", None, "B", end) for end in ("15/6/2024", "1/1/2030", "?")
    )
    sheets = {1: [due], 2: [not_due], 3: [due, invalid]}
    flags_df = run(
        steps.has_rows,
        status_rows=sheet_rows(sheets),
        address_rows=sheet_rows(dict.fromkeys(sheets, addresses("M"))),
        portfolios=[(2, "b"), (4, "d")],
    )
    invalid_portfolios = [(3, "bad_end_date", None), (4, "no_address", None)]
    assert_same_rows(flags_df, [(1, "ok", True), (2, "ok", False), *invalid_portfolios])


def test_rent_at_risk_deduplicates_leases_and_excludes_placeholder_dates_from_weighting(
    run,
):
    def make_lease(lot, rent, end):
        return make_cells({0: "M", 1: lot, 11: rent, 17: "B", 19: end})

    priced_leases = [
        make_lease("1", "100.1", "14/06/2024"),
        make_lease("1", "999", "14/06/2024"),
        make_lease("2", "99.90", "15/06/2024"),
        make_lease(None, "200", "14/02/2025"),
        make_lease("4", "50", "31/12/2099"),
    ]
    unpriced_leases = [
        make_lease(rent, rent, "1/1/2030")
        for rent in ("1,5", "1.", "1.234", "1" * 10, None)
    ]
    assert_same_rows(
        run(
            analytics.rent_at_risk,
            status_rows=sheet_rows({1: priced_leases, 2: unpriced_leases}),
        ),
        [(1, 4, 0, 45_000, 20_000, 10_010, 122.0), (2, 5, 5, 0, 0, 0, None)],
    )
