"""The audit of sent alerts leaves rows behind early, but none that could change a finding."""

import re
from dataclasses import replace
from datetime import date

import pytest

from leasewatch.operators import blocks
from leasewatch.plans import runs
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES
from leasewatch.session import configured
from leasewatch.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, utc, write_tables
from tests.support.sessions import NO_BROADCAST_CONF, get_query_plan

MARCH, APRIL, MAY = (utc(f"2024-0{month}-01") for month in (3, 4, 5))
DAY = date(2024, 6, 5)
MIDNIGHT = utc("2024-06-05")


# All exports and runs here are made up for the tests.
def make_export_rows(moment, *leases, landed=None, portfolio=1):
    return [
        (portfolio, moment, 5 * at, *row, landed or moment)
        for at, row in enumerate(leases)
    ]


def make_due_lease(mandate):
    return mandate, "Ann", "B", "5/6/2024"


def make_sent_run(started=MIDNIGHT, portfolio=1):
    return 1, portfolio, started, started, "sent"


@pytest.fixture
def audit(spark, tmp_path):
    def run(export_rows, log, rules=DEFAULT_RULES):
        tables = {"scheduler_runs": log, "export_rows": export_rows}
        folder = write_tables(tmp_path, tables)
        found = runs.audit_sent_alerts(
            *(read_table(spark, folder, name) for name in tables), rules
        )
        return found.select(
            "portfolio_id", "mandate_id", "tenant", "reason", "used_at", "finding"
        )

    return run


@pytest.fixture
def inputs(monkeypatch):
    """The rows that the audit hands to each of its two costly steps."""
    handed = {}
    for name in ("tenancies", "as_of_join"):

        def recording(rows, *arguments, step=getattr(runs, name)):
            handed[step.__name__] = rows
            return step(rows, *arguments)

        monkeypatch.setattr(runs, name, recording)
    return handed


def test_superseded_exports_ended_leases_and_quiet_days_are_left_behind(audit, inputs):
    feed = make_export_rows(
        MARCH, make_due_lease("A"), make_due_lease("B"), make_due_lease("C")
    )
    feed += make_export_rows(MAY, ("D", None, "B", "4/6/2024"), make_due_lease("A"))
    log = [
        make_sent_run(),
        make_sent_run(utc("2024-06-06")),
        make_sent_run(portfolio=2),
    ]
    assert_same_rows(audit(feed, log), [(1, "A", "Ann", "end", MAY, "unchecked")])
    assert_same_rows(inputs["tenancies"].select("exported_at", "row_no"), [(MAY, 5)])
    assert_same_rows(inputs["as_of_join"], [(1, DAY, MIDNIGHT)])


def test_a_late_or_rejected_export_supersedes_none(audit):
    feed = make_export_rows(MARCH, make_due_lease("A")) + make_export_rows(
        APRIL, make_due_lease("B"), ("C", None, "B", "31/2/2020")
    )
    feed += make_export_rows(
        MAY, make_due_lease("D"), landed=utc("2024-06-05 00:00:01")
    )
    assert_same_rows(
        audit(feed, [make_sent_run()]),
        [
            (1, "A", "Ann", "end", MARCH, "outdated"),
            (1, "D", "Ann", "end", MARCH, "missed"),
        ],
    )


def test_an_ended_lease_still_names_a_tenant_and_a_later_one_still_hides_an_alert(
    audit,
):
    hidden = [("B", None, "B", "5/6/2024"), ("B", None, "4", "1/1/2030")]
    feed = make_export_rows(
        MAY, ("A", None, "B", "5/6/2024"), *hidden, ("C", "Cy", "B", "1/1/2001")
    )
    assert_same_rows(
        audit(feed, [make_sent_run()]), [(1, "A", "Cy", "end", MAY, "unchecked")]
    )


@pytest.mark.parametrize(
    "rules, terms",
    [
        (CORRECTED_RULES, ("4", "5/12/2021")),
        (replace(DEFAULT_RULES, standard_notice_days=4), ("B", "1/6/2024")),
    ],
)
def test_a_notice_date_after_the_end_still_raises_its_alert(audit, rules, terms):
    found = audit(make_export_rows(MAY, ("A", None, *terms)), [make_sent_run()], rules)
    assert_same_rows(found, [(1, "A", None, "notice", MAY, "unchecked")])


def test_null_keys_match_each_other_and_copies_count_once(audit):
    feed = make_export_rows(MAY, ("A", "", None, "5/6/2024")) + make_export_rows(
        None, make_due_lease("B"), landed=MAY
    )
    feed += make_export_rows(MAY, make_due_lease("C"), landed=MIDNIGHT, portfolio=None)
    assert_same_rows(
        audit(
            feed * 2,
            [make_sent_run(), make_sent_run(None), make_sent_run(portfolio=None)] * 2,
        ),
        [
            (1, "A", "", "end", MAY, "unchecked"),
            (None, "C", "Ann", "end", MAY, "unchecked"),
        ],
    )


def test_an_empty_log_gives_no_findings(audit):
    assert_same_rows(audit(make_export_rows(MAY, make_due_lease("A")), []), [])


def test_dropping_listed_groups_shares_the_shuffle_of_a_fill(spark):
    rows = [
        (sheet, at, "x") for sheet in (1, 2, None) for at in (None, -9, 0, 0, 8, 10**15)
    ]
    table = make_df(spark, "sheet int, row_no bigint, value string", rows)
    listed = make_df(spark, "sheet int", [(1,), (1,), (3,), (None,)])
    with configured(spark, NO_BROADCAST_CONF):
        kept = blocks.anti_join_by_block(table, listed, ["sheet"])
        assert_same_rows(kept, [row for row in rows if row[0] != 1])
        plan = get_query_plan(blocks.fill_backward(kept, "value", ["sheet"]))
    assert (
        re.search("Exchange|LeftAnti", plan)[0] == "LeftAnti"
        and "Broadcast" not in plan
    )
