"""Tests for batch job outputs and rerun behaviour."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from leasewatch.jobs import archive, attempts, intake, registers, reminders
from leasewatch.sources.folders import read_folders
from leasewatch.sources.sheets import Sheets
from leasewatch.sources.tables import read_table
from leasewatch.sources.workbooks import decode_workbooks
from leasewatch.storage.outbox import Outbox
from leasewatch.storage.tables import load_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    column,
    collect_rows,
)
from tests.support.golden import ADDRESS_SHEET, AS_OF, STATUS_SHEET
from tests.support.rows import address_cells, make_df, sheet_rows, status_cells, utc
from tests.support.sessions import get_query_plan
from tests.support.workbooks import make_workbook_from_xml, make_workbook

SAVED_AT = utc("2024-06-10 23:30")
ADDRESSES = make_workbook(ADDRESS_SHEET)
STATUS = make_workbook(STATUS_SHEET)
BAD_DATE_ROW = status_cells("M01", None, "B", "tacite")

# Synthetic deliveries keyed by expected verdict. Some workbooks are deliberately truncated or corrupt.
DELIVERIES = {
    "ok": {"ADRESSE.XLSX": ADDRESSES, "_situation.xlsx": STATUS, "situation.xlsx": b""},
    "no_address": {"~$adresse.xlsx": ADDRESSES},
    "unreadable_address": {
        "a adresse.xlsx": ADDRESSES[:200],
        "adresse.xlsx": ADDRESSES,
    },
    "narrow_address": {"adresse.xlsx": make_workbook([]), "situation.xlsx": STATUS},
    "no_status": {"adresse.xlsx": ADDRESSES, "situation.xls": STATUS},
    "unreadable_status": {
        "adresse.xlsx": ADDRESSES,
        "situation.xlsx": make_workbook_from_xml("<row><c><v>1</v></c></row><row>"),
    },
    "narrow_status": {"situation et adresses.xlsx": ADDRESSES},
    "bad_end_date": {
        "adresse.xlsx": ADDRESSES,
        "situation.xlsx": make_workbook([BAD_DATE_ROW]),
    },
}


def make_inbox_df(spark, deliveries):
    files = [
        (f"/{portfolio_id}/{name}", portfolio_id, SAVED_AT, content)
        for portfolio_id, delivery in enumerate(deliveries)
        for name, content in delivery.items()
    ]
    return make_df(spark, "inbox_files", files)


def test_daily_reminder_from_folders_on_disk(spark, tmp_path):
    folders = [tmp_path / f"régie {verdict}" for verdict in DELIVERIES]
    for folder, delivery in zip(folders, DELIVERIES.values()):
        (folder / "old adresse.xlsx").mkdir(parents=True)
        for name, content in delivery.items():
            (folder / name).write_bytes(content)
            os.utime(folder / name, (0, SAVED_AT.timestamp()))
    locations = [
        f"file://{folders[0]}",
        *map(str, folders[1:]),
        str(tmp_path / "missing"),
    ]
    portfolios_df = make_df(spark, "portfolios", list(enumerate(locations)))

    output_dir = str(tmp_path / "output")
    result_df = reminders.run_daily_reminder(
        read_folders(portfolios_df), portfolios_df, AS_OF, output_dir
    )

    expected_verdicts = list(enumerate([*DELIVERIES, "no_files"]))
    assert_same_rows(result_df.select("portfolio_id", "verdict"), expected_verdicts)
    messages_df = Outbox(spark, f"{output_dir}/outbox").messages(AS_OF)
    assert_same_rows(
        messages_df.select("source_path", "source_date", "due_count", "backlog_count"),
        [(f"{locations[0]}/_situation.xlsx", "10/06/2024", 2, 7)],
    )


@pytest.fixture
def share(tmp_path):
    """Create a file share with a valid portfolio folder, an empty one, and a file in place of one."""
    root = tmp_path / "share"
    for name in ("good", "empty"):
        (root / name).mkdir(parents=True)
    for name, content in DELIVERIES["ok"].items():
        (root / "good" / name).write_bytes(content)
    (root / "unreadable").touch()
    return root


def make_portfolios_df(spark, root, folder_names):
    return make_df(
        spark,
        "portfolios",
        [
            (portfolio_id, str(root / name))
            for portfolio_id, name in enumerate(folder_names)
        ],
    )


def test_records_reason_for_each_folder_without_files(spark, share, tmp_path):
    portfolios_df = make_portfolios_df(
        spark, share, ["good", "empty", "missing", "unreadable"]
    )
    files_df = read_folders(portfolios_df)
    output_dir = str(tmp_path / "output")
    ok_row, empty_row, *failed_rows = sorted(
        attempts.attempt_daily_reminder(
            files_df, portfolios_df, AS_OF, output_dir
        ).collect()
    )
    assert ok_row == (0, 1, 3, "ok", True, 2, 7, False, None, None)
    assert empty_row == (1, 1, 0, "no_files", False, None, None, False, "empty", None)
    assert [row.folder_problem for row in failed_rows] == ["missing", "unreadable"]
    assert all(
        str(share / row.folder_problem) in row.folder_error for row in failed_rows
    )


def test_unavailable_share_fails_run_and_preserves_messages(spark, share, tmp_path):
    mounted_df, unmounted_df = (
        make_portfolios_df(spark, root, ["good"])
        for root in (share, tmp_path / "unmounted")
    )
    listing_df = read_folders(mounted_df)
    output_dir = str(tmp_path / "output")
    attempts.attempt_daily_reminder(listing_df, mounted_df, AS_OF, output_dir)
    stale_listing_df = listing_df.withColumn(
        "path", F.concat(F.lit(f"{tmp_path}/gone"), "path")
    )
    for files_df in (read_folders(unmounted_df), stale_listing_df):
        with pytest.raises(attempts.RunFailed):
            attempts.attempt_daily_reminder(files_df, unmounted_df, AS_OF, output_dir)

    attempts_df = attempts.attempts_table(spark, output_dir, AS_OF).read()
    assert_same_rows(
        attempts_df.select("attempt", "verdict", "backlog_count", "run_failed"),
        [
            (1, "ok", 7, False),
            (2, "no_files", 7, True),
            (3, "unreadable_address", 7, True),
        ],
    )
    assert "</table>" in Outbox(spark, f"{output_dir}/outbox").parts(AS_OF).first().html
    errors = column(load_table(spark, f"{output_dir}/last_delivery"), "error")
    assert all("No such file" in error for error in errors)


def test_files_are_read_and_decoded_in_same_task(spark, share):
    plan = get_query_plan(
        decode_workbooks(read_folders(make_portfolios_df(spark, share, ["good"])))
    )
    assert "EvalPython" not in plan and "content" not in plan


def test_rerun_fully_overwrites_only_its_own_date(spark, tmp_path):
    portfolios_df = make_df(spark, "portfolios", [])
    yesterday = date(2024, 6, 14)
    for as_of, verdict in (
        (yesterday, "ok"),
        (AS_OF, "ok"),
        (yesterday, "bad_end_date"),
    ):
        files_df = make_inbox_df(spark, [DELIVERIES[verdict]])
        reminders.run_daily_reminder(files_df, portfolios_df, as_of, str(tmp_path))
    assert column(
        Outbox(spark, f"{tmp_path}/outbox").parts(yesterday, AS_OF), "as_of"
    ) == [AS_OF]
    assert column(load_table(spark, f"{tmp_path}/verdicts/2024-06-14"), "verdict") == [
        "bad_end_date"
    ]


def test_repeated_resume_keeps_only_unsent_digests(spark, tmp_path):
    sheets = Sheets(
        make_df(spark, "status_rows", sheet_rows({1: STATUS_SHEET, 2: STATUS_SHEET})),
        make_df(
            spark, "address_rows", sheet_rows({1: ADDRESS_SHEET, 2: ADDRESS_SHEET})
        ),
    )
    inputs = (
        sheets,
        make_df(spark, "portfolios", []),
        make_df(spark, "folder_files", []),
    )
    run_time = utc("2024-06-15 05:00")
    run_log = [(1, 1, run_time, run_time, "failed"), (2, 1, run_time, run_time, "sent")]
    for entries, unsent_ids in ((run_log[:1], [1, 2]), (run_log, [2])):
        runs_df = make_df(spark, "scheduler_runs", entries)
        reminders.resume_digests(*inputs, runs_df, AS_OF, str(tmp_path))
        assert (
            column(Outbox(spark, f"{tmp_path}/outbox").parts(AS_OF), "portfolio_id")
            == unsent_ids
        )


def test_ingest_returns_written_rows_and_quarantines_unreadable_files(spark, tmp_path):
    ingested_df = intake.ingest_workbooks(
        make_inbox_df(spark, DELIVERIES.values()), str(tmp_path)
    )
    status_df = ingested_df.filter("portfolio_id IN (0, 5) AND kind = 'status'").select(
        "row_no", "cells"
    )
    assert_same_rows(status_df, list(enumerate(map(tuple, STATUS_SHEET))))
    quarantine_df = load_table(spark, f"{tmp_path}/unreadable_files")
    assert column(quarantine_df, "path") == ["/2/a adresse.xlsx", "/5/situation.xlsx"]


def test_valid_delivery_replaces_register_even_with_no_leases(spark, tmp_path):
    stored_sheets = {
        0: STATUS_SHEET,
        1: STATUS_SHEET[:3],
        3: [*STATUS_SHEET, BAD_DATE_ROW],
    }
    registers.write_register(
        make_df(spark, "status_rows", sheet_rows(stored_sheets)), str(tmp_path)
    )
    assert_same_rows(
        load_table(spark, f"{tmp_path}/invalid_leases"), [(3, 16, "M01", "tacite")]
    )

    empty_delivery = {
        "adresse.xlsx": ADDRESSES,
        "situation.xlsx": make_workbook([status_cells(end="Fin")]),
    }
    files_df = make_inbox_df(
        spark, [empty_delivery, DELIVERIES["narrow_address"], DELIVERIES["ok"]]
    )
    for _ in range(2):
        register_df = registers.refresh_register(files_df, str(tmp_path))
        origin_counts_df = register_df.groupBy("portfolio_id", "origin").count()
        assert_same_rows(origin_counts_df, [(1, "stored", 1), (2, "delivered", 13)])
    assert column(
        load_table(spark, f"{tmp_path}/rejected_deliveries"), "portfolio_id"
    ) == [1]


def test_address_upsert_is_idempotent(spark, tmp_path):
    stored_rows = sheet_rows(
        {0: [address_cells("M02", "old"), address_cells("M77", "kept")]}
    )
    registers.write_address_book(
        make_df(spark, "address_rows", stored_rows), str(tmp_path)
    )
    files_df = make_inbox_df(spark, [DELIVERIES["no_status"]])
    first_run, second_run = (
        collect_rows(registers.upsert_addresses(files_df, str(tmp_path)))
        for _ in range(2)
    )
    assert (0, "M02", "3 avenue Foch", "old", "updated") in first_run
    assert (0, "M77", "kept", None, "kept") in first_run
    assert sorted(row[:3] for row in second_run) == sorted(row[:3] for row in first_run)


def test_export_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    exports_df = read_table(spark, odd_dir, "export_rows")
    is_recent = F.col("exported_at") >= utc("2024-01-01")
    for load_filter in (is_recent, ~is_recent, is_recent):
        master_df = archive.merge_exports(exports_df.filter(load_filter), str(tmp_path))
    assert_matches_sql(master_df, odd_dir, "register_upsert")


def test_late_export_does_not_reactivate_tenancy_after_newer_empty_export(
    spark, tmp_path
):
    january = utc("2024-01-01")
    june = utc("2024-06-01")
    empty_export_row = (1, june, 0, "Title", None, None, None, june)
    for row in (empty_export_row, (1, january, 0, "M1", None, "B", "1/1/2025", june)):
        master_df = archive.merge_exports(
            make_df(spark, "export_rows", [row]), str(tmp_path)
        )
    assert column(master_df, "active") == [False]
