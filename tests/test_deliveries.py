"""Tests for queries on delivered workbooks.

Each workbook is selected and parsed without Spark. Its rows are written to the sheet input
tables, so the reference SQL for stored sheets gives the expected workbook query results.
"""

from collections import defaultdict
from pathlib import Path
from typing import NamedTuple
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from leasewatch.queries import deliveries, steps, streams
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.golden import AS_OF
from tests.support.rows import write_tables
from tests.support.workbooks import read_first_tab_rows


class Unpacked(NamedTuple):
    files: list[tuple]
    chosen: dict[tuple[int, str], tuple[str, dict | None]]
    folder: str


@pytest.fixture(scope="module")
def unpacked(spark, any_dir, tmp_path_factory):
    files = collect_rows(pq.read_table(Path(any_dir, "inbox_files.parquet")))
    content_by_path = {path: content for path, _, _, content in files}
    tables = defaultdict(
        list,
        portfolios=collect_rows(pq.read_table(Path(any_dir, "portfolios.parquet"))),
        folder_files=[
            (path, portfolio_id, 0, modified_at)
            for path, portfolio_id, modified_at, _ in files
        ],
    )
    listing_dir = write_tables(tmp_path_factory.mktemp("listing"), tables)
    selected_workbooks = {}
    for portfolio_id, kind, path, *_ in collect_rows(
        run_sql(listing_dir, "first_file")
    ):
        try:
            rows = read_first_tab_rows(content_by_path[path])
        except BadZipFile:
            rows = None
        selected_workbooks[portfolio_id, kind] = path, rows
        tables[f"{kind}_rows"] += [(portfolio_id, *row) for row in (rows or {}).items()]
    return Unpacked(
        files,
        selected_workbooks,
        write_tables(tmp_path_factory.mktemp("unpacked"), tables),
    )


@pytest.fixture(scope="module")
def verdicts(unpacked):
    date_errors = {
        row[0]: row[2:4]
        for row in collect_rows(run_sql(unpacked.folder, "sheet_validation"))
    }

    def validate_portfolio(portfolio_id):
        for kind, min_width in (("address", 7), ("status", 20)):
            path, rows = unpacked.chosen.get((portfolio_id, kind), (None, None))
            if rows is None:
                return f"{'unreadable' if path else 'no'}_{kind}", path, None, None
            if all(len(cells) < min_width for cells in rows.values()):
                return f"narrow_{kind}", path, None, None
        if date_errors[portfolio_id][0]:
            return "bad_end_date", path, *date_errors[portfolio_id]
        return "ok", None, None, None

    return {
        portfolio_id: validate_portfolio(portfolio_id)
        for _, portfolio_id, _, _ in unpacked.files
    }


def test_ingest(spark, any_dir, unpacked):
    expected = [
        (*report_key, path, row_no, tuple(cells))
        for report_key, (path, rows) in unpacked.chosen.items()
        for row_no, cells in (rows or {}).items()
    ]
    assert_same_rows(deliveries.workbook_ingest(spark, any_dir), expected)


def test_sheet_sizes(spark, any_dir, unpacked):
    sizes_df = steps.read_sheets(spark, any_dir).selectExpr(
        "path", "error IS NULL", "sheet_rows"
    )
    selected_workbooks = unpacked.chosen.values()
    assert_same_rows(
        sizes_df,
        [
            (path, rows is not None, len(rows or {}))
            for path, rows in selected_workbooks
        ],
    )


def test_validation(spark, any_dir, verdicts):
    expected = [(portfolio_id, *result) for portfolio_id, result in verdicts.items()]
    assert_same_rows(deliveries.workbook_validation(spark, any_dir), expected)


def test_backlog(spark, any_dir, unpacked):
    backlog_df = deliveries.workbook_backlog(spark, any_dir)
    assert_matches_sql(backlog_df, unpacked.folder, "expiry_backlog")


def test_daily_reminder(spark, any_dir, unpacked, verdicts):
    messages = {
        row[0]: row[2:]
        for row in collect_rows(run_sql(unpacked.folder, "daily_digest"))
    }
    expected = [
        (
            portfolio_id,
            AS_OF,
            verdicts[portfolio_id][0],
            *messages.get(portfolio_id, [None] * 7),
        )
        for portfolio_id in verdicts
    ]
    assert_same_rows(deliveries.daily_reminder_run(spark, any_dir), expected)


def test_stream_workbook_intake(spark, any_dir, unpacked, verdicts):
    counts = {
        row[0]: row[-2:]
        for row in collect_rows(run_sql(unpacked.folder, "daily_digest"))
    }
    file_portfolio_ids = [portfolio_id for _, portfolio_id, _, _ in unpacked.files]
    expected = [
        (
            portfolio_id,
            file_portfolio_ids.count(portfolio_id),
            verdicts[portfolio_id][0],
            *counts.get(portfolio_id, [None] * 2),
        )
        for portfolio_id in verdicts
    ]
    assert_same_rows(streams.stream_workbook_intake(spark, any_dir), expected)


def test_register_refresh(spark, any_dir, unpacked, verdicts):
    valid_portfolio_ids = {
        portfolio_id for portfolio_id in verdicts if verdicts[portfolio_id][0] == "ok"
    }
    stored_leases = collect_rows(run_sql(any_dir, "lease_register"))
    delivered_leases = collect_rows(run_sql(unpacked.folder, "lease_register"))
    expected = [
        (*lease, "stored")
        for lease in stored_leases
        if lease[0] not in valid_portfolio_ids
    ]
    expected += [
        (*lease, "delivered")
        for lease in delivered_leases
        if lease[0] in valid_portfolio_ids
    ]
    assert_same_rows(deliveries.register_refresh(spark, any_dir), expected)


def test_address_book_upsert(spark, any_dir, unpacked):
    stored_addresses = {
        row[:2]: row[2] for row in collect_rows(run_sql(any_dir, "address_book"))
    }
    merged = {
        merge_key: (address, None, "kept")
        for merge_key, address in stored_addresses.items()
    }
    for portfolio_id, mandate_id, address in collect_rows(
        run_sql(unpacked.folder, "address_book")
    ):
        old_address = stored_addresses.get((portfolio_id, mandate_id))
        outcomes = {None: (None, "inserted"), address: (None, "unchanged")}
        merged[portfolio_id, mandate_id] = address, *outcomes.get(
            old_address, (old_address, "updated")
        )
    expected = [(*merge_key, *entry) for merge_key, entry in merged.items()]
    assert_same_rows(deliveries.address_book_upsert(spark, any_dir), expected)


def test_duplicate_workbooks(spark, any_dir, unpacked):
    report_paths = {
        row[2] for row in collect_rows(run_sql(unpacked.folder, "discover_files"))
    }
    files_by_content = defaultdict(dict)
    for path, portfolio_id, _, content in unpacked.files:
        if content and path in report_paths:
            files_by_content[content][path] = portfolio_id
    expected = [
        (path, portfolio_id, min(group), len(group), len(set(group.values())))
        for group in files_by_content.values()
        for path, portfolio_id in group.items()
        if len(group) > 1
    ]
    assert expected
    assert_same_rows(deliveries.duplicate_workbooks(spark, any_dir), expected)
