"""Tests for streaming jobs with late-arriving data, restarts and crashes."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage import tables
from leasewatch.storage.tables import KeyedTable
from leasewatch.streaming.base import PORTFOLIO_BUCKETS
from leasewatch.streaming.current_register import CurrentRegister
from leasewatch.streaming.feed_lateness import FeedLateness
from leasewatch.streaming.first_notices import FirstNotices
from leasewatch.streaming.run_alerts import RunAlerts
from leasewatch.streaming.workbook_intake import WorkbookIntake
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.golden import ADDRESS_SHEET, AS_OF, STATUS_SHEET
from tests.support.rows import make_df, utc
from tests.support.workbooks import make_workbook


def run_with_rows(job, rows):
    if isinstance(rows, list):
        rows = make_df(job.spark, job.source, rows)
    rows.write.mode("append").parquet(f"{job.output}/landing")
    job.start(f"{job.output}/landing").awaitTermination()
    return job.result()


def run_with_rows_and_crash(job, rows, after_storing):
    """Crash the job just before or after it upserts its result, before Spark commits the batch."""
    original_upsert = KeyedTable.upsert

    def upsert_with_crash(table, *args, **kwargs):
        if after_storing or table is not job.table:
            original_upsert(table, *args, **kwargs)
        if table is job.table:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_with_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_with_rows(job, rows)


@pytest.mark.parametrize(
    ("job_type", "name", "after_storing"),
    [
        (FeedLateness, "stream_feed_lateness", True),
        (FirstNotices, "stream_first_notices", False),
        (CurrentRegister, "stream_current_register", False),
        (RunAlerts, "stream_run_alerts", True),
    ],
)
def test_result_is_unaffected_by_out_of_order_batches_and_crash(
    spark, odd_dir, tmp_path, job_type, name, after_storing
):
    def create_job():
        extra_args = (
            [read_stored_sheets(spark, odd_dir)] if job_type is RunAlerts else []
        )
        return job_type(spark, str(tmp_path), *extra_args)

    source_df = read_table(spark, odd_dir, job_type.source)
    first_batch, second_batch, third_batch = (
        source_df.filter(F.col("_metadata.row_index") % 3 == n) for n in range(3)
    )
    run_with_rows(create_job(), first_batch)
    run_with_rows_and_crash(create_job(), second_batch, after_storing)
    assert_matches_sql(run_with_rows(create_job(), third_batch), odd_dir, name)


def test_late_rows_update_tenants_and_invalidate_exports(spark, tmp_path):
    job = CurrentRegister(spark, str(tmp_path))
    may = utc("2024-05-01")
    june = utc("2024-06-01")
    end_date = date(2025, 1, 1)

    def ingest_rows(*rows):
        return run_with_rows(job, [(1, *row, june) for row in rows]).drop(
            "portfolio_id", "type_code"
        )

    lease_rows = (may, 0, "OLD", None, "B", "1/1/2025"), (
        june,
        0,
        "NEW",
        None,
        "B",
        "1/1/2025",
    )
    assert_same_rows(ingest_rows(*lease_rows), [(june, 0, "NEW", None, end_date)])
    tenant_rows = (may, 99, None, "ANNA", None, None), (
        june,
        1,
        None,
        "BEN",
        None,
        None,
    )
    assert_same_rows(
        ingest_rows(*tenant_rows, lease_rows[1]), [(june, 0, "NEW", "BEN", end_date)]
    )
    assert_same_rows(
        ingest_rows((june, 2, "X", None, "B", "soon")),
        [(may, 0, "OLD", "ANNA", end_date)],
    )
    assert_same_rows(ingest_rows((may, 2, "X", None, "B", "soon")), [])


def test_later_files_complete_supersede_and_repair_delivery(spark, tmp_path):
    job = WorkbookIntake(spark, str(tmp_path), AS_OF)

    def make_file_row(name, content):
        return f"/1/{name}.xlsx", 1, utc("2024-06-10"), content

    status_file = make_file_row("situation", make_workbook(STATUS_SHEET))
    assert_same_rows(
        run_with_rows(job, [status_file]), [(1, 1, "no_address", None, None)]
    )
    run_with_rows_and_crash(
        job,
        [make_file_row("adresse", make_workbook(ADDRESS_SHEET))],
        after_storing=True,
    )
    assert_same_rows(
        run_with_rows(job, [make_file_row("z situation", b"")]), [(1, 3, "ok", 2, 7)]
    )
    corrupt_file = make_file_row("Situation", b"")
    assert_same_rows(
        run_with_rows(job, [corrupt_file]), [(1, 4, "unreadable_status", None, None)]
    )
    repaired_file = make_file_row("Situation", make_workbook(STATUS_SHEET[:3]))
    assert_same_rows(run_with_rows(job, [repaired_file]), [(1, 5, "ok", 1, 1)])


@pytest.mark.parametrize("job_type", [CurrentRegister, WorkbookIntake])
def test_single_portfolio_batch_reads_only_its_partition(
    spark, tmp_path, monkeypatch, job_type
):
    now = utc("2024-06-01")
    input_files = []
    original_read = tables._read
    job = job_type(
        spark, str(tmp_path), *([AS_OF] if job_type is WorkbookIntake else [])
    )

    def make_row(portfolio_id, index):
        if job_type is WorkbookIntake:
            return (
                f"/{portfolio_id}/situation {index}.xlsx",
                portfolio_id,
                now,
                make_workbook(STATUS_SHEET),
            )
        return portfolio_id, now, index, "M1", None, "B", "1/1/2025", now

    def read_and_record_files(*args):
        df = original_read(*args)
        input_files.extend(df.inputFiles())
        return df

    run_with_rows(job, [make_row(portfolio_id, 0) for portfolio_id in range(40)])
    late_df = make_df(spark, job.source, [make_row(7, 1)])
    late_df.write.mode("append").parquet(f"{tmp_path}/landing")
    monkeypatch.setattr(tables, "_read", read_and_record_files)
    job.start(f"{tmp_path}/landing").awaitTermination()
    (partition,) = PORTFOLIO_BUCKETS.touched_by(late_df)
    assert input_files and all(f"/{partition}/" in path for path in input_files)
    assert job.result().select("portfolio_id").distinct().count() == 40


def test_processing_time_trigger_ingests_files_on_arrival(spark, tmp_path):
    job = FirstNotices(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    now = utc("2024-06-01")
    landing_dir.mkdir()
    query = job.start(str(landing_dir), every="100 milliseconds", max_files_per_batch=1)
    try:
        for count, mandate_id in enumerate(["M1", "M2"], start=1):
            row = (1, now, count, mandate_id, None, "B", "1/1/2024", now)
            make_df(spark, job.source, [row]).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert job.result().count() == count
    finally:
        query.stop()


def test_job_fails_when_output_table_is_ahead_of_checkpoint(spark, tmp_path):
    job = FirstNotices(spark, str(tmp_path))
    now = utc("2024-06-01")
    job.table.upsert(make_df(spark, job.schema, []), version=5)
    with pytest.raises(StreamingQueryException, match="ahead of the stream's progress"):
        run_with_rows(job, [(1, now, 0, "M1", None, "B", "1/1/2024", now)])
