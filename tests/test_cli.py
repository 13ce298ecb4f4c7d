"""CLI tests using one synthetic portfolio."""

import pytest

from leasewatch.cli import main
from leasewatch.jobs.archive import master_table
from leasewatch.jobs.registers import address_book_table, register_table
from leasewatch.queries import catalog
from leasewatch.sources.tables import read_table
from leasewatch.storage.outbox import Outbox
from leasewatch.storage.tables import load_table
from leasewatch.streaming.first_notices import FirstNotices
from tests.support.compare import column
from tests.support.golden import ADDRESS_SHEET, AS_OF, STATUS_SHEET
from tests.support.rows import sheet_rows, utc, write_tables
from tests.support.workbooks import make_workbook


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, tmp_path, output):
    today = utc("2024-06-15")
    tables = {
        "status_rows": sheet_rows({1: STATUS_SHEET}),
        "address_rows": sheet_rows({1: ADDRESS_SHEET}),
        "inbox_files": [
            ("/1/adresse.xlsx", 1, today, make_workbook(ADDRESS_SHEET)),
            ("/1/situation.xlsx", 1, today, make_workbook(STATUS_SHEET[:3])),
        ],
        "export_rows": [(1, today, 0, "M01", "ANNA", "B", "1/1/2024", today)],
        "scheduler_runs": [(1, 1, today, today, "sent")],
    }
    data_dir = write_tables(tmp_path, tables)
    return lambda command: main(
        [*command.split(), "--data", data_dir, "--output", output]
    )


@pytest.mark.parametrize(
    ("command", "due_counts"),
    [("remind", [1]), ("digest --corrected", [4]), ("digest --unsent-only", [])],
)
def test_mail_commands_write_expected_outbox_messages(
    spark, run, output, command, due_counts
):
    run(f"{command} --as-of 2024-06-15")
    assert (
        column(Outbox(spark, f"{output}/outbox").messages(AS_OF), "due_count")
        == due_counts
    )


def test_remind_exits_with_error_when_no_folder_is_accessible(run):
    with pytest.raises(SystemExit, match="No portfolio was ok"):
        run("remind --from-folders")


def test_table_commands_persist_expected_rows(spark, run, output):
    for command in ("ingest", "rebuild", "refresh", "merge-exports"):
        run(command)
    assert load_table(spark, f"{output}/sheet_rows").count() == 23
    assert column(register_table(spark, output).read(), "origin") == ["delivered"]
    assert (
        column(address_book_table(spark, output).read(), "action") == ["unchanged"] * 10
    )
    assert column(master_table(spark, output).read(), "tenant") == ["ANNA"]


def test_watch_processes_files_in_landing_directory(spark, run, tmp_path, output):
    read_table(spark, str(tmp_path), "export_rows").write.parquet(f"{tmp_path}/landing")
    run(f"watch first-notices --landing {tmp_path}/landing")
    assert column(FirstNotices(spark, output).result(), "mandate_id") == ["M01"]


def test_only_date_dependent_queries_accept_as_of(spark, run, output):
    run("query due_today --as-of 2024-06-16")
    assert column(spark.read.parquet(output), "mandate_id") == ["M02"]
    with pytest.raises(SystemExit, match="run date"):
        run("query address_book --as-of 2024-06-16")


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)
