"""Tests for export merging: shuffle behaviour and edge-case rows."""

import re
from datetime import date

import pytest

from leasewatch.jobs import archive
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.exports import EXPORT_KEY, TENANCY_KEY, tenancies
from leasewatch.session import configured
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import checkpoint
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, utc, write_tables
from tests.support.sessions import NO_BROADCAST_CONF, get_query_plan

APRIL, MAY, JUNE = (utc(f"2024-0{month}-01") for month in (4, 5, 6))

# Synthetic data. In May, Ann's leases span three blocks, one is duplicated and two share an end
# date. Both June exports are rejected, including the one with a null portfolio ID.
FEED = [
    (*row, JUNE)
    for row in [
        (1, APRIL, 0, "A", "Ann", "3", "1/1/2025"),
        (1, APRIL, 1, "B", None, None, "1/1/2025"),
        (1, MAY, 0, "A", None, "1", "1/1/2025"),
        (1, MAY, 9, "A", None, "2", "1/1/2026"),
        (1, MAY, 9, "A", None, "2", "1/1/2026"),
        (1, MAY, 20, "A", "Ann", "0", "1/1/2026"),
        (1, JUNE, 0, "A", "Ann", "3", "1/1/2030"),
        (1, JUNE, 30, "B", None, "3", "31/2/2025"),
        (2, None, 0, "C", "", "3", "1/1/2025"),
        (None, MAY, None, "D", "Di", "3", "1/1/2025"),
        (None, JUNE, 0, "D", "Di", "3", "soon"),
    ]
]


def test_merge_keeps_null_keys_and_deduplicates_rows(spark, tmp_path):
    assert_same_rows(
        archive.merge_exports(make_df(spark, "export_rows", FEED), str(tmp_path)),
        [
            (1, "A", "Ann", "2", date(2026, 1, 1), APRIL, MAY, True),
            (1, "B", None, "nan", date(2025, 1, 1), APRIL, APRIL, False),
            (2, "C", "", "3", date(2025, 1, 1), None, None, None),
            (None, "D", "Di", "3", date(2025, 1, 1), MAY, MAY, True),
        ],
    )


def test_block_aggregation_and_export_merge_share_one_shuffle(spark):
    may_export_df = make_df(spark, archive.LATEST_EXPORTS_SCHEMA, [(1, MAY)])
    tenancies_df = tenancies(make_df(spark, "export_rows", FEED), may_export_df)
    assert_same_rows(tenancies_df, [(1, MAY, 9, "A", "Ann", "2", date(2026, 1, 1), 3)])
    merge_plan = get_query_plan(tenancies_df.groupBy(*TENANCY_KEY).sum("leases"))
    assert len(re.findall(r"Exchange hashpartitioning\(.*mandate_id", merge_plan)) == 1


@pytest.fixture
def plans(monkeypatch):
    """Capture the load validation query plan before and after execution."""
    recorded = []

    def recording_checkpoint(df):
        recorded.append(get_query_plan(df))
        checkpointed_df = checkpoint(df)
        recorded.append(get_query_plan(df))
        return checkpointed_df

    monkeypatch.setattr(archive, "checkpoint", recording_checkpoint)
    return recorded


def test_large_export_triggers_skew_join_despite_compressible_keys(
    spark, tmp_path, plans
):
    blank_row_df = make_df(
        spark, "export_rows", [(1, MAY, 0, None, None, None, None, MAY)]
    )
    sheet_df = (
        spark.range(3_000_000).toDF("row_no").crossJoin(blank_row_df.drop("row_no"))
    )
    sheet_df.write.parquet(f"{tmp_path}/export_rows.parquet")
    feed_df = read_table(spark, str(tmp_path), "export_rows")
    may_export_df = make_df(spark, archive.LATEST_EXPORTS_SCHEMA, [(1, MAY)])
    with configured(spark, NO_BROADCAST_CONF):
        master_df = archive.merge_exports(
            lookup_join(feed_df, may_export_df, EXPORT_KEY, "semi"), f"{tmp_path}/out"
        )
    assert_same_rows(master_df, [])
    assert "skew=true" in plans[1]


def test_load_validation_filters_for_invalid_cells_directly_after_scan(
    spark, tmp_path, plans
):
    feed_df = read_table(
        spark, write_tables(tmp_path, {"export_rows": FEED}), "export_rows"
    )
    june_export_df = make_df(spark, archive.LATEST_EXPORTS_SCHEMA, [(1, JUNE)])
    master_df = archive.merge_exports(
        lookup_join(feed_df, june_export_df, EXPORT_KEY, "semi"), f"{tmp_path}/out"
    )
    assert_same_rows(master_df, [])
    lines = plans[0].splitlines()
    scan_parents = [
        parent
        for parent, line in zip(lines, lines[1:])
        if re.search("FileScan.*c19", line)
    ]
    assert scan_parents and all(re.search("Filter.*c19", line) for line in scan_parents)
