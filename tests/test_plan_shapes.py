"""Tests for physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest

from leasewatch.queries import (
    analytics,
    archive,
    audits,
    deliveries,
    leases,
    mail,
    steps,
)
from leasewatch.session import configured
from tests.support.compare import collect_rows
from tests.support.sessions import NO_BROADCAST_CONF, get_query_plan


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns a query's plan with automatic broadcast joins disabled."""
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda query: get_query_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        leases.due_today,
        leases.sheet_validation,
        mail.send_gate,
        mail.run_gaps,
        mail.run_source_age,
        audits.mode_comparison,
        audits.stage_row_counts,
        analytics.backlog_trend,
        analytics.expiry_ladder,
        archive.export_changes,
        archive.backlog_as_known,
    ],
)
def test_no_forced_broadcast_cross_join_single_partition_or_python_udf(plan, query):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow|Pandas", plan(query)
    )


def test_only_block_aggregates_are_shuffled_by_portfolio_id_alone(plan):
    lines = plan(leases.due_today).splitlines()
    exchange_pattern = re.compile(
        r"Exchange hashpartitioning\(portfolio_id#\d+L, \d+\)"
    )
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if exchange_pattern.search(line)
    ]
    assert shuffle_inputs and all("Aggregate" in line for line in shuffle_inputs)


def test_backward_fill_is_linear_and_pushes_down_short_sheet_filter(plan):
    plan_text = plan(steps.fill_backward)
    assert "unboundedfollowing" not in plan_text
    assert "GreaterThanOrEqual(row_no,8)" in plan_text


def test_each_report_is_scanned_once_for_rows_and_once_for_block_aggregates(plan):
    plan_text = plan(leases.due_today)
    assert (
        plan_text.count("status_rows.parquet"),
        plan_text.count("address_rows.parquet"),
    ) == (2, 2)


def test_addresses_are_aggregated_only_for_due_leases(plan):
    plan_text = plan(leases.due_today)
    assert plan_text.rindex("ObjectHashAggregate") < plan_text.index("Join")


def test_deduplicating_export_rows_adds_no_shuffle(plan):
    assert not re.search(
        r"Exchange hashpartitioning\(.*row_no", plan(archive.export_changes)
    )


def test_stage_counts_scan_status_report_once(plan):
    plan_text = plan(audits.stage_row_counts)
    assert (
        plan_text.count("status_rows.parquet") == 1 and plan_text.count("Exchange") <= 6
    )


def test_counting_leases_does_not_sort_sheet_rows(plan):
    sort_pattern = re.compile(r"Sort \[.*row_no")
    assert sort_pattern.search(plan(leases.due_today))
    assert not sort_pattern.search(plan(analytics.notice_rule_what_if))


def test_next_notices_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan(leases.next_notices))


def test_validation_reads_and_decodes_each_workbook_once(plan):
    plan_text = plan(deliveries.workbook_validation)
    assert (plan_text.count("content:binary"), plan_text.count("MapInArrow")) == (1, 1)


def test_workbook_content_is_not_broadcast_even_when_small(spark, data_dir):
    assert "Broadcast" not in get_query_plan(steps.read_sheets(spark, data_dir))


def test_sorted_leases_are_returned_in_report_order(spark, data_dir):
    rows = collect_rows(steps.sort_by_end_date(spark, data_dir))
    assert rows == sorted(rows, key=lambda row: (row[0], -row[-1].toordinal(), row[1]))
