"""Test that group_concat_over returns the same rows with its short- and long-sheet plans."""

import re

import pytest

from leasewatch.operators import blocks
from leasewatch.queries import audits
from leasewatch.session import configured
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import address_cells, make_df, sheet_rows, write_tables
from tests.support.sessions import NO_BROADCAST_CONF, get_query_plan


@pytest.mark.parametrize(
    "last, options", [(7, {}), (8, {}), (7, {"single_block": True})]
)
def test_drops_null_keys_and_counts_null_empty_and_duplicate_lines(
    spark, last, options
):
    # Synthetic data. Position 7 is the last position in the first block.
    lines = [(None, "w"), (-2, ""), (1, "x"), (1, "x"), (2, None), (last, "a")]
    record_rows = [(1, row_no, "A", text) for row_no, text in lines]
    other_rows = [(1, 3, "B", None), (1, 4, None, "no key"), (None, 0, "A", "no sheet")]
    df = make_df(
        spark,
        "sheet int, row_no bigint, key string, text string",
        record_rows + other_rows,
    )
    filled_df = blocks.fill_forward(df, "sheet", ["sheet"])
    numbered_rows = [
        (*row, line_no, 6, "w,,x,x,a")
        for line_no, row in enumerate(record_rows, start=1)
    ]
    assert_same_rows(
        blocks.group_concat_over(filled_df, ["sheet", "key"], "text", ",", **options),
        [*numbered_rows, (1, 3, "B", None, 1, 1, "")],
    )


def test_group_is_long_if_any_row_is_beyond_first_block(spark):
    short_group_rows = [(1, None), (1, -20), (1, 7), (1, 7)]
    long_group_rows = [(2, 0), (2, 8), (2, 8), (3, 10**15), (None, 0), (None, 8)]
    df = make_df(spark, "sheet int, row_no bigint", short_group_rows + long_group_rows)
    for actual_df, expected in zip(
        blocks.split_short_groups(df, ["sheet"]), (short_group_rows, long_group_rows)
    ):
        assert_same_rows(actual_df, expected)


def test_short_sheets_are_shuffled_only_for_forward_fill(spark, tmp_path):
    sheet = [address_cells("A", "x"), address_cells("B", "y"), address_cells("A", "z")]
    data_dir = write_tables(
        tmp_path, {"address_rows": sheet_rows({1: sheet, 2: sheet})}
    )
    with configured(spark, NO_BROADCAST_CONF):
        result_df = audits.group_concat_over(spark, data_dir)
        assert result_df.toArrow().num_rows == 6
    executed_plan = get_query_plan(result_df).partition("Initial Plan")[0]
    assert not re.search(r"Exchange hashpartitioning\(.*mandate_id", executed_plan)


def test_short_and_long_sheets_are_split_before_first_shuffle(spark, odd_dir):
    lines = get_query_plan(audits.group_concat_over(spark, odd_dir)).splitlines()
    plan_nodes = [line for line in lines if re.search("Join|Exchange|FileScan", line)]
    join_inputs = [
        child
        for node, child in zip(plan_nodes, plan_nodes[1:])
        if re.search("Left(Anti|Semi)", node)
    ]
    assert join_inputs and all("FileScan" in node for node in join_inputs)


def test_short_and_long_sheets_can_share_a_bucket(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(blocks, "_GROUP_BUCKETS", 1)
    assert_matches_sql(
        audits.group_concat_over(spark, odd_dir), odd_dir, "group_concat_over"
    )
