"""Tests for fills, row numbering and joins against brute-force references and under data skew."""

import random
from datetime import timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leasewatch.operators.blocks import (
    BLOCK_COLUMN,
    drop_groups,
    fill_backward,
    fill_forward,
)
from leasewatch.operators.joins import as_of_join, lookup_join
from leasewatch.operators.ranking import with_row_numbers
from leasewatch.session import configured
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, utc
from tests.support.sessions import (
    MANY_PARTITIONS_CONF,
    NO_BROADCAST_CONF,
    get_query_plan,
)

sparse_cells = st.dictionaries(
    st.tuples(st.integers(1, 2), st.integers(-10, 90)),
    st.sampled_from([None, None, None, "", "a", "b"]),
    min_size=15,
)


def reference_fill(rows, backward):
    last_seen = {}
    for group, position, value in sorted(
        rows, key=lambda row: row[1], reverse=backward
    ):
        if value is not None:
            last_seen[group] = value
        yield group, position, last_seen.get(group)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(cells=sparse_cells)
@example(cells={})
@example(
    cells={
        (1, 0): "top",
        (1, 9): None,
        (1, 10**15): None,
        (2, 0): None,
        (2, 10**15): "end",
    }
)
def test_fills_match_reference_implementation(spark, cells):
    rows = [(*key, value) for key, value in cells.items()]
    df = make_df(spark, "sheet int, row_no bigint, value string", rows)
    for fill, backward in ((fill_forward, False), (fill_backward, True)):
        filled_df = fill(df, "value", ["sheet"]).drop(BLOCK_COLUMN)
        assert_same_rows(filled_df, list(reference_fill(rows, backward)))


def test_matching_row_in_any_block_drops_entire_group(spark):
    bad_rows = {1: 0, 2: 50, 3: 10**15, 4: None}
    positions = (-3, 0, 9, 50, 10**15)
    rows = [
        (sheet, pos, pos == bad_pos or None)
        for sheet, bad_pos in bad_rows.items()
        for pos in positions
    ]
    df = make_df(spark, "sheet int, row_no bigint, bad boolean", rows)
    expected = [(4, pos, None) for pos in positions]
    assert_same_rows(drop_groups(df, F.col("bad"), ["sheet"]), expected)
    filled_df = fill_backward(df, "bad", ["sheet"], drop_groups_where=F.col("bad"))
    assert_same_rows(filled_df.drop(BLOCK_COLUMN), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), rng.randrange(5), row)
        for row in range(3000)
    ]
    expected = []
    for group in ("hot", "a", None):
        group_rows = [row for row in rows if row[0] == group]
        group_rows.sort(key=lambda row: (-row[1], row[2]))
        expected += [(*row, number) for number, row in enumerate(group_rows, start=1)]
    with configured(spark, MANY_PARTITIONS_CONF):
        df = make_df(spark, "name string, score int, row int", rows)
        assert_same_rows(
            with_row_numbers(df, ["name"], [F.desc("score"), "row"], "number"), expected
        )


@pytest.mark.parametrize("sizes", [{"a": 3, None: 8}, {"a": 3, None: 9, "b": 40}])
def test_only_groups_larger_than_block_size_are_range_partitioned(spark, sizes):
    rows = [(name, row) for name, size in sizes.items() for row in range(size)]
    df = make_df(spark, "name string, row int", rows)
    numbered_df = with_row_numbers(
        df, ["name"], ["row"], "number", odd=F.col("row") % 2 == 1
    )
    assert (get_query_plan(numbered_df).count("Exchange") == 1) == (
        max(sizes.values()) <= 8
    )
    assert_same_rows(
        numbered_df, [(name, row, row + 1, sizes[name] // 2) for name, row in rows]
    )


def test_lookup_join_is_null_safe_and_does_not_duplicate_key_columns(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("c",)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"), [("a", 1), (None, 2), ("c", None)]
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "anti"), [("c",)])


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 501)")
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, {**MANY_PARTITIONS_CONF, **NO_BROADCAST_CONF, **skew_conf}):
        plain_join_df = skewed_df.join(counts_df, "key")
        lookup_join_df = lookup_join(skewed_df, counts_df, ["key"])
        assert (
            plain_join_df.toArrow().num_rows
            == lookup_join_df.toArrow().num_rows
            == 60_000
        )
    assert "skew=true" not in get_query_plan(plain_join_df)
    assert "skew=true" in get_query_plan(lookup_join_df)


def test_as_of_join_matches_latest_change_at_or_before_each_event(spark):
    rng = random.Random(0)
    timestamps = [
        utc("2024-01-01") + timedelta(seconds=20 * step) for step in range(60)
    ]
    events = [
        (rng.randrange(3), rng.choice(timestamps), number) for number in range(200)
    ]
    changes = [
        (key, ts, rng.choice([None, 1, 2, 3]))
        for key in (0, 1)
        for ts in timestamps[5::7]
    ]

    def get_value_as_of(key, event_ts):
        prior_values = [
            value
            for change_key, ts, value in changes
            if change_key == key and ts <= event_ts
        ]
        return prior_values[-1] if prior_values else None

    joined_df = as_of_join(
        make_df(spark, "key int, at timestamp, number int", events),
        make_df(spark, "key int, since timestamp, value int", changes),
        ["key"],
        "at",
        "since",
    )
    assert_same_rows(
        joined_df, [(*event, get_value_as_of(*event[:2])) for event in events]
    )
