"""Test suffix arrays against naive sorting, and repeat removal against brute-force window counts."""

from collections import Counter
from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from leasewatch.llm import repeats
from leasewatch.llm.repeats import remove_repeats
from leasewatch.llm.suffix_array import lyndon_groups, suffix_array
from leasewatch.llm.tables import read_table
from leasewatch.session import configured
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_text
from tests.support.sessions import NO_BROADCAST_CONF, get_query_plan


def texts():
    rng = Random(0)
    yield from (
        list(text) for size in range(9) for text in product(range(2), repeat=size)
    )
    yield from (rng.choices(range(rng.randint(1, 5)), k=200) for _ in range(60))
    yield from (rng.choices(range(3), k=period) * 12 + [1] for period in range(1, 12))


def test_suffix_array_matches_naive_sort():
    for text in texts():
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array(np.array(text, int)).tolist() == expected


def test_suffixes_are_grouped_by_lyndon_prefix():
    text = "graindraining" * 2
    groups, previous = lyndon_groups(np.array(list(text)))
    smaller_suffixes = [
        [j for j in range(len(text) + 1) if text[j:] < text[i:]]
        for i in range(len(text))
    ]
    prefixes = [
        text[i : min(j for j in starts if j > i)]
        for i, starts in enumerate(smaller_suffixes)
    ]
    assert groups == [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert all(
        index < 0 or groups[index] < group for index, group in zip(previous, groups)
    )


def brute_force_repeats(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_starts = [range(len(data) - min_length + 1) for _, data in encoded]
    window_counts = Counter(
        data[i : i + min_length]
        for (_, data), starts in zip(encoded, window_starts)
        for i in starts
    )
    for (doc_id, data), starts in zip(encoded, window_starts):
        repeat_mask = np.zeros(len(data), bool)
        for start in starts:
            if window_counts[data[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = True
        removed_runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.item)
            if is_repeat
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeats(
        make_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, min_length))


def test_handles_threshold_length_repeats_overlaps_and_edge_cases(spark):
    passage = make_text("halves", 200)[:500]
    cases = [
        passage,
        passage[:250],
        passage[250:],
        "z" * 400,
        "y" * 401,
        "é" * 3000,
        "ab" * 700 + "c",
    ]
    cases += [
        f"{delimiter}{make_text(size, 200)[:size]}{delimiter}"
        for size in (399, 400, 401)
        for delimiter in "<>"
    ]
    cases += [f"{make_text('twice')}|{make_text('between')}/{make_text('twice')}"]
    assert_matches_brute_force(
        spark, [*enumerate(cases), (0, make_text("same id")), *EDGE_CASE_ROWS], 400
    )


@pytest.mark.parametrize("shard_pieces", [10, 512])
def test_finds_all_repeats_when_common_passage_is_split_across_shards(
    spark, shard_pieces
):
    rng = Random(0)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    passages = [make_text(size)[:size] for size in (38, 45, 70)]
    rows = [
        (doc_id, make_noise() + rng.choice(passages) + make_noise())
        for doc_id in range(250)
    ]
    assert_matches_brute_force(spark, rows, 50, shard_pieces=shard_pieces)


def test_duplicate_rows_send_pieces_to_shards_only_once(spark, monkeypatch):
    extra_row_counts = []
    original_with_bytes = repeats._with_bytes

    def spy_with_bytes(variants_df, texts_df):
        result_df = original_with_bytes(variants_df, texts_df)
        extra_row_counts.append(result_df.count() - variants_df.count())
        return result_df

    monkeypatch.setattr(repeats, "_with_bytes", spy_with_bytes)
    rows = [(1, make_text(1)), (None, make_text(2))] * 200 + [
        (1, make_text(3)),
        (4, make_text(1) + make_text(4)),
    ]
    assert_matches_brute_force(spark, rows, 400)
    assert extra_row_counts == [0]


def test_texts_are_shuffled_once(spark, data_dir):
    with configured(spark, NO_BROADCAST_CONF):
        result_df = remove_repeats(read_table(spark, data_dir, "documents"))
        result_df.collect()
    final_plan = get_query_plan(result_df).partition("Initial Plan")[0]
    assert (
        "ReusedExchange" in final_plan and "hashpartitioning(cast(doc" not in final_plan
    )
